"""Conversations from quoted mail: replies are linked to the messages that they quote.

Lines of a message are parsed into quote levels (leading ``>`` marks) and passages: runs
of lines at one level, ended by an empty line. What a reply quotes, with one level taken
off, is copied from the message it answers, so hashes of its quoted passages are joined to
those of earlier messages. The message that shares most passages is the parent. Single
lines are hashed too, for replies that quote only part of a passage. All steps are
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetflow.session import materialize

QUOTE = r"^(\s*>)+"

#: So many of the latest earlier messages with a quoted passage are compared at first.
RECENT = 16

#: Begins a passage while the lines of a message are joined.
MARK = "\x02"


def quote_level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"\s", ""))


def _normal(words: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(words), r"\s+", " "))


def _at(level: int) -> Column:
    """The lines at a level, as an array of their words."""
    return F.transform(F.filter("lines", lambda x: (x["level"] == level) & (x["words"] != "")), lambda x: x["words"])


def _hashes(level: int) -> Column:
    """Hashes of the passages at a level and below it, and of all words at that level."""
    inside = F.filter("passages", lambda x: x["level"] >= level)
    each = F.transform(inside, lambda x: F.xxhash64(x["level"] - level, x["words"]))
    whole = F.when(F.size(_at(level)) > 0, F.array(F.xxhash64(F.lit(0), _normal(F.array_join(_at(level), " ")))))
    return F.array_distinct(F.concat(each, F.coalesce(whole, F.array().cast("array<bigint>"))))


def _keys(level: int) -> Column:
    """Hashes to find a message by: its passages and lines at a level, all of it, and its
    words at that level with those one level below, which tell equal short messages apart.
    """
    own = F.transform(F.filter("passages", lambda x: x["level"] == level), lambda x: F.xxhash64(F.lit(0), x["words"]))
    words = lambda depth: _normal(F.array_join(_at(depth), " "))
    inside = F.transform(F.filter("passages", lambda x: x["level"] >= level), lambda x: F.struct((x["level"] - level).alias("level"), x["words"].alias("words")))
    more = F.array(F.xxhash64(F.lit(0), words(level)), F.xxhash64(F.lit(1), words(level), words(level + 1)), F.xxhash64(F.lit(2), inside))
    return F.when(F.size(_at(level)) > 0, F.array_distinct(F.concat(own, _line_hashes(level), more)))


def _line_hashes(level: int) -> Column:
    return F.array_distinct(F.transform(_at(level), lambda x: F.xxhash64(F.lit(0), _normal(x))))


def parse_messages(messages: DataFrame) -> DataFrame:
    """``message_id``, ``text`` without quotations, and the hashes to link it by."""
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), r"\r?\n"),
        lambda line: F.struct(
            quote_level(line).alias("level"), F.trim(F.translate(F.regexp_replace(line, QUOTE, ""), MARK, " ")).alias("words"), line.alias("line")
        ),
    )
    before = F.concat(F.array(F.struct(F.lit(-1).alias("level"), F.lit("").alias("words"), F.lit("").alias("line"))), "lines")
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    begins = lambda x, last: (last["words"] == "") | (last["level"] != x["level"])
    joined = F.zip_with("lines", before, lambda x, last: F.when(
        x["words"] != "", F.concat(F.when(begins(x, last), F.concat(F.lit(MARK), x["level"].cast("string"), F.lit(" "))).otherwise(" "), x["words"])
    ))
    passages = F.transform(
        F.filter(F.split(F.array_join(joined, ""), MARK), lambda x: x != ""),
        lambda x: F.struct(F.substring_index(x, " ", 1).cast("int").alias("level"), _normal(F.regexp_replace(x, r"^\d+ ", "")).alias("words")),
    )
    parsed = messages.where("message_id is not null").select("message_id", lines.alias("lines")).withColumn("passages", passages)
    return parsed.select(
        "message_id", F.regexp_replace(own, r"^(?:[^\S\n]*+\n)++|\s++$", "").alias("text"),
        _hashes(0).alias("passages"), _line_hashes(0).alias("lines"), _keys(0).alias("keys"),
        _hashes(1).alias("quoted"), _line_hashes(1).alias("quoted_lines"), _keys(1).alias("quoted_keys"),
    )


def _numbered(parsed: DataFrame) -> DataFrame:
    """Quoted keys (kind 0) and the messages with them (kind 1), each with the ``number`` of
    messages that hold its hash up to there.

    Messages and quotations stand in one order, by hash and id, dealt out in ranges, so a
    passage that a large part of all messages share is spread over many tasks. Messages
    with a hash are numbered in that order; what the ranges before hold is added from one
    row per range. ``passage`` and ``line`` tell what a quoted key is a hash of.
    """
    marks = parsed.select(F.explode("keys").alias("hash"), "message_id", F.lit(1).alias("kind"), F.lit(0).alias("passage"), F.lit(0).alias("line")).distinct()
    among = lambda hashes: F.array_contains(hashes, F.col("hash")).cast("int")
    asks = parsed.select(F.explode("quoted_keys").alias("hash"), "message_id", F.lit(0).alias("kind"), "quoted", "quoted_lines")
    asks = asks.select("hash", "message_id", "kind", among("quoted").alias("passage"), among("quoted_lines").alias("line")).distinct()
    ordered = materialize(marks.union(asks).repartitionByRange("hash", "message_id", "kind").withColumn("part", F.spark_partition_id()), "quotations")
    earlier = Window.partitionBy("part", "hash").orderBy("message_id", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = ordered.groupBy("part").agg(F.min("hash").alias("first"), F.max("hash").alias("last"))
    ends = ordered.join(F.broadcast(edges.select("part", F.col("last").alias("hash"))), ["part", "hash"]).groupBy("part", "hash").agg(F.sum("kind").alias("held"))
    ends = ends.select(F.col("part").alias("from_part"), F.col("hash").alias("from_hash"), "held")
    before = edges.join(F.broadcast(ends), (F.col("first") == F.col("from_hash")) & (F.col("from_part") < F.col("part")))
    before = before.groupBy("part", F.col("first").alias("hash")).agg(F.sum("held").alias("held"))
    numbered = ordered.withColumn("here", F.sum("kind").over(earlier)).join(F.broadcast(before), ["part", "hash"], "left")
    return materialize(numbered.select("hash", "message_id", "kind", "passage", "line", (F.col("here") + F.coalesce("held", F.lit(0))).alias("number")), "numbered")


def _can_win() -> Column:
    """Whether a message with this quoted key, not compared yet, can beat the best match.

    A message that shares ``n`` of the quoted passages holds one of the rarest, if only
    fewer than ``n`` are more frequent. So the better the match, the fewer keys are left to
    look at, and for a draw only messages after it count.
    """
    shared, lines = F.col("match.shared"), F.col("match.lines")
    missing, later = F.col("quoted") - shared, F.col("next") > F.col("match.original")
    passage, line = F.col("passage") == 1, F.col("line") == 1
    more = (passage & (F.col("nth_passage") <= missing)) | (line & (F.col("passages") < missing))
    equal = (passage & (F.col("nth_passage") <= missing + 1)) | (line & (F.col("passages") <= missing))
    more_lines = line & (F.col("nth_line") <= F.col("all_lines") - lines)
    equal_lines = line & (F.col("nth_line") <= F.col("all_lines") - lines + 1)
    return more | F.when(shared > 0, equal & later).otherwise(more_lines | (equal_lines & later))


def _parents(parsed: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of every reply to a known message.

    The latest messages with each quoted key are compared first. Where an older one could
    still be a better match, more of them follow, four times as many in every round.
    """
    numbered = _numbered(parsed)
    held = numbered.where("kind = 1").select("hash", "number", F.col("message_id").alias("original"))
    reply = Window.partitionBy("message_id")
    rarest = reply.orderBy("number", "hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    going = numbered.where("kind = 0").select(
        "message_id", "hash", "number", "passage", "line", F.sum("passage").over(rarest).alias("nth_passage"), F.sum("line").over(rarest).alias("nth_line"),
        F.sum("passage").over(reply).alias("passages"), F.sum("line").over(reply).alias("all_lines"),
    ).where("number > 0")
    replies = parsed.select("message_id", "quoted", "quoted_lines")
    originals = parsed.select(F.col("message_id").alias("original"), "passages", "lines")
    shared = F.size(F.array_intersect("quoted", "passages"))
    lines = F.when(shared == 0, F.size(F.array_intersect("quoted_lines", "lines"))).otherwise(0)
    best, width = None, RECENT
    while best is None or not going.isEmpty():
        places = F.sequence(F.greatest(F.lit(1), F.col("number") - width + 1), "number")
        pairs = going.select("hash", "message_id", F.explode(places).alias("number")).join(held, ["hash", "number"]).select("message_id", "original").distinct()
        found = pairs.join(replies, "message_id").join(originals, "original").select(
            "message_id", F.size("quoted").alias("quoted"), F.struct(shared.alias("shared"), lines.alias("lines"), "original").alias("match")
        )
        found = found if best is None else found.union(best)
        best = materialize(found.groupBy("message_id").agg(F.max("quoted").alias("quoted"), F.max("match").alias("match")), "matches")
        older = going.where(F.col("number") > width).withColumn("number", F.col("number") - width)
        older = older.join(held.withColumnRenamed("original", "next"), ["hash", "number"]).join(best, "message_id")
        going = materialize(older.where(_can_win()).select(going.columns), "older")
        width *= 4
    return best.select("message_id", F.col("match.original").alias("parent_id"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Conversations of messages, in reply order and without quotations.

    ``messages`` needs ``message_id`` (ascending in time) and ``text``; other columns are
    ignored, and so are rows without an id. Returns one row per message: its
    ``conversation_id`` (the first message), ``depth`` (replies since then; conversations
    read in the order of depth and id), ``message_id``, ``parent_id`` (null for the first)
    and ``text``, its own lines as they are written, without blank ones at either end. A
    reply may quote any part of its original, or parts of several
    messages: the earlier message with most of the quoted passages is its parent, of
    equals the last. Where no whole passage is known, lines count. A message that quotes
    nothing known begins a conversation, as does a null or empty one. Repeated rows give
    repeated results.
    """
    parsed = materialize(parse_messages(messages), "messages")
    parents = _parents(parsed)
    first = F.col("parent_id").isNull()
    steps = parsed.select("message_id").distinct().join(parents, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("above"), F.when(first, 0).otherwise(1).alias("depth"), first.alias("ended")
    )
    steps = materialize(steps, "threads")
    while not (going := steps.where("not ended")).isEmpty():  # each round doubles the distance looked up, so long threads take few rounds
        further = steps.select(F.col("message_id").alias("above"), F.col("above").alias("higher"), F.col("depth").alias("more"), F.col("ended").alias("there"))
        moved = going.join(further, "above").select("message_id", "parent_id", F.col("higher").alias("above"), (F.col("depth") + F.col("more")).alias("depth"), F.col("there").alias("ended"))
        steps = materialize(steps.where("ended").union(moved), "threads")
    return parsed.select("message_id", "text").join(steps.drop("ended"), "message_id").select(
        F.col("above").alias("conversation_id"), "depth", "message_id", "parent_id", "text"
    )
