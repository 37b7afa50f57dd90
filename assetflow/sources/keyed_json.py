"""Large JSON objects that map keys to objects, read in parallel.

A JSON parser needs the whole text, so one task would have to hold the file. Here the file
is cut at every closing brace instead, wherever Spark splits it. Whether a brace closes a
value or stands in a string, and how deep it stands, depends on everything before it:
running sums over the pieces tell how many quotation marks and how many brackets are open.
The sums are taken within each split first and then over the splits, so no task sees more
than a split, and only short rows are summed. A value ends where the depth is
back to that of the keys; its pieces are then joined to one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetflow.session import materialize

_IN_STRING = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_PLAIN_VALUE = rf'(?:[^\s\[{{",}}]++|"{_IN_STRING}"|\[[^\[\]{{}}"]*+\])'
#: A key and its object, behind ends and starts of objects and keys with plain values.
_ENTRY = rf'(?s)^(?:[\s,{{}}]++|"{_IN_STRING}"\s*+:\s*+{_PLAIN_VALUE})*+"({_IN_STRING})"\s*+:\s*+(\{{.*)$'


def _with_sum_before(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """``pieces`` with the sum of ``value`` over all earlier pieces of the same file."""
    zero = F.lit(0).cast("long")
    valued = pieces.withColumn("_value", value)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = valued.groupBy("file", "split").agg(F.sum("_value").alias("_total"))
    splits = splits.select("file", "split", F.coalesce(F.sum("_total").over(earlier), zero).alias("_before"))
    within = Window.partitionBy("file", "split").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    summed = valued.withColumn("_here", F.coalesce(F.sum("_value").over(within), zero)).join(splits, ["file", "split"])
    return summed.withColumn(name, F.col("_before") + F.col("_here")).drop("_value", "_here", "_before")


def _depth_change(text: Column) -> Column:
    """Brackets opened less those closed in JSON text that begins outside a string."""
    outside = F.regexp_replace(text, '"[^"]*+("|$)', "")
    return F.regexp_count(outside, F.lit(r"[\[{]")) - F.regexp_count(outside, F.lit(r"[\]}]"))


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text of JSON files cut behind every closing brace.

    ``file``, ``split`` (its first byte) and ``number`` give the order of the pieces.
    """
    text = spark.read.option("lineSep", "}").text(path)
    pieces = text.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"), F.col("value").alias("text"),
    )
    return materialize(pieces, "json_pieces")


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(key, body)`` for every key of the JSON objects under ``path``.

    ``path`` is a file or a folder. A file holds one object of any size or several behind
    each other, such as one per line; either way each maps keys to objects. ``body`` is the
    text of a key's object as it is written. A key that occurs twice gives two rows. Keys
    whose value is no object (a number, a string, null or a list of numbers) give none; a
    list that holds strings or objects in that place is an error.

    A split holds any number of keys, and a key may reach over several splits, but its own
    object must fit into memory.
    """
    pieces = read_pieces(spark, path)
    plain = F.regexp_replace("text", r"(?s)\\.", "")  # without escapes, every quotation mark begins or ends a string
    marks = pieces.select(
        "file", "split", "number", F.regexp_count(plain, F.lit('"')).alias("marks"),
        _depth_change(plain).alias("change"), _depth_change(F.concat(F.lit('"'), plain)).alias("change_in_string"),
    )
    marks = _with_sum_before(materialize(marks, "json_marks"), F.col("marks"), "marks_before")
    closes = F.when((F.col("marks_before") + F.col("marks")) % 2 == 0, 1).otherwise(0)  # the brace behind the piece
    change = F.when(F.col("marks_before") % 2 == 0, F.col("change")).otherwise(F.col("change_in_string"))
    steps = materialize(marks.select("file", "split", "number", closes.alias("closes"), (change - closes).alias("change")), "json_steps")
    depths = _with_sum_before(steps, F.col("change"), "depth")
    ends = (F.col("closes") == 1) & (F.col("depth") + F.col("change") == 1)
    ends = materialize(depths.select("file", "split", "number", ends.cast("int").alias("ends")), "json_ends")
    entries = _with_sum_before(ends, F.col("ends"), "entry")
    whole = pieces.join(entries, ["file", "split", "number"]).groupBy("file", "entry").agg(
        F.sort_array(F.collect_list(F.struct("split", "number", "text"))).alias("pieces"), F.max("ends").alias("ended")
    )
    text = F.concat(F.array_join("pieces.text", "}"), F.lit("}"))
    # What follows the last entry of a file has no end of its own.
    found = whole.where("ended = 1").select(text.alias("text"))
    key, body = F.regexp_extract("text", _ENTRY, 1), F.regexp_extract("text", _ENTRY, 2)
    known = F.when(body != "", body).otherwise(F.raise_error(F.lit("a key's value is neither an object nor a plain value")))
    return found.select(F.from_json(F.concat(F.lit('["'), key, F.lit('"]')), "array<string>")[0].alias("key"), known.alias("body"))
