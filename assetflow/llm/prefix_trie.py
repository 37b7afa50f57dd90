"""The tree of shared openings of conversations, with totals for every subtree.

Conversations that begin with the same turns share the nodes of these turns, so a model
that reads them together need read such turns only once. A node is known by the hash of
its turns, which every conversation works out for itself.

Subtree totals are rolled up in bands of ``BAND`` levels: a node's values go only to its
ancestors within its band. Then the tops of all bands are a tree of their own, with
a ``BAND``-th of the depth, which is summed up the same way; every top passes its total on to
its ancestors in the band above. So a value is copied at most ``BAND`` times, and rounds
grow with the logarithm of the depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetflow.operators.ids import with_positions
from assetflow.session import materialize

BAND = 8
WORD = r"[^\x20\x09-\x0D]+"

#: Turns of one conversation, and members of one node, that a task takes together.
TOGETHER = 4096


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``role`` and ``text`` of all turns of a conversation.

    They stand in the order of ``turn``, null first, then of role and text, and null counts
    as empty there. Rows without a ``conv_id`` are left out. A long conversation is numbered
    by many tasks.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ranked = with_positions(turns, ["conv_id", "turn", "role", "text"], "rank", 0)
    firsts = ranked.groupBy("conv_id").agg(F.min("rank").alias("first"))
    return ranked.join(firsts, "conv_id").select("conv_id", (F.col("rank") - F.col("first")).alias("place"), "role", "text")


def _steps(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for every conversation and node that it passes, the root included.

    The hash of a node is that of its turns, each with its place, combined by exclusive or;
    so the parent's is found by taking the last turn out again.
    """
    place = (F.col("place") + 1).alias("depth")
    hashed = turns.select(
        "conv_id", place, F.xxhash64("place", "role", "text").alias("high"), F.xxhash64("text", "role", "place").alias("low"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), F.expr(f"place div {TOGETHER}").alias("part"),
    )
    hashed = materialize(hashed, "turns")
    xor = lambda window: [F.bit_xor(c).over(window).alias(f"{c}_so_far") for c in ("high", "low")]
    here = Window.partitionBy("conv_id", "part").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = hashed.groupBy("conv_id", "part").agg(F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low"))
    before = parts.select("conv_id", "part", *xor(earlier)).toDF("conv_id", "part", "high_before", "low_before").where("part > 0")
    steps = hashed.select("*", *xor(here)).join(before, ["conv_id", "part"], "left")
    node = lambda c: F.col(f"{c}_so_far").bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0)))
    steps = steps.select(
        "conv_id", "depth", F.struct(node("high").alias("high"), node("low").alias("low")).alias("node"), "words",
        node("high").bitwiseXOR(F.col("high")).alias("above_high"), node("low").bitwiseXOR(F.col("low")).alias("above_low"),
    )
    zero = F.lit(0).cast("long")
    roots = ids.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", zero.alias("depth"), F.struct(zero.alias("high"), zero.alias("low")).alias("node"), zero.alias("words"),
        F.lit(None).cast("long").alias("above_high"), F.lit(None).cast("long").alias("above_low"),
    )
    return materialize(steps.unionByName(roots), "steps")


def subtree_sums(values: DataFrame, steps: DataFrame, deepest: int, band: int) -> DataFrame:
    """``node`` with the sums of ``leaves`` and ``saved`` over its subtree.

    ``values`` has these columns for every node, with its ``depth`` and the ``conv_id`` of a
    conversation that passes it; ``steps`` has ``conv_id``, ``depth`` and ``node`` of all
    conversations.
    """
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    of_band = F.expr(f"depth div {band}")
    paths = steps.groupBy("conv_id", of_band.alias("band")).agg(F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("path"))
    paths = materialize(paths.select("conv_id", "band", F.col("path.node").alias("path")), "paths")
    own = values.withColumn("band", of_band).join(paths, ["conv_id", "band"])
    own = own.select(F.explode(F.slice("path", 1, (F.col("depth") % band + 1).cast("int"))).alias("node"), "leaves", "saved")
    within = materialize(own.groupBy("node").agg(*sums), "bands")
    if deepest < band:
        return within
    at_top = lambda rows: rows.where(F.col("depth") % band == 0).withColumn("depth", of_band)
    tops = materialize(at_top(values.select("conv_id", "depth", "node")).join(within, "node"), "band_tops")
    totals = subtree_sums(tops, at_top(steps), deepest // band, band)
    passed = tops.where("depth > 0").select("node", "conv_id", (F.col("depth") - 1).alias("band")).join(totals, "node")
    passed = passed.drop("node").join(paths, ["conv_id", "band"]).select(F.explode("path").alias("node"), "leaves", "saved")
    return within.unionByName(passed).groupBy("node").agg(*sums)


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, band: int = BAND) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of openings, and the node where each conversation ends.

    ``turns`` has ``conv_id``, ``place`` (0, 1, 2 and so on in every conversation), ``role``
    and ``text`` (see ``numbered_turns``); ``ids`` has the ``conv_id`` of all conversations,
    also of those without turns. A node stands for all conversations that begin with the
    same turns, the root for all there are; without any, there are no nodes.

    The nodes have ``node`` (a hash), ``conv_id`` (the smallest of a member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: the
    words in its subtree that are not read again when every turn is read once for all
    conversations that share it. The ends have ``node`` and ``conv_id``.
    """
    steps = _steps(turns, turns if ids is None else ids)
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("words").alias("words"), F.max("above_high").alias("high"), F.max("above_low").alias("low"),
    )
    nodes = materialize(nodes.withColumn("parent", F.when(F.col("depth") > 0, F.struct("high", "low"))).drop("high", "low"), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    values = nodes.select(
        "node", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = subtree_sums(values, steps.select("conv_id", "depth", "node"), deepest, band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(sums, "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
    )
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    return trie, steps.join(lengths, ["conv_id", "depth"]).select("node", "conv_id")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, which come in order and may fill many batches."""
    node, digest = None, sha256()
    result = lambda found: pa.RecordBatch.from_pylist([{"high": n[0], "low": n[1], "digest": d} for n, d in found], _DIGESTS)
    for batch in batches:
        found = []
        for high, low, ids in zip(*(batch[c].to_pylist() for c in ("high", "low", "ids"))):
            if (high, low) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                found.append((node, digest.hexdigest()))
            node, digest = (high, low), sha256(ids.encode())
        yield result(found)
    if node:
        yield result([(node, digest.hexdigest())])


_DIGESTS = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("digest", pa.string())])


def member_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``digest``: SHA-256 of its ``conv_id`` in ascending order, joined by commas.

    Neighbouring ids are joined first. Where very many conversations are alike, the task
    that hashes them gets few rows and holds only some of them at a time.
    """
    pieces = ends.groupBy("node.high", "node.low", F.shiftright("conv_id", TOGETHER.bit_length() - 1).alias("piece"))
    pieces = pieces.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = pieces.repartition("high", "low").sortWithinPartitions("high", "low", "piece")
    return ordered.mapInArrow(_digests, "high long, low long, digest string").select(F.struct("high", "low").alias("node"), "digest")


def digest_or_empty(digest: str) -> Column:
    """The digest, or that of no ids at all."""
    return F.coalesce(digest, F.sha2(F.lit(""), 256))
