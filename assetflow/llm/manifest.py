"""A Merkle manifest: one digest for a whole table, and a proof for every row.

Rows are the leaves of a tree in which the digests of ``FANOUT`` neighbours give the digest
above them. The leaves of a tree are cut into aligned blocks, each hashed by one task. The
blocks then exchange digests like a butterfly network: in every round, groups of
``FANOUT`` aligned neighbours send each other the digest that they have reached, and
every block hashes the group's digest for itself. So each block ends with the whole path
above it, after as many rounds as there are levels, and nothing is passed down again.
Each round sends at most ``FANOUT`` short rows per block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assetflow.llm.texts import documents, fold, lower_ascii
from assetflow.operators.ids import with_positions
from assetflow.session import materialize

FANOUT = 8

#: Levels of a tree that one task hashes: a block has ``FANOUT ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 4

PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values: each its length in bytes, a colon and itself, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; any other leaf leads elsewhere."""
    return F.aggregate(proof, digest, lambda below, x: F.sha2(F.concat(x["left"], below, x["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof in a row, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda x: F.concat(x["left"], x["right"])), "")


def _div(a: Column, b: Column | int) -> Column:
    return F.call_function("div", a, F.lit(b) if isinstance(b, int) else b)


def _levels(digests: list[str], total: int, fanout: int, block_levels: int) -> list[list[str]]:
    """The digests of a block's levels, leaves first. A block that is a whole tree ends with
    its root; one of several always has all its levels, even over a single leaf."""
    levels = [digests]
    while len(levels) <= block_levels if total > fanout**block_levels else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return levels


def _block_tops(nodes: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """One row per block: ``tree``, ``block``, how many blocks its tree has, its digest."""
    def top(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        total = leaves["total"][0].as_py()
        levels = _levels(leaves["digest"].to_pylist(), total, fanout, block_levels)
        return pa.table({
            "tree": leaves["tree"][:1], "block": leaves["block"][:1],
            "blocks": pa.array([-(-total // fanout**block_levels)], pa.int64()), "digest": levels[-1],
        })

    leaves = nodes.select("tree", "block", "place", "total", "digest")
    return leaves.groupBy("tree", "block").applyInArrow(top, "tree long, block long, blocks long, digest string")


def _receivers(width: int, fanout: int) -> Column:
    """The blocks that a block sends its digest to in the round that joins parts of ``width`` blocks.

    Every block of the group gets one digest from each part: from the block that stands at
    its own place there. In a tree's last, shorter part, the blocks take turns.
    """
    part, place = _div(F.col("block"), width), F.col("block") % width
    present = F.least(F.lit(width), F.col("blocks") - part * width)
    first = part - part % fanout
    last = F.least(first + fanout - 1, _div(F.col("blocks") - 1, width))

    def within(other: Column) -> Column:
        start, end = other * width + place, F.least((other + 1) * width, F.col("blocks")) - 1
        return F.when(start <= end, F.sequence(start, end, present)).otherwise(F.array().cast("array<bigint>"))

    return F.flatten(F.transform(F.sequence(first, last), within))


def exchange(blocks: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``tree``, ``block``, ``top`` (the tree's root) and ``proof`` (from the block up) of every block."""
    state = materialize(blocks.withColumn("proof", F.array().cast(PROOF)), "manifest_blocks")
    most = state.agg(F.max("blocks")).first()[0] or 0
    width = 1
    while width < most:
        part = _div(F.col("block"), width)
        sent = state.where(F.col("blocks") > width).withColumn("to", F.explode(_receivers(width, fanout))).select(
            "tree", F.col("to").alias("block"), "blocks", F.struct(part.alias("part"), "digest").alias("sent"),
            F.when(F.col("to") == F.col("block"), F.col("proof")).alias("proof"),
        )
        groups = sent.groupBy("tree", "block", "blocks").agg(
            F.sort_array(F.collect_list("sent")).alias("parts"), F.first("proof", ignorenulls=True).alias("proof")
        )
        joined = lambda keep: F.array_join(F.transform(F.filter("parts", keep), lambda x: x["digest"]), "")
        step = F.struct(joined(lambda x: x["part"] < part).alias("left"), joined(lambda x: x["part"] > part).alias("right"))
        met = groups.select(
            "tree", "block", "blocks", F.sha2(joined(lambda x: F.lit(True)), 256).alias("digest"), F.concat("proof", F.array(step)).alias("proof")
        )
        state = materialize(state.where(F.col("blocks") <= width).unionByName(met), "manifest_blocks")
        width *= fanout
    return state.select("tree", "block", F.col("digest").alias("top"), "proof")


def _prove(nodes: DataFrame, above: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """``row`` of every node with the ``tops`` above its block and its whole ``proof``."""
    kept = nodes.select("tree", "block", "place", "total", "digest", "row")
    schema = StructType([kept.schema["row"], above.schema["tops"]]).add("proof", above.schema["proof"].dataType)

    def prove(leaves: pa.Table, path: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        levels = _levels(leaves["digest"].to_pylist(), leaves["total"][0].as_py(), fanout, block_levels)
        higher, proofs = path["proof"][0].as_py(), []
        for i in range(len(leaves)):
            proof = []
            for level in levels[:-1]:
                start = i - i % fanout
                proof.append({"left": "".join(level[start:i]), "right": "".join(level[i + 1 : start + fanout])})
                i //= fanout
            proofs.append(proof + higher)
        tops = pa.array([path["tops"][0].as_py()] * len(leaves), path["tops"].type)
        return pa.table({"row": leaves["row"], "tops": tops, "proof": pa.array(proofs, path["proof"].type)})

    return kept.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(prove, schema)


def merkle_manifest(leaves: DataFrame, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The digest of a table of leaves, and a proof for each of them.

    ``leaves`` needs ``doc_id``, ``lang`` and ``leaf`` (see ``leaf_digest``). The leaves of
    each language, in the order of id, give its ``subroot``: while several nodes remain,
    every ``fanout`` of them in a row give one. The subroots, in the order of language, give
    ``root`` the same way. ``proof`` holds the neighbours on the way from the leaf to the
    root, a pair of texts per level: the digests on its left and on its right.

    Returns every row with its columns and these three; input columns of these names are
    replaced. Null ids and languages come first. Rows with one id stand in the order of
    their leaves, so equal rows may change places without a change in any digest. An
    empty table gives no rows.
    """
    names = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = materialize(leaves.select("lang", "doc_id", F.col("leaf").alias("digest"), F.struct(*names).alias("row")), "leaves")
    rows = with_positions(rows, ["lang", "doc_id", "digest"], "rank", 0)
    trees = rows.groupBy("lang").agg(F.min("rank").alias("tree"), F.count("*").alias("total")).withColumnRenamed("lang", "of_lang")
    nodes = rows.join(trees, F.col("lang").eqNullSafe(F.col("of_lang"))).withColumn("place", F.col("rank") - F.col("tree"))
    size = fanout**block_levels
    nodes = materialize(nodes.select("tree", "total", "place", _div(F.col("place"), size).alias("block"), "digest", "row"), "leaves")
    paths = exchange(_block_tops(nodes, fanout, block_levels), fanout)

    # The subroots are the leaves of one more tree.
    subroots = with_positions(paths.where("block = 0").select(F.struct("tree").alias("row"), F.col("top").alias("digest")), ["row"], "place", 0)
    subroots = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("total"), "place",
        _div(F.col("place"), size).alias("block"), "digest", "row",
    )
    higher = exchange(_block_tops(subroots, fanout, block_levels), fanout)
    higher = _prove(subroots, higher.select("tree", "block", F.struct("top").alias("tops"), "proof"), fanout, block_levels)
    higher = higher.select("row.tree", F.col("tops.top").alias("root"), F.col("proof").alias("higher"))
    above = paths.join(higher, "tree").select(
        "tree", "block", F.struct(F.col("top").alias("subroot"), "root").alias("tops"), F.concat("proof", "higher").alias("proof")
    )
    return _prove(nodes, above, fanout, block_levels).select("row.*", "tops.*", "proof")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which texts were changed.

    In a third of the documents, A-Z of the text is in lower case when the proof is checked.
    """
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(fold("doc_id", 3) == 0, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    leaves = documents(spark, data_dir).select(
        "doc_id", "lang", leaf_digest(*columns, F.col("text")).alias("leaf"), leaf_digest(*columns, changed).alias("found")
    )
    checked = merkle_manifest(leaves).withColumn("folded_root", fold_proof(F.col("found"), F.col("proof")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("proof")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
