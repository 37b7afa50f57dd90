"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.session import materialize


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (``high``, ``low``), high > low."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        large.join(lowest, "high")
        .select(F.inline(F.array(F.struct(F.col("high"), F.col("lowest").alias("low")), F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))))
        .where("high > low").distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node but roots.

    ``edges`` has two columns of ids, in any direction and with repeats; edges with a null
    or from a node to itself mean nothing. The number of rounds grows with the logarithm
    of the graph's size; each keeps at most one row per edge, and nothing but a count and
    a checksum reaches the driver.
    """
    first, second = edges.columns
    edges = edges.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("high"), F.least(first, second).alias("low")
    ).distinct()
    before = None
    while True:
        edges = materialize(edges, "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before or not now[0]:
            return edges.toDF("node", "root")
        before = now
        edges = _contract(edges)
