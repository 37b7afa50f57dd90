"""Lineage: transitive closure of the child-to-parent storage edges.

Breadth-first and semi-naive: round ``d`` joins only the pairs first found in round
``d - 1`` to the edges, and keeps the pairs not seen before, so every pair is produced
with its shortest distance. Each round is checkpointed into the shared checkpoint folder
to cut the lineage; the number of rounds is the longest shortest path, and the loop ends
when a round finds nothing new. Only the emptiness check of a round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.session import checkpoint_dir, materialize
from assetflow.sources.tables import read_table


def distinct_edges(links: DataFrame) -> DataFrame:
    """Edges child -> parent with both ends known, each once."""
    return (
        links.where(F.col("entity_id").isNotNull() & F.col("parent_id").isNotNull())
        .select("entity_id", "parent_id")
        .distinct()
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ancestors(edges: DataFrame) -> DataFrame:
    """All (entity_id, ancestor_id, depth) pairs reachable through ``edges`` (entity_id -> parent_id)."""
    checkpoint_dir(edges.sparkSession)
    step = materialize(edges.select(F.col("entity_id").alias("_via"), F.col("parent_id").alias("_next")), "edges")
    frontier = materialize(
        edges.select("entity_id", F.col("parent_id").alias("ancestor_id"), F.lit(1).alias("depth")), "closure"
    )
    found = [frontier]
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        reached = (
            frontier.join(step, frontier["ancestor_id"] == step["_via"])
            .select("entity_id", F.col("_next").alias("ancestor_id"))
            .distinct()
        )
        # Pairs found so far are the union of the rounds' tables; nothing is rewritten.
        seen = _union([f.select("entity_id", "ancestor_id") for f in found])
        fresh = reached.join(seen, ["entity_id", "ancestor_id"], "left_anti")
        frontier = materialize(fresh.select("entity_id", "ancestor_id", F.lit(depth).alias("depth")), "closure")
        found.append(frontier)
    return _union(found).select("entity_id", "ancestor_id", F.col("depth").cast("int"))


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every storage entity with all of its ancestors and the shortest distance to each."""
    return ancestors(distinct_edges(read_table(spark, data_dir, "storage_links")))
