"""Upkeep of the warehouse inventory: surplus live names, and capacity that counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.plans.ingest import live_rows
from assetflow.plans.lineage import distinct_edges
from assetflow.session import materialize, new_output_dir
from assetflow.sources.tables import read_table


def with_duplicates_marked(warehouse: DataFrame) -> DataFrame:
    """The warehouse with each name live once per organization.

    Of live rows with equal organization and identifier the lowest ``entity_id`` stays
    live; the others get that id as ``is_duplicate_of``. Rows without an organization or
    a name, and earlier marks, stay as they are.
    """
    live = live_rows(warehouse).where("organization_id is not null and identifier is not null")
    live = live.select("entity_id", "organization_id", "identifier")
    repeated = (
        live.groupBy("organization_id", "identifier").agg(F.min("entity_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    )
    surplus = live.join(repeated, ["organization_id", "identifier"]).where("entity_id > _first").select("entity_id", "_first")
    return (
        warehouse.join(surplus, "entity_id", "left")
        .withColumn("is_duplicate_of", F.coalesce("_first", "is_duplicate_of")).select(warehouse.columns)
    )


def mark_duplicates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired warehouse to a new folder and return its names and marks."""
    path = f"{out_dir or new_output_dir(spark, 'mark-duplicates')}/warehouse_storages"
    with_duplicates_marked(read_table(spark, data_dir, "warehouse_storages")).write.parquet(path)
    return spark.read.parquet(path).select("entity_id", "organization_id", "identifier", "deleted", "is_duplicate_of")


def superseded(live: DataFrame, edges: DataFrame) -> DataFrame:
    """``entity_id`` of each live storage that another live storage descends from.

    ``live`` holds ``entity_id``; ``edges`` lead from ``entity_id`` to ``parent_id``. The
    nearest live storage below is enough, so ids travel up through storages that are not
    live only. Of all that arrive the lowest and the highest are kept: one of them is not
    the storage itself, unless nothing else arrived. The rounds end with the longest way
    between live storages, and each handles only what the one before changed.
    """
    flags = live.select(F.col("entity_id"), F.lit(True).alias("_live"))
    tagged = materialize(
        edges.join(flags, "entity_id", "left").select("entity_id", "parent_id", F.coalesce("_live", F.lit(False)).alias("live")), "edges"
    )
    between = tagged.where("not live").select(F.col("entity_id").alias("node"), "parent_id")
    arrived = tagged.where("live").groupBy(F.col("parent_id").alias("node")).agg(
        F.min("entity_id").alias("low"), F.max("entity_id").alias("high")
    )
    reached = materialize(arrived.withColumn("changed", F.lit(True)), "reached")
    while not (moving := reached.where("changed").join(between, "node")).isEmpty():
        moved = moving.select(F.col("parent_id").alias("node"), "low", "high", F.lit(None).cast("long").alias("_low"), F.lit(None).cast("long").alias("_high"))
        known = reached.select("node", "low", "high", F.col("low").alias("_low"), F.col("high").alias("_high"))
        merged = known.union(moved).groupBy("node").agg(*[pick(c).alias(c) for pick, c in [(F.min, "low"), (F.max, "high"), (F.max, "_low"), (F.max, "_high")]])
        reached = materialize(
            merged.select("node", "low", "high", F.coalesce((F.col("low") < F.col("_low")) | (F.col("high") > F.col("_high")), F.lit(True)).alias("changed")),
            "reached",
        )
    return reached.where("low != node or high != node").select(F.col("node").alias("entity_id")).join(live.select("entity_id"), "entity_id", "left_semi")


def net_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live capacity per organization, with and without storages that live ones replaced.

    Merged and split storages stay live beside their children, so their space would count
    twice. Unknown capacities (NULL, NaN) add nothing.
    """
    live = live_rows(read_table(spark, data_dir, "warehouse_storages")).select("entity_id", "organization_id", "disk_size_capacity_bytes")
    replaced = superseded(live, distinct_edges(read_table(spark, data_dir, "storage_links")))
    size = F.coalesce(F.nanvl("disk_size_capacity_bytes", F.lit(None).cast("double")), F.lit(0.0))
    gone = F.col("_gone").isNotNull()
    return live.join(replaced.withColumn("_gone", F.lit(True)), "entity_id", "left").groupBy("organization_id").agg(
        F.count("*").alias("storages"), F.count_if(gone).alias("superseded"),
        F.sum(size).alias("capacity_bytes"), F.sum(F.when(gone, 0.0).otherwise(size)).alias("net_capacity_bytes"),
    )


# Reference SQL for the jobs above, over tables of the same names.

MARK_DUPLICATES_SQL = """
SELECT entity_id, organization_id, identifier, deleted,
       CASE WHEN live AND organization_id IS NOT NULL AND identifier IS NOT NULL AND entity_id > first_id
            THEN first_id ELSE is_duplicate_of END AS is_duplicate_of
FROM (SELECT *, min(entity_id) OVER (PARTITION BY organization_id, identifier, live) AS first_id
      FROM (SELECT *, NOT deleted AND is_duplicate_of IS NULL AS live FROM warehouse_storages))
"""

NET_CAPACITY_SQL = """
WITH RECURSIVE live AS (
    SELECT entity_id, organization_id,
           CASE WHEN isnan(disk_size_capacity_bytes) THEN 0 ELSE coalesce(disk_size_capacity_bytes, 0) END AS bytes
    FROM warehouse_storages WHERE NOT deleted AND is_duplicate_of IS NULL
), above AS (
    SELECT entity_id, parent_id FROM storage_links WHERE entity_id IN (SELECT entity_id FROM live) AND parent_id IS NOT NULL
    UNION
    SELECT a.entity_id, l.parent_id FROM above a JOIN storage_links l ON l.entity_id = a.parent_id WHERE l.parent_id IS NOT NULL
), replaced AS (SELECT DISTINCT parent_id FROM above WHERE parent_id <> entity_id)
SELECT organization_id, count(*) AS storages, count(parent_id) AS superseded,
       CAST(sum(bytes) AS DOUBLE) AS capacity_bytes,
       CAST(sum(CASE WHEN parent_id IS NULL THEN bytes ELSE 0 END) AS DOUBLE) AS net_capacity_bytes
FROM live LEFT JOIN replaced ON parent_id = entity_id GROUP BY organization_id
"""
