"""Audit of accepted merges and splits: capacity of parents and children, and reused parents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.plans.merge_split import merge_split
from assetflow.session import new_output_dir
from assetflow.sources.tables import read_table


def request_balance(requests: DataFrame, warehouse: DataFrame, outcomes: DataFrame, storages: DataFrame) -> DataFrame:
    """One row per accepted request: its parents and children, and the capacity of both.

    ``outcomes`` and the ``storages`` created are what :func:`merge_split` wrote. Each
    parent counts once, however often a request names it; those that the warehouse
    doesn't hold are missing, and those that another accepted request names too are reused.
    Unknown capacities count as nothing.
    """
    accepted = outcomes.where("status = 'Success'").select("request_id", "entity_ids")
    made = requests.join(accepted, "request_id").select("request_id", "storage_action", "parent_ids", "entity_ids")
    named = made.select("request_id", F.explode(F.array_distinct("parent_ids")).alias("entity_id")).where("entity_id is not null")
    known = warehouse.select("entity_id", F.nanvl("disk_size_capacity_bytes", F.lit(0.0)).alias("bytes"), F.lit(True).alias("known"))
    uses = named.groupBy("entity_id").agg(F.count("*").alias("uses"))
    sizes = uses.join(known, "entity_id", "left")
    parents = named.join(sizes, "entity_id").groupBy("request_id").agg(
        F.count_if(F.col("known").isNull()).alias("missing_parents"), F.count_if(F.col("known") & (F.col("uses") > 1)).alias("reused_parents"),
        F.coalesce(F.sum("bytes"), F.lit(0.0)).alias("parent_bytes"),
    )
    children = made.select("request_id", F.explode("entity_ids").alias("entity_id")).join(storages, "entity_id").groupBy("request_id").agg(
        F.count("*").alias("children"), F.coalesce(F.sum("disk_size_capacity_bytes"), F.lit(0.0)).alias("child_bytes")
    )
    none = F.lit(0).cast("long")
    return made.select("request_id", "storage_action").join(parents, "request_id", "left").join(children, "request_id", "left").select(
        "request_id", "storage_action", F.coalesce("missing_parents", none).alias("missing_parents"),
        F.coalesce("reused_parents", none).alias("reused_parents"), F.coalesce("parent_bytes", F.lit(0.0)).alias("parent_bytes"),
        F.coalesce("children", none).alias("children"), F.coalesce("child_bytes", F.lit(0.0)).alias("child_bytes"),
    )


def merge_split_balance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all requests of ``data_dir`` and audit those that were accepted."""
    out = out_dir or new_output_dir(spark, "balance")
    requests, warehouse = (read_table(spark, data_dir, name) for name in ("storage_requests", "warehouse_storages"))
    outcomes = merge_split(requests, warehouse, out)
    return request_balance(requests, warehouse, outcomes, spark.read.parquet(f"{out}/entity_storages"))
