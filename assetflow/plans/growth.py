"""Growing the warehouse: what a run accepted becomes part of the input of the next one.

Ingest and merge/split write normalised tables. Read back in the layout of the warehouse
and added to it, they make the new storages, their names and their ids known to every
later run, so no name is accepted twice and no id is given out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.plans.ingest import add_storage
from assetflow.plans.merge_split import merge_split
from assetflow.session import new_output_dir
from assetflow.sources.schemas import SCHEMAS
from assetflow.sources.tables import read_table


def accepted_storages(spark: SparkSession, run_dir: str) -> DataFrame:
    """The storages that a run wrote to ``run_dir``, as live rows in the warehouse layout."""
    entity = spark.read.parquet(f"{run_dir}/entity").withColumnRenamed("entity_name", "identifier")
    captures = spark.read.parquet(f"{run_dir}/captures").select("capture_id", F.col("capture_time").alias("captured_at"))
    rows = (
        entity.join(spark.read.parquet(f"{run_dir}/entity_storages"), "entity_id").join(captures, "capture_id")
        .withColumn("is_duplicate_of", F.lit(None))
    )
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS["warehouse_storages"].fields])


def extended(warehouse: DataFrame, run_dir: str) -> DataFrame:
    """``warehouse`` with the storages that the run in ``run_dir`` accepted."""
    return warehouse.unionByName(accepted_storages(warehouse.sparkSession, run_dir))


def warehouse_after_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest all records, then apply all requests, and return the warehouse with both results.

    Requests are judged against the warehouse that already holds the ingested storages. The
    tables of both runs and the new ``warehouse_storages.parquet`` go under ``out_dir``.
    """
    out = out_dir or new_output_dir(spark, "warehouse")
    warehouse = read_table(spark, data_dir, "warehouse_storages")
    add_storage(read_table(spark, data_dir, "storage_records"), warehouse, f"{out}/ingest")
    ingested = extended(warehouse, f"{out}/ingest")
    merge_split(read_table(spark, data_dir, "storage_requests"), ingested, f"{out}/merge_split")
    extended(ingested, f"{out}/merge_split").write.parquet(f"{out}/warehouse_storages.parquet")
    return read_table(spark, out, "warehouse_storages")


def repeated_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the same records twice; the second run knows what the first one accepted.

    Returns per ``seq`` the ``first_status``, and ``status``, ``description`` and
    ``entity_id`` of the second run. The tables of each run go under ``out_dir``.
    """
    out = out_dir or new_output_dir(spark, "repeated-ingest")
    records = read_table(spark, data_dir, "storage_records")
    warehouse = read_table(spark, data_dir, "warehouse_storages")
    first = add_storage(records, warehouse, f"{out}/first")
    second = add_storage(records, extended(warehouse, f"{out}/first"), f"{out}/second")
    return second.join(first.select("seq", F.col("status").alias("first_status")), "seq").select(
        "seq", "first_status", "status", "description", "entity_id"
    )
