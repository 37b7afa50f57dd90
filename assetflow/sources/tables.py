"""Scans of the data set's Parquet tables, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetflow.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the data set in ``data_dir`` with its declared schema.

    Filters and projections applied to the result reach the Parquet scan
    (``PushedFilters`` / ``ReadSchema`` in the plan).
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every storage record exactly as stored, repeats included; ``doc`` is not parsed."""
    return read_table(spark, data_dir, "storage_records").select(
        "seq", "doc", "excluded_name", "received_at"
    )
