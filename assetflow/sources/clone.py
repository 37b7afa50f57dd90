"""Template clone of a data set: copy every table to a new location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.session import new_output_dir
from assetflow.sources.schemas import DATASET_TABLES
from assetflow.sources.tables import read_table, table_path


def clone_tables(spark: SparkSession, src_dir: str, dst_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Copy each table (same schema, same multiset of rows) from ``src_dir`` to ``dst_dir``.

    Sources are only read. Returns ``(table_name, row_count)`` counted on the copies.
    """
    names = tables if tables is not None else DATASET_TABLES
    counts = []
    for name in names:
        read_table(spark, src_dir, name).write.mode("errorifexists").parquet(table_path(dst_dir, name))
        copy = read_table(spark, dst_dir, name)
        counts.append(copy.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def clone_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the storage and account tables of ``data_dir`` into a new folder."""
    return clone_tables(spark, data_dir, new_output_dir(spark, "clone"))
