"""Reports over the warehouse inventory (``warehouse_storages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.functions.columns import concat_strict, nan_to_null
from assetflow.operators.ids import with_positions
from assetflow.operators.quantiles import approx_median
from assetflow.operators.relational import top_k
from assetflow.plans.ingest import live_rows
from assetflow.sources.tables import read_table


def _warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_storages")


def filter_live(warehouse: DataFrame, excluded_name: str | None = "") -> DataFrame:
    """Live rows that name checks compare against: not deleted, not a duplicate, and with a
    non-null identifier different from ``excluded_name`` (NULL means '')."""
    excluded = excluded_name if excluded_name is not None else ""
    return live_rows(warehouse).where(
        F.col("identifier").isNotNull() & (F.col("identifier") != F.lit(excluded))
    )


def live_storages(spark: SparkSession, data_dir: str, excluded_name: str | None = "") -> DataFrame:
    """Live storages for name checks with entity_id, organization_id and identifier."""
    return filter_live(_warehouse(spark, data_dir), excluded_name).select(
        "entity_id", "organization_id", "identifier"
    )


def qualified_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``organization_id/identifier`` per storage with strict concatenation (NULL if a part is)."""
    return _warehouse(spark, data_dir).select(
        "entity_id",
        concat_strict("organization_id", F.lit("/"), "identifier").alias("qualified_name"),
    )


def live_by_used_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live storages ordered by used bytes, largest first and unknown usage first, with position."""
    live = live_rows(_warehouse(spark, data_dir)).select("entity_id", "disk_size_used_bytes")
    order = [F.col("disk_size_used_bytes").desc_nulls_first(), F.col("entity_id").asc()]
    return with_positions(live, order, name="pos")


def top_organizations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` organizations with the most live storages (ties by organization_id)."""
    counts = (
        live_rows(_warehouse(spark, data_dir))
        .where(F.col("organization_id").isNotNull())
        .groupBy("organization_id")
        .agg(F.count(F.lit(1)).alias("storages"))
    )
    order = [F.col("storages").desc(), F.col("organization_id").asc()]
    return top_k(counts, order, k).select("organization_id", "storages", "rank")


def warehouse_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse with NaN byte counts replaced by NULL (shown: id and byte columns)."""
    return nan_to_null(_warehouse(spark, data_dir)).select(
        "entity_id", "disk_size_capacity_bytes", "disk_size_used_bytes"
    )


def live_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names live more than once in one organization, with their entity ids ascending."""
    live = live_rows(_warehouse(spark, data_dir)).where(
        F.col("organization_id").isNotNull() & F.col("identifier").isNotNull()
    )
    return (
        live.groupBy("organization_id", "identifier")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("entity_id")).alias("entity_ids"))
        .where(F.col("n") > 1)
    )


def live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization: live storages, distinct names, total capacity and used bytes."""
    return (
        live_rows(_warehouse(spark, data_dir))
        .groupBy("organization_id")
        .agg(
            F.count(F.lit(1)).alias("storages"),
            F.countDistinct("identifier").alias("names"),
            F.sum("disk_size_capacity_bytes").alias("capacity_bytes"),
            F.sum("disk_size_used_bytes").alias("used_bytes"),
        )
    )


def live_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization at scale: exact live count, approximate distinct names and an
    approximate median capacity, all independent of row order.

    Distinct names use HyperLogLog++ at 1% standard error; its registers merge by maximum,
    so the sketch does not depend on row order. The median is a capacity whose rank is
    within 1% of the row count of the median rank (:func:`approx_median`). Every step
    aggregates partially on each task, so an organization holding a large share of the
    rows costs one small sketch or histogram per task, not one large group.
    """
    live = live_rows(_warehouse(spark, data_dir)).select(
        "organization_id", "identifier", "disk_size_capacity_bytes"
    )
    counts = live.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("storages"),
        F.approx_count_distinct("identifier", rsd=0.01).alias("names"),
    )
    medians = approx_median(live, "organization_id", "disk_size_capacity_bytes", 0.01, name="median_capacity_bytes")
    return counts.join(medians, counts["organization_id"].eqNullSafe(medians["organization_id"])).select(
        counts["organization_id"], "storages", "names", "median_capacity_bytes"
    )


# Reference SQL for the reports above, over a table named warehouse_storages.

LIVE_STORAGES_SQL = """
SELECT entity_id, organization_id, identifier FROM warehouse_storages
WHERE NOT deleted AND is_duplicate_of IS NULL AND identifier IS NOT NULL AND identifier <> ''
"""

QUALIFIED_NAMES_SQL = """
SELECT entity_id, organization_id || '/' || identifier AS qualified_name FROM warehouse_storages
"""

LIVE_BY_USED_SPACE_SQL = """
SELECT entity_id, disk_size_used_bytes,
       row_number() OVER (ORDER BY disk_size_used_bytes DESC NULLS FIRST, entity_id) AS pos
FROM warehouse_storages WHERE NOT deleted AND is_duplicate_of IS NULL
"""

TOP_ORGANIZATIONS_SQL = """
SELECT organization_id, storages, CAST(rank AS INTEGER) AS rank FROM (
  SELECT organization_id, count(*) AS storages,
         row_number() OVER (ORDER BY count(*) DESC, organization_id) AS rank
  FROM warehouse_storages
  WHERE NOT deleted AND is_duplicate_of IS NULL AND organization_id IS NOT NULL
  GROUP BY organization_id) WHERE rank <= 10
"""

WAREHOUSE_WITHOUT_NAN_SQL = """
SELECT entity_id,
       CASE WHEN isnan(disk_size_capacity_bytes) THEN NULL ELSE disk_size_capacity_bytes END AS disk_size_capacity_bytes,
       CASE WHEN isnan(disk_size_used_bytes) THEN NULL ELSE disk_size_used_bytes END AS disk_size_used_bytes
FROM warehouse_storages
"""

LIVE_NAME_DUPLICATES_SQL = """
SELECT organization_id, identifier, count(*) AS n, list_sort(list(entity_id)) AS entity_ids
FROM warehouse_storages
WHERE NOT deleted AND is_duplicate_of IS NULL AND organization_id IS NOT NULL AND identifier IS NOT NULL
GROUP BY organization_id, identifier HAVING count(*) > 1
"""

LIVE_SUMMARY_SQL = """
SELECT organization_id, count(*) AS storages, count(DISTINCT identifier) AS names,
       sum(disk_size_capacity_bytes) AS capacity_bytes, sum(disk_size_used_bytes) AS used_bytes
FROM warehouse_storages WHERE NOT deleted AND is_duplicate_of IS NULL
GROUP BY organization_id
"""
