"""Reports on the label lists that inventory databases declare for their enumerated columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.functions.enums import enum_range, label_lists
from assetflow.sources.tables import read_table

DOMAINS = ["storage_type", "media_type_enum", "capacity_type_enum", "raid_level_enum"]

#: Labels stand in the order of their declared place; labels at one place, in that of their id.
PLACE = ["sort_order", "id"]


def domain_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database, the labels of its four domains side by side in declared order.

    A repeated label keeps its first place; a domain that the database doesn't declare is NULL.
    """
    return enum_range(read_table(spark, data_dir, "enum_labels"), DOMAINS, PLACE, ("database_id",))


def distinct_type_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every different label list declared for storage types or media types, each once."""
    types = read_table(spark, data_dir, "enum_labels").where(F.col("domain").isin("storage_type", "media_type_enum"))
    return label_lists(types, PLACE, ("database_id",)).select(F.col("labels").alias("storage")).distinct()


# Reference SQL for the reports above, over the table enum_labels.

_PLACED = """
WITH placed AS (
    SELECT * FROM enum_labels
    QUALIFY row_number() OVER (PARTITION BY database_id, domain, label ORDER BY sort_order, id) = 1
)
"""

DOMAIN_RANGES_SQL = _PLACED + """
SELECT database_id,
       list(label ORDER BY sort_order, id) FILTER (domain = 'storage_type') AS storage_type,
       list(label ORDER BY sort_order, id) FILTER (domain = 'media_type_enum') AS media_type_enum,
       list(label ORDER BY sort_order, id) FILTER (domain = 'capacity_type_enum') AS capacity_type_enum,
       list(label ORDER BY sort_order, id) FILTER (domain = 'raid_level_enum') AS raid_level_enum
FROM placed GROUP BY database_id
"""

DISTINCT_TYPE_LISTS_SQL = _PLACED + """
SELECT list(label ORDER BY sort_order, id) AS storage FROM placed
WHERE domain = 'storage_type' GROUP BY database_id
UNION
SELECT list(label ORDER BY sort_order, id) FROM placed
WHERE domain = 'media_type_enum' GROUP BY database_id
"""
