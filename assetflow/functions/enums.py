"""Categorical domains: ordered label lists kept as data.

A domain is a small table ``(domain, label, ordinal)``; validating a column against it is
``array_position`` over the label literal, which runs inside generated code. Adding or
retiring a label yields a new domain table, and retiring reports the rows still using it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Label lists of the storage document fields, in declared order.
STORAGE_DOMAINS: dict[str, list[str]] = {
    "storage_type": ["SAN", "NAS", "Object"],
    "media_type": ["HDD", "SSD", "Tape, Object"],
    "capacity_type": ["Raw", "Usable"],
    "raid_level": ["0", "1", "5", "6", "10"],
}


def enum_ordinal(c: Column | str, labels: list[str]) -> Column:
    """1-based position of the value among ``labels`` (exact match), 0 if absent, NULL for NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(x) for x in labels]), col).cast("int")


def enum_value(c: Column | str, labels: list[str]) -> Column:
    """The value when it is one of ``labels``, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(enum_ordinal(col, labels) > 0, col)


def domain_table(spark: SparkSession, domains: dict[str, list[str]]) -> DataFrame:
    """Domains as rows ``(domain, label, ordinal)``."""
    rows = [(name, label, i + 1) for name, labels in domains.items() for i, label in enumerate(labels)]
    return spark.createDataFrame(rows, "domain string, label string, ordinal int")


def enum_add_label(domain_rows: DataFrame, domain: str, label: str) -> DataFrame:
    """Append ``label`` at the end of ``domain`` (no-op if already present)."""
    existing = domain_rows.where((F.col("domain") == domain) & (F.col("label") == label))
    nxt = domain_rows.where(F.col("domain") == domain).agg(
        F.coalesce(F.max("ordinal"), F.lit(0)).alias("m")
    )
    added = (
        nxt.select(F.lit(domain).alias("domain"), F.lit(label).alias("label"), (F.col("m") + 1).cast("int").alias("ordinal"))
        .join(existing.select("domain"), "domain", "left_anti")
    )
    return domain_rows.unionByName(added)


def label_lists(labels: DataFrame, place: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """One row per domain (and value of the columns ``by``) with its ``labels`` in declared order.

    ``place`` names the columns that order the labels. A label that a domain declares more
    than once stands at its first place only. Labels are compared exactly.
    """
    first = labels.groupBy(*by, "domain", "label").agg(F.min(F.struct(*place)).alias("place"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "label")))
    return first.groupBy(*by, "domain").agg(F.transform(in_order, lambda x: x["label"]).alias("labels"))


def enum_range(labels: DataFrame, names: list[str], place: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """The label lists of the named domains side by side, one array column per domain.

    A domain without labels is NULL. There is one row per value of the columns ``by``, also
    where none of these domains is declared.
    """
    return label_lists(labels, place, by).groupBy(*by).pivot("domain", names).agg(F.first("labels"))


def enum_retire_label(domain_rows: DataFrame, domain: str, label: str) -> DataFrame:
    """The domain table without ``label``; the remaining labels keep their order, renumbered."""
    kept = domain_rows.where(~((F.col("domain") == domain) & (F.col("label") == label)))
    # A domain holds a handful of labels, so a window per domain is small.
    w = Window.partitionBy("domain").orderBy("ordinal")
    return kept.withColumn("ordinal", F.row_number().over(w).cast("int"))


def enum_orphans(df: DataFrame, col: str, domain_rows: DataFrame, domain: str) -> DataFrame:
    """Rows of ``df`` whose non-null ``col`` is not a label of ``domain`` in ``domain_rows``."""
    labels = domain_rows.where(F.col("domain") == domain).select(F.col("label").alias("_label"))
    return df.where(F.col(col).isNotNull()).join(
        labels, F.col(col) == F.col("_label"), "left_anti"
    )
