"""Relational building blocks: filters, joins, grouping helpers and ordering.

All are thin, declarative compositions of DataFrame operators; Catalyst pushes the
filters and projections into the scans and adaptive execution picks join algorithms
(broadcast only when the measured size of a side is under the broadcast threshold).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Rows where every named column equals its value (AND); NULL never matches."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_in_list(df: DataFrame, col: str, values: list[object]) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly; NULL never matches."""
    return df.where(F.col(col).isin(list(values)))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches the case-sensitive LIKE ``pattern``; NULL never matches."""
    return df.where(F.col(col).like(pattern))


def semi_join(df: DataFrame, other: DataFrame, on: list[str] | Column) -> DataFrame:
    """Rows of ``df`` with at least one match in ``other`` (each row once)."""
    return df.join(other, on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: list[str] | Column) -> DataFrame:
    """Rows of ``df`` with no match in ``other``; NULL keys match nothing, so they stay."""
    return df.join(other, on, "left_anti")


def lookup_join(df: DataFrame, dim: DataFrame, left_key: str, right_key: str, cols: list[str]) -> DataFrame:
    """Attach ``cols`` of the row of ``dim`` whose unique ``right_key`` equals ``left_key``.

    Every row of ``df`` stays exactly once; columns are NULL without a match.
    """
    picked = dim.select(F.col(right_key).alias("_lk"), *cols)
    return df.join(picked, F.col(left_key) == F.col("_lk"), "left").drop("_lk")


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows for which ``cond`` is not true; a row whose condition is NULL is kept."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: Column, changes: dict[str, Column]) -> DataFrame:
    """Rows with ``changes`` applied where ``cond`` is true; other rows unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(
        *[
            F.when(hit, changes[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in changes
            else F.col(c)
            for c in df.columns
        ]
    )


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """Distinct key values, all parts non-null, that occur in more than one row, with counts."""
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    return (
        df.where(non_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def last_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the one with the highest ``order`` value (ties: any)."""
    others = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    Planned as a distributed top-k (partial top-k per task, then one merge of k rows per
    task); the rank window then runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
