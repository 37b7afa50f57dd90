"""Typed tables, appends and constraint checks.

Parquet tables take no UPDATE, DELETE or key constraints, so edits are DataFrame
transforms and constraints are checks that return the offending rows. Tables are
external catalog tables at a location the caller chooses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Table property with the names of the columns that were declared ``NOT NULL``.
REQUIRED = "required"


def create_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Drop table ``name`` if it exists, then create it with column DDL ``ddl`` at ``location``.

    ``VARCHAR(n)`` columns are length-checked by Spark on every write. Spark forgets the
    ``NOT NULL`` of Parquet tables, so the table property ``required`` keeps the names of
    these columns, and :func:`insert_rows` checks them.
    """
    required = ",".join(f.name for f in StructType.fromDDL(ddl) if not f.nullable)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}' TBLPROPERTIES ('{REQUIRED}' = '{required}')")


def required_columns(spark: SparkSession, name: str) -> list[str]:
    """The columns of table ``name`` that were declared ``NOT NULL``."""
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == REQUIRED).first()
    return [c for c in found["value"].split(",") if c] if found else []


def align_to(df: DataFrame, target: DataFrame) -> DataFrame:
    """``df`` with the columns of ``target`` by name; missing ones NULL, extra ones dropped."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema.fields
        ]
    )


def insert_rows(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to table ``name`` matching columns by name; returns the table afterwards.

    A NULL in a column declared ``NOT NULL`` is an error, and nothing is appended.
    """
    missing = lambda c: F.raise_error(F.lit(f"NULL in column {c} of table {name}, which is declared NOT NULL"))
    aligned = align_to(rows, spark.table(name))
    aligned.withColumns({c: F.coalesce(c, missing(c)) for c in required_columns(spark, name)}).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def check_columns(df: DataFrame, key: str, rules: dict[str, dict]) -> DataFrame:
    """One row ``(key, col, rule)`` per violated rule of a row.

    ``rules`` maps a column to ``{"not_null": bool, "max_length": int | None}``; lengths
    count Unicode characters.
    """
    checks = []
    for col, rule in rules.items():
        if rule.get("not_null"):
            checks.append(F.when(F.col(col).isNull(), F.struct(F.lit(col).alias("col"), F.lit("not_null").alias("rule"))))
        if rule.get("max_length") is not None:
            checks.append(
                F.when(
                    F.char_length(F.col(col)) > F.lit(rule["max_length"]),
                    F.struct(F.lit(col).alias("col"), F.lit("max_length").alias("rule")),
                )
            )
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(key, F.explode(found).alias("v")).select(key, "v.col", "v.rule")


def check_primary_key(df: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """Key values with a NULL part or occurring more than once, with their row counts.

    NULL parts compare equal for the grouping, as in ``GROUP BY``.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_col), F.max(any_null).alias("_null")
    )
    return counted.where((F.col(count_col) > 1) | F.col("_null")).drop("_null")


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows with a non-null key matching no parent row."""
    return child.where(F.col(child_key).isNotNull()).join(
        parent.select(F.col(parent_key).alias("_pk")), F.col(child_key) == F.col("_pk"), "left_anti"
    )


def reject_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is non-null and occurs exactly once."""
    once = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")
    return df.where(F.col(key).isNotNull()).join(once, key, "left_semi")
