"""Relational databases as a source and a sink, through Spark's JDBC data source.

Reads are parallel: a numeric, date or timestamp column is split into ``num_partitions``
ranges and each task reads its range over its own connection. Query parameters are
never formatted into SQL text; they are DataFrame filters, which Spark pushes down to
the database as a ``WHERE`` clause with literals quoted by the database dialect.

Appends write each partition in one transaction over its own connection, so the
number of partitions is the number of concurrent connections; keep it within what the
database accepts. A task that is retried after its transaction committed writes its
rows again, so targets that must not see repeats should carry a unique key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def connection_options(
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10000,
) -> dict[str, str]:
    """Options naming a table (or a parenthesised subquery with an alias) at ``url``.

    ``properties`` carries the driver class, user, password and any driver setting.
    """
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    options.update({k: str(v) for k, v in (properties or {}).items()})
    return options


def partition_options(column: str, lower: object, upper: object, num_partitions: int) -> dict[str, str]:
    """Options splitting a read into ``num_partitions`` ranges of ``column``.

    The bounds only set the stride: rows outside them are still read, by the first and
    last partitions.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if lower is None or upper is None:
        raise ValueError("both bounds are needed for a partitioned read")
    if not lower < upper:
        raise ValueError("lower bound must be below the upper bound")
    return {
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(num_partitions),
    }


def equality_filter(params: dict[str, object]) -> Column | None:
    """``col = value`` tests joined by AND; a list or tuple value is an ``IN`` test."""
    cond = None
    for name, value in params.items():
        test = F.col(name).isin(list(value)) if isinstance(value, (list, tuple)) else F.col(name) == F.lit(value)
        cond = test if cond is None else cond & test
    return cond


def column_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None
) -> tuple[object, object]:
    """``(min, max)`` of ``column``, computed by the database (aggregate pushed down)."""
    reader = spark.read.format("jdbc").options(**connection_options(url, table, properties))
    row = reader.option("pushDownAggregate", "true").load().agg(F.min(column), F.max(column)).first()
    return row[0], row[1]


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    params: dict[str, object] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 1,
    bounds: tuple[object, object] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` at ``url`` matching ``params``, read in parallel ranges.

    With ``partition_column`` and more than one partition the read is split into ranges
    of that column; ``bounds`` defaults to its minimum and maximum in the database.
    """
    options = connection_options(url, table, properties)
    if partition_column and num_partitions > 1:
        lower, upper = bounds if bounds is not None else column_bounds(spark, url, table, partition_column, properties)
        if lower is not None and upper is not None and lower < upper:
            options.update(partition_options(partition_column, lower, upper, num_partitions))
    df = spark.read.format("jdbc").options(**options).load()
    cond = equality_filter(params or {})
    return df.where(cond) if cond is not None else df


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    max_connections: int | None = None,
) -> None:
    """Append the rows of ``df`` to ``table`` at ``url`` in batched inserts.

    ``max_connections`` caps the writing tasks (Spark coalesces to that many partitions).
    """
    options = connection_options(url, table, properties)
    options["batchsize"] = str(batch_size)
    if max_connections:
        options["numPartitions"] = str(max_connections)
    df.write.format("jdbc").options(**options).mode("append").save()
