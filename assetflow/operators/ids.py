"""Distributed positions and key assignment.

A global ``row_number()`` window runs on a single task, and ``monotonically_increasing_id``
depends on the partitioning. Instead the rows are range-partitioned on the order key and
sorted within partitions; each row records its partition and its index there, and the
result is materialised. Each partition is counted, and a partition's rows are numbered
from the sum of the counts of the partitions before it. Only the
per-partition counts (one row per partition) are broadcast. The result is the rank of
each row in the total order, so it does not depend on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from assetflow.session import checkpoint_dir, materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def _num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(
    df: DataFrame,
    order: list[Column | str],
    name: str = "pos",
    start: int | Column = 1,
) -> DataFrame:
    """Add column ``name`` = ``start`` + the 0-based rank of the row under ``order``.

    ``order`` must be a total order (ties broken by a key), or tied rows get positions in
    an arbitrary but fixed order. ``start`` may be a literal or a single-value column
    expression usable in a cross-row-free ``select`` (for example a scalar from a join).
    """
    checkpoint_dir(df.sparkSession)
    cols = df.columns
    ordered = df.repartitionByRange(_num_partitions(df), *order).sortWithinPartitions(*order)
    tagged = materialize(
        ordered.select(
            *cols,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        ),
        "ranked",
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total over partitions is small by construction.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    base = start if isinstance(start, Column) else F.lit(start)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *cols, (base + F.col("_off") + local).cast("long").alias(name)
    )


def assign_ids(
    rows: DataFrame,
    order: list[Column | str],
    existing_max: int,
    name: str = "new_id",
) -> DataFrame:
    """Give rows fresh keys ``existing_max + 1, existing_max + 2, ...`` in ``order``.

    Keys are unique, consecutive and increase with the order key.
    """
    return with_positions(rows, order, name=name, start=existing_max + 1)


def max_key(df: DataFrame, col: str) -> int:
    """Largest value of ``col`` (0 for an empty table), computed with a global aggregate."""
    row = df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long")).first()
    return int(row[0])
