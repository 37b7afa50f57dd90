"""Reading document texts inside Arrow-batched Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.session import materialize


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def unique_ids(docs: DataFrame, once: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """``docs`` with a ``doc_id`` of its own for every row, and the ids given before.

    Of rows with one id, the first by a hash of the text keeps it; the others, and rows
    without an id, get numbers above all ids. With ``once``, identical rows count as one.
    The second result is for ``given_ids``; it is None if all ids were unique already.
    """
    times = docs.groupBy("doc_id").agg(F.count("*").alias("times"))
    shared = materialize(times.where("times > 1 or doc_id is null").select("doc_id"), "shared_ids")
    if shared.isEmpty():
        return docs, None
    top = docs.agg(F.coalesce(F.max("doc_id"), F.lit(-1))).first()[0]
    apart = docs.join(shared, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    apart = (apart.distinct() if once else apart).withColumn("number", F.monotonically_increasing_id())
    apart = apart.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "number")
    apart = materialize(apart.withColumn("number", F.lit(top + 1) + F.monotonically_increasing_id()), "apart")
    firsts = apart.where("doc_id is not null").groupBy("doc_id").agg(F.min("number").alias("first")).withColumnRenamed("doc_id", "first_id")
    apart = apart.join(firsts, F.col("number") == F.col("first"), "left").withColumn("own_id", F.coalesce("first_id", "number"))
    rest = docs.where("doc_id is not null").join(shared, "doc_id", "left_anti")
    rows = rest.unionByName(apart.withColumn("doc_id", F.col("own_id")).select(docs.columns))
    return rows, apart.where("first_id is null").select("own_id", F.col("doc_id").alias("given_id"))


def given_ids(found: DataFrame, given: DataFrame | None, *columns: str) -> DataFrame:
    """``found`` with the ids in ``columns`` as they were before ``unique_ids``."""
    for column in columns if given is not None else ():
        old = F.when(F.col("own_id").isNull(), F.col(column)).otherwise(F.col("given_id"))
        found = found.join(given, F.col(column) == F.col("own_id"), "left").withColumn(column, old).select(found.columns)
    return found


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def fold(column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def byte_views(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of a batch, without copying; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield data[start:end]


def strings(column: pa.Array) -> list[str]:
    """The texts of a batch; null counts as empty."""
    return ["" if text is None else text for text in column.to_pylist()]
