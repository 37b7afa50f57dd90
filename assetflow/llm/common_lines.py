"""Lines that many documents share, such as menus, notices and footers, dropped everywhere.

Every line is hashed in its normal form, the documents that hold a hash are counted, and
lines over the threshold are dropped by their position. Only hashes and positions are
shuffled for this; texts move once, to meet the positions of their dropped lines. A
document lists each hash once, and hashes are counted before they are shuffled, so a line
that most documents hold costs a row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.llm.texts import documents, given_ids, lower_ascii, unique_ids
from assetflow.session import materialize

SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column, min_chars: int) -> Column:
    """The hash of every line in its normal form, in order; null for lines that are too short.

    White space at both ends and the case of A-Z don't count.
    """
    line = lambda x: F.btrim(x, F.lit(SPACE))
    key = lambda x: F.when(F.char_length(line(x)) >= min_chars, F.xxhash64(line(x)))
    return F.transform(F.split(lower_ascii(text), "\n"), key)


def without_places(lines: str, places: str) -> Column:
    """The array ``lines`` without the elements at the sorted positions ``places``, from 0."""
    starts = F.concat(F.array(F.lit(-1)), places)
    ends = F.concat(places, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are split at
    line feeds; a null or empty text is one empty line. Lines of fewer than ``min_chars``
    characters in their normal form always stay. Returns one row per document: ``doc_id``,
    ``n_lines`` (before), ``n_dropped`` and ``text``, the other lines in order. Every row is
    a document of its own, also one that repeats another, shares its id or has none.

    Lines are compared by 64-bit hashes: with a billion common lines, about one in 20
    billion other lines would be taken for one of them.
    """
    docs, given = unique_ids(docs.select("doc_id", "text"))
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    keys = materialize(docs.select("doc_id", line_keys(F.col("text"), min_chars).alias("keys")), "line_keys")
    held = keys.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
    common = held.groupBy("key").agg(F.count("*").alias("held_by")).where(F.col("held_by") >= min_docs)
    places = keys.select("doc_id", F.posexplode("keys").alias("place", "key")).where("key is not null")
    dropped = places.join(common, "key", "left_semi").groupBy("doc_id").agg(F.sort_array(F.collect_list("place")).alias("dropped"))
    lines = docs.join(dropped, "doc_id", "left").select(
        "doc_id", F.split("text", "\n").alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )
    kept = lines.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"),
        F.array_join(without_places("lines", "dropped"), "\n").alias("text"),
    )
    return given_ids(kept, given, "doc_id")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines go because ten documents hold them, and a digest of the rest."""
    return drop_common_lines(documents(spark, data_dir)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
