"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes what the stage before it kept. ``run`` writes every stage's result as
Parquet into the shared checkpoint folder and reads it back, so a lost executor costs
only tasks of the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.llm.near_duplicates import near_duplicate_groups
from assetflow.llm.packing import pack
from assetflow.llm.quality import keep_good, train_quality_model
from assetflow.llm.repeats import remove_repeats
from assetflow.llm.texts import documents, given_ids, unique_ids
from assetflow.session import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted to all labels, rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return keep_good(docs, train_quality_model(documents(spark, data_dir), labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Identical rows are one document. Different texts under one id, or without an id, are
    documents of their own.
    """
    rows, given = unique_ids(docs, once=True)
    kept = rows.join(near_duplicate_groups(rows).where("kept").select("doc_id"), "doc_id", "left_semi")
    return given_ids(kept, given, "doc_id").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; no document is dropped, also without an id.

    Where a cut falls inside a character, the rest of that character goes too.
    """
    rows, given = unique_ids(docs)
    cut = remove_repeats(rows, whole=True).select(F.col("doc_id").alias("of_doc"), F.col("kept").cast("string").alias("kept_text"))
    rest = rows.drop("text", "n_chars").join(cut, F.col("doc_id") == F.col("of_doc"))
    texts = rest.withColumn("text", F.col("kept_text")).withColumn("n_chars", F.length("kept_text").cast("long"))
    return given_ids(texts, given, "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack what is left, holding the mixture of sources steady."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed sequences."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
