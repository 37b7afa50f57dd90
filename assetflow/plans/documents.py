"""Per-document reports over the raw storage records (``storage_records.doc``).

Rows equal in ``seq`` are copies of one submission, so every report first keeps one row
per ``seq`` (a hash-aggregated ``distinct``). Documents are parsed only for the
fields a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.functions.columns import (
    UNSIGNED_DECIMAL_RE,
    char_length,
    gb_to_bytes,
    to_double_or_null,
    to_long_or_null,
)
from assetflow.functions.enums import (
    STORAGE_DOMAINS,
    domain_table,
    enum_add_label,
    enum_ordinal,
    enum_orphans,
    enum_retire_label,
)
from assetflow.functions.jsonfn import allow_duplicate_keys, is_json_object, json_get, with_json_fields
from assetflow.functions.storage_doc import RECORD_COLUMNS, with_typed_fields
from assetflow.operators.ids import assign_ids, max_key
from assetflow.session import new_output_dir, spread
from assetflow.sources.tables import read_table


def _objects(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """``seq`` and ``fields`` (as text) of every document that is a JSON object.

    Copies of a row are still there: reports remove them from their own narrow result, so
    documents never cross the network.
    """
    allow_duplicate_keys(spark)
    docs = read_table(spark, data_dir, "storage_records").where(is_json_object("doc"))
    return with_json_fields(docs, "doc", fields, ["seq"]).select("seq", *[F.col("fields")[x].alias(x) for x in fields])


def organization_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """``organization_id`` of each document as JSON text (strings keep their quotes)."""
    allow_duplicate_keys(spark)
    docs = read_table(spark, data_dir, "storage_records").where(is_json_object("doc"))
    return docs.select("seq", json_get("doc", "organization_id").alias("org_json")).distinct()


def description_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in characters of each document's description."""
    return _objects(spark, data_dir, ["description"]).select(
        "seq", char_length("description").alias("n_chars")
    ).distinct()


def capacity_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity text cast to double and to bigint, NULL where it is not such a number."""
    return (
        _objects(spark, data_dir, ["capacity_gb"])
        .where(F.col("capacity_gb").isNotNull())
        .select(
            "seq",
            to_double_or_null("capacity_gb").alias("capacity_double"),
            to_long_or_null("capacity_gb").alias("capacity_long"),
        )
        .distinct()
    )


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each JSON-object document as a typed record of its 22 fields plus ``invalid_fields``."""
    typed = with_typed_fields(spread(read_table(spark, data_dir, "storage_records")), F.col("doc"), ["seq"])
    return typed.where("doc_ok").select("seq", *RECORD_COLUMNS, "invalid_fields").distinct()


def numeric_text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether capacity and used space are unsigned decimal text (absent used space passes)."""
    allow_duplicate_keys(spark)
    docs = read_table(spark, data_dir, "storage_records")
    parsed = with_json_fields(docs, "doc", ["capacity_gb", "used_gb"], ["seq", is_json_object("doc").alias("ok")])
    ok, cap, used = F.col("ok"), F.col("fields.capacity_gb"), F.col("fields.used_gb")
    return parsed.select(
        "seq",
        F.when(ok, cap.rlike(UNSIGNED_DECIMAL_RE)).alias("capacity_ok"),
        F.when(ok, used.isNull() | used.rlike(UNSIGNED_DECIMAL_RE)).alias("used_ok"),
    ).distinct()


def sizes_in_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity and used space converted from gigabytes to bytes."""
    return _objects(spark, data_dir, ["capacity_gb", "used_gb"]).select(
        "seq",
        gb_to_bytes("capacity_gb").alias("capacity_bytes"),
        gb_to_bytes("used_gb").alias("used_bytes"),
    ).distinct()


def type_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal of storage_type and media_type in their domains (0 outside, NULL if absent)."""
    return _objects(spark, data_dir, ["storage_type", "media_type"]).select(
        "seq",
        enum_ordinal("storage_type", STORAGE_DOMAINS["storage_type"]).alias("storage_type_ord"),
        enum_ordinal("media_type", STORAGE_DOMAINS["media_type"]).alias("media_type_ord"),
    ).distinct()


#: storage_type as it stood before retiring a label: the three kinds plus tape backup.
STORAGE_TYPE_WITH_TAPE = ["SAN", "NAS", "Object", "Tape Backup"]


def retire_storage_type(
    spark: SparkSession,
    data_dir: str,
    label: str = "Tape Backup",
    domain_out: str | None = None,
) -> DataFrame:
    """Retire ``label`` from the storage_type domain and list the documents still using it.

    The shrunken domain table is written to ``domain_out`` (by default a new output folder).
    """
    domains = domain_table(spark, {"storage_type": STORAGE_TYPE_WITH_TAPE})
    remaining = enum_retire_label(domains, "storage_type", label)
    target = domain_out or f"{new_output_dir(spark, 'storage_type_domain')}/domain"
    remaining.write.mode("errorifexists").parquet(target)
    return (
        _objects(spark, data_dir, ["storage_type"])
        .where(F.col("storage_type") == F.lit(label))
        .select("seq", "storage_type")
        .distinct()
    )


def add_storage_type(
    spark: SparkSession,
    data_dir: str,
    label: str = "Tape Backup",
    domain_out: str | None = None,
) -> DataFrame:
    """Append ``label`` to the storage_type domain and list the documents it newly validates.

    The grown domain table is written to ``domain_out`` (by default a new output folder).
    Returns ``(seq, storage_type, ordinal)`` for every JSON-object document whose
    storage_type was outside the old domain and is inside the new one.
    """
    before = domain_table(spark, {"storage_type": STORAGE_DOMAINS["storage_type"]})
    after = enum_add_label(before, "storage_type", label)
    target = domain_out or f"{new_output_dir(spark, 'storage_type_domain')}/domain"
    after.write.mode("errorifexists").parquet(target)
    grown = spark.read.parquet(target).where(F.col("domain") == "storage_type")
    docs = _objects(spark, data_dir, ["storage_type"]).where(F.col("storage_type").isNotNull()).distinct()
    # Domains are label lists of a handful of rows, so broadcasting them is bounded.
    newly = enum_orphans(docs, "storage_type", before, "storage_type")
    return newly.join(
        F.broadcast(grown.select(F.col("label").alias("storage_type"), "ordinal")), "storage_type"
    ).select("seq", "storage_type", "ordinal")


def new_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh entity id per distinct record, after the highest warehouse id, in seq order."""
    seqs = read_table(spark, data_dir, "storage_records").select("seq").distinct()
    base = max_key(read_table(spark, data_dir, "warehouse_storages"), "entity_id")
    return assign_ids(seqs, [F.col("seq")], base, name="new_id")
