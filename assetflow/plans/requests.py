"""Reports over merge and split requests (``storage_requests``).

A request's ``child_array`` is a JSON array of storage documents. Per-request results are
computed with array functions on the row itself (no shuffle); only the reports that
compare against the warehouse join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.functions.columns import array_length, concat_skip_nulls
from assetflow.functions.jsonfn import (
    allow_duplicate_keys,
    json_array_documents,
    json_array_elements,
    json_array_length,
    variant_is_object,
    variant_text,
)
from assetflow.operators.relational import anti_join
from assetflow.sources.tables import read_table

def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_duplicate_keys(spark)
    return read_table(spark, data_dir, "storage_requests")


def child_field(child: Column, key: str) -> Column:
    """Field ``key`` of a child document as text, numbers as written; NULL for non-object elements.

    A key path finds nothing in arrays and scalars, so no separate object test is needed.
    """
    plain = variant_text(child["plain"], key)
    return F.when(plain.rlike(r"^[\[{]"), plain).otherwise(variant_text(child["written"], key))


def child_names(child_array: Column | str) -> Column:
    """Identifiers of the children in array order, NULL for non-objects or missing names."""
    return F.transform(json_array_documents(child_array), lambda child: child_field(child, "identifier"))


def repeated_values(values: Column) -> Column:
    """Distinct non-null values occurring at least twice, sorted by code point.

    Sorting first and comparing neighbours keeps this O(n log n) per array.
    Pass a column reference: the array is read once per element.
    """
    s = F.array_sort(F.filter(values, lambda x: x.isNotNull()))
    return F.array_distinct(
        F.filter(s, lambda x, i: (i > 0) & (x == F.element_at(s, i)))
    )


def parent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of parent ids per request (0 for an empty list, NULL for NULL)."""
    return read_requests(spark, data_dir).select(
        "request_id", array_length("parent_ids").cast("int").alias("n_parents")
    )


def children_beside_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child identifiers and parent ids side by side per position, the shorter list NULL-padded."""
    req = read_requests(spark, data_dir).where(
        json_array_length("child_array").isNotNull() & F.col("parent_ids").isNotNull()
    )
    zipped = F.arrays_zip(child_names("child_array").alias("identifier"), F.col("parent_ids").alias("parent_id"))
    return req.select("request_id", F.posexplode(zipped).alias("pos", "z")).select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("z")["identifier"].alias("identifier"),
        F.col("z")["parent_id"].alias("parent_id"),
    )


def duplicate_child_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the child names occurring more than once, sorted and comma-joined."""
    req = read_requests(spark, data_dir).where(json_array_length("child_array").isNotNull())
    named = req.select("request_id", child_names("child_array").alias("_names"))
    dups = repeated_values(F.col("_names"))
    return named.select(
        "request_id", F.when(F.size(dups) > 0, F.array_join(dups, ",")).alias("dup_names")
    )


def ordered_child_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the child identifiers as one array in array order."""
    req = read_requests(spark, data_dir).where(json_array_length("child_array").isNotNull())
    return req.select("request_id", child_names("child_array").alias("names"))


def first_child_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization and identifier of each request's first child, as text."""
    req = read_requests(spark, data_dir).where(json_array_length("child_array") > 0)
    first = F.try_element_at(json_array_documents("child_array"), F.lit(1))
    return req.select(
        "request_id",
        child_field(first, "organization_id").alias("first_org"),
        child_field(first, "identifier").alias("first_identifier"),
    )


def child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per object child: request_id, pos, identifier, organization_id."""
    return (
        read_requests(spark, data_dir)
        .select("request_id", F.posexplode(json_array_documents("child_array")).alias("pos", "child"))
        .where(variant_is_object(F.col("child.plain")))
        .select(
            "request_id",
            F.col("pos").cast("int").alias("pos"),
            child_field(F.col("child"), "identifier").alias("identifier"),
            child_field(F.col("child"), "organization_id").alias("organization_id"),
        )
    )


def child_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per array element: request_id, pos and the element as JSON text."""
    elements = read_requests(spark, data_dir).select("request_id", F.posexplode(json_array_elements("child_array")).alias("pos", "v"))
    return elements.select(
        "request_id", F.col("pos").cast("int").alias("pos"), F.to_json(F.col("v")).alias("elem")
    )


def child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of top-level elements of each request's child array (NULL if not an array)."""
    return read_requests(spark, data_dir).select(
        "request_id", json_array_length("child_array").alias("n_children")
    )


def merge_rule_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge rule message built with NULL-skipping concatenation."""
    msg = concat_skip_nulls(
        F.lit("More than "), array_length("parent_ids"), F.lit(" parents required for "),
        "storage_action",
    )
    return read_requests(spark, data_dir).select("request_id", msg.alias("message"))


def orphan_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (request, parent id) pairs whose parent matches no warehouse storage."""
    parents = (
        read_requests(spark, data_dir)
        .select("request_id", F.explode(F.array_distinct("parent_ids")).alias("parent_id"))
        .where(F.col("parent_id").isNotNull())
    )
    known = read_table(spark, data_dir, "warehouse_storages").select(F.col("entity_id").alias("parent_id"))
    return anti_join(parents, known, ["parent_id"]).select("request_id", "parent_id")


# Reference SQL for the reports above, over a table named storage_requests.

PARENT_COUNTS_SQL = "SELECT request_id, CAST(len(parent_ids) AS INTEGER) AS n_parents FROM storage_requests"

MERGE_RULE_MESSAGES_SQL = """
SELECT request_id,
       concat('More than ', CAST(len(parent_ids) AS VARCHAR), ' parents required for ', storage_action) AS message
FROM storage_requests
"""

ORPHAN_PARENTS_SQL = """
SELECT DISTINCT request_id, parent_id
FROM (SELECT request_id, unnest(parent_ids) AS parent_id FROM storage_requests)
WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT entity_id FROM warehouse_storages)
"""
