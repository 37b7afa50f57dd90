"""The storage asset document: its 22 declared fields, their typing and the ingest rules.

Every field is first read as text and then typed with ``try_cast`` and domain checks, so
that a field that is present but cannot be typed can be told apart from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.functions.columns import UNSIGNED_DECIMAL_RE
from assetflow.functions.enums import STORAGE_DOMAINS, enum_value
from assetflow.functions.jsonfn import allow_duplicate_keys, is_json_object, metric_decimal, with_json_fields

#: Text fields of the document.
TEXT_FIELDS = [
    "organization_id", "identifier", "capacity_gb", "used_gb", "LUN", "pool", "label",
    "description", "used_for", "file_system", "access_frequency", "dns_name",
]
#: Fields restricted to a label list.
ENUM_FIELDS = ["storage_type", "media_type", "capacity_type", "raid_level"]
#: Performance metrics, typed as decimal(38,9).
METRIC_FIELDS = [
    "mean_iops", "peak_iops", "mean_throughput", "peak_throughput",
    "mean_disk_latency", "peak_disk_latency",
]
DOC_FIELDS = TEXT_FIELDS + ENUM_FIELDS + METRIC_FIELDS

#: Column order of a typed document.
RECORD_COLUMNS = [
    "organization_id", "identifier", "capacity_gb", "used_gb", "storage_type", "media_type",
    "capacity_type", "raid_level", "LUN", "pool", "label", "description", "used_for",
    "file_system", "access_frequency", "dns_name", *METRIC_FIELDS,
]

# Outcome messages of the ingest rules, in rule order.
MSG_INVALID_DOCUMENT = "Invalid document"
MSG_INVALID_VALUE = "Invalid value for "
MSG_MANDATORY = "Mandatory fields not filled."
MSG_ORG_MISSING = "Organization id missing."
MSG_ALREADY_PRESENT = "Identifier(s) already present in warehouse."
MSG_CAPACITY = "Capacity must numeric."
MSG_USED = "Used must be numeric."


def with_typed_fields(
    df: DataFrame, doc: Column, keep: list[str], written: Column | None = None, is_object: Column | None = None
) -> DataFrame:
    """``keep`` columns plus ``doc_ok``, the 22 typed fields and ``invalid_fields``.

    ``doc_ok`` is true when the text is a JSON object. Enum fields keep only labels of
    their domain, metrics become decimal(38,9); ``invalid_fields`` lists, sorted, the
    enum and metric fields that are present but not typeable. ``written`` is the document
    with its numbers quoted and ``is_object`` whether it is an object, if the caller has
    them already.
    """
    allow_duplicate_keys(df.sparkSession)
    doc_ok = is_json_object(doc) if is_object is None else is_object
    parsed = with_json_fields(df, doc, DOC_FIELDS, [*keep, doc_ok.alias("doc_ok")], written)
    raw, ok, number = F.col("fields"), F.col("doc_ok"), F.col("numbers")
    typed = {}
    bad = {}
    for f in TEXT_FIELDS:
        typed[f] = F.when(ok, raw[f])
    for f in ENUM_FIELDS:
        v = enum_value(raw[f], STORAGE_DOMAINS[f])
        typed[f] = F.when(ok, v)
        bad[f] = raw[f].isNotNull() & v.isNull()
    for f in METRIC_FIELDS:
        v = metric_decimal(raw[f], number[f])
        typed[f] = F.when(ok, v)
        bad[f] = raw[f].isNotNull() & v.isNull()
    invalid = F.filter(
        F.array(*[F.when(bad[f], F.lit(f)) for f in sorted(bad)]), lambda x: x.isNotNull()
    )
    return parsed.select(
        *keep,
        ok,
        *[typed[f].alias(f) for f in RECORD_COLUMNS],
        F.when(ok, invalid).alias("invalid_fields"),
    )


def local_failure(rec_cols: dict[str, Column]) -> tuple[Column, Column]:
    """Messages of the record-local rules, split around the name check.

    Returns ``(before, after)``: the first failing message among rules 0-2 (bad document,
    bad value, mandatory fields, organization) and among rules 4-5 (numeric capacity and
    used space), each NULL when those rules pass. The name check (rule 3) sits between
    them and needs the other records, so callers combine the three.
    """
    c = rec_cols
    before = (
        F.when(~c["doc_ok"], F.lit(MSG_INVALID_DOCUMENT))
        .when(F.size(c["invalid_fields"]) > 0, F.concat(F.lit(MSG_INVALID_VALUE), c["invalid_fields"][0]))
        .when(c["identifier"].isNull() | c["capacity_gb"].isNull(), F.lit(MSG_MANDATORY))
        .when(c["organization_id"].isNull(), F.lit(MSG_ORG_MISSING))
    )
    after = (
        F.when(~c["capacity_gb"].rlike(UNSIGNED_DECIMAL_RE), F.lit(MSG_CAPACITY))
        .when(c["used_gb"].isNotNull() & ~c["used_gb"].rlike(UNSIGNED_DECIMAL_RE), F.lit(MSG_USED))
    )
    return before, after


def usage_values(c: dict[str, Column]) -> Column:
    """The nested usage document of a storage configuration row, as JSON text with nulls kept."""
    def metric(prefix: str, unit: str) -> Column:
        return F.struct(
            c[f"mean_{prefix}"].alias("mean_value"),
            F.lit(None).cast("string").alias("acceptability"),
            c[f"peak_{prefix}"].alias("peak_value"),
            F.lit(unit).alias("unit"),
        )

    doc = F.struct(
        metric("iops", "ps").alias("iops"),
        metric("throughput", "ms").alias("throughput"),
        metric("disk_latency", "bps").alias("disk_latency"),
        F.struct(c["access_frequency"].alias("acceptability")).alias("access_frequency"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})
