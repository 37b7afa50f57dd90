"""Storage ingest: validate JSON asset documents and normalise accepted ones into five tables.

Each document is judged as if submitted one at a time in call order: it fails the name
rule when its ``(organization_id, identifier)`` is live in the warehouse or was accepted
from an earlier document. As a set-based job this needs no loop: within one name, every
valid document exempted by its ``excluded_name`` is accepted, and the earliest valid
non-exempt one is accepted when the name is not live and no exempt document precedes
it. One grouped aggregate over the name (partial aggregation before the shuffle, so a
hot name costs one row per map task) and one join back give every verdict; skewed join
partitions are split by adaptive execution.

Documents are parsed once where they are read and materialised; every decision then
runs on narrow rows (seq, order key, name, rule messages). Ids come from one distributed
ranking of the narrow verdicts with accepted ones first, and whole documents move once,
in the join that attaches ids to accepted records for the five output tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.functions.columns import gb_to_bytes, ntz_literal, run_time, utc_literal
from assetflow.functions.storage_doc import (
    MSG_ALREADY_PRESENT,
    local_failure,
    with_typed_fields,
    usage_values,
)
from assetflow.operators.ids import max_key, with_positions
from assetflow.session import checkpoint_dir, materialize, new_output_dir, spread
from assetflow.sources.tables import read_table

STORAGE_TABLES = [
    "captures", "entity", "entity_storages", "storages_lun_detail", "storage_configuration",
]
OUTCOME_COLUMNS = ["seq", "status", "description", "entity_id"]

CAPTURE_SOURCE = "WEB MANUAL IMPORT"
ENTITY_TYPE = "STORAGE"
ENTITY_PARENT_TYPE = "STORAGE_FOLDER"
ENTITY_SOURCE = "Manual WEB Upload"
VC_ID = "-1"


def live_rows(warehouse: DataFrame) -> DataFrame:
    """Warehouse rows that count for name checks: not deleted and not marked as duplicates."""
    return warehouse.where(~F.col("deleted") & F.col("is_duplicate_of").isNull())


def live_keys(warehouse: DataFrame) -> DataFrame:
    """``(organization_id, identifier)`` of live warehouse rows (repeats possible)."""
    return live_rows(warehouse).select("organization_id", "identifier")


def parse_records(records: DataFrame, order: list[str]) -> DataFrame:
    """Every record row typed, with its record-local rule messages, materialised once.

    Parsing happens where the rows are read (no shuffle); the result keeps the copies of
    a submission, which the narrow decision step below collapses. ``_pre`` holds the first
    failing rule among 0-2 and ``_post`` among 4-5.
    """
    keyed = spread(records).select(
        "seq",
        "doc",
        F.struct(*[F.col(c) for c in order]).alias("_ord"),
        F.coalesce(F.col("excluded_name"), F.lit("")).alias("_excluded"),
    )
    typed = with_typed_fields(keyed, F.col("doc"), ["seq", "_ord", "_excluded"])
    before, after = local_failure({name: F.col(name) for name in typed.columns})
    # Materialised: a filter on these columns would otherwise be pushed into the parse.
    return materialize(typed.select("*", before.alias("_pre"), after.alias("_post")), "records")


#: The columns the verdicts need; decisions run on these alone, never on whole documents.
NARROW = ["seq", "_ord", "_excluded", "organization_id", "identifier", "_pre", "_post"]


def decide(parsed: DataFrame, live: DataFrame, restrict_live: bool = False) -> DataFrame:
    """``(seq, _ord, status, description)`` per distinct seq, judged in ``_ord`` order.

    ``live`` holds the names that block non-exempt documents from the start. With
    ``restrict_live`` the names are first cut down to those the records claim (a semi
    join the planner can broadcast when the records are few, as in a stream batch),
    so a large set of taken names is filtered where it is read instead of aggregated.
    """
    # Copies agree in every column, so a hash distinct of the narrow rows keeps one per seq.
    staged = parsed.select(*NARROW).distinct()
    valid = F.col("_pre").isNull() & F.col("_post").isNull()
    exempt = F.col("identifier") == F.col("_excluded")
    claims = staged.where(F.col("_pre").isNull()).select(
        "organization_id",
        "identifier",
        F.lit(False).alias("_live"),
        F.when(valid & exempt, F.col("_ord")).alias("_ev"),
        F.when(valid & ~exempt, F.col("_ord")).alias("_nv"),
    )
    ord_type = parsed.schema["_ord"].dataType
    if restrict_live:
        live = live.join(claims.select("organization_id", "identifier").distinct(), ["organization_id", "identifier"], "left_semi")
    blockers = live.select(
        "organization_id",
        "identifier",
        F.lit(True).alias("_live"),
        F.lit(None).cast(ord_type).alias("_ev"),
        F.lit(None).cast(ord_type).alias("_nv"),
    )
    per_name = (
        claims.unionByName(blockers)
        .groupBy("organization_id", "identifier")
        .agg(F.max("_live").alias("_live"), F.min("_ev").alias("_ev"), F.min("_nv").alias("_nv"))
    )
    first_nonexempt = F.when(
        ~F.col("_live") & (F.col("_ev").isNull() | (F.col("_ev") > F.col("_nv"))), F.col("_nv")
    )
    per_name = per_name.select(
        "organization_id", "identifier", "_live",
        F.least(F.col("_ev"), first_nonexempt).alias("_first"),
    )
    joined = staged.join(per_name, ["organization_id", "identifier"], "left")
    name_taken = (
        F.col("_pre").isNull()
        & ~exempt
        & (F.coalesce(F.col("_live"), F.lit(False)) | (F.col("_first") < F.col("_ord")))
    )
    description = F.coalesce(
        F.col("_pre"), F.when(name_taken, F.lit(MSG_ALREADY_PRESENT)), F.col("_post")
    )
    status = F.when(description.isNull(), F.lit("Success")).otherwise(F.lit("Failed"))
    return joined.select("seq", "_ord", status.alias("status"), description.alias("description"))


def number_accepted(decided: DataFrame, entity_base: int, capture_base: int) -> DataFrame:
    """Give accepted rows new ``entity_id`` and ``capture_id`` in ``_ord`` order.

    One ranking with accepted rows first: their positions 1..A are their ranks among
    accepted rows. Failed rows keep NULL ids.
    """
    failed_first = F.col("status") != F.lit("Success")
    ranked = with_positions(decided, [failed_first, F.col("_ord")], name="_pos", start=1)
    ok = F.col("status") == F.lit("Success")
    return ranked.select(
        *[c for c in decided.columns],
        F.when(ok, F.col("_pos") + F.lit(entity_base)).alias("entity_id"),
        F.when(ok, F.col("_pos") + F.lit(capture_base)).alias("capture_id"),
    )


def accepted_documents(parsed: DataFrame, numbered: DataFrame) -> DataFrame:
    """The typed documents of accepted records with their ids, one row per seq.

    The only step that moves whole documents: one join on seq, after which the copies of
    a submission sit together and collapse without another shuffle.
    """
    ids = numbered.where(F.col("status") == F.lit("Success")).select("seq", "entity_id", "capture_id")
    wide = parsed.drop("_ord", "_excluded", "_pre", "_post").withColumnRenamed("description", "doc_description")
    return materialize(wide.join(ids, "seq").dropDuplicates(["seq"]), "accepted")


def fan_out(accepted: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The five normalised tables of accepted, numbered documents."""
    # The run time is a UTC wall time: zone-less columns take it as is, zoned ones as UTC.
    wall = ntz_literal(as_of)
    instant = utc_literal(as_of)
    c = {name: F.col(name) for name in accepted.columns}
    return {
        "captures": accepted.select(
            "capture_id", "organization_id",
            instant.alias("capture_time"),
            F.lit(CAPTURE_SOURCE).alias("capture_source"),
            F.lit(CAPTURE_SOURCE).alias("capture_comments"),
        ),
        "entity": accepted.select(
            "entity_id", "organization_id", "capture_id",
            F.col("identifier").alias("entity_name"),
            F.col("doc_description").alias("description"),
            F.lit(ENTITY_TYPE).alias("entity_type"),
            F.lit(ENTITY_PARENT_TYPE).alias("entity_parent_type"),
            F.lit(VC_ID).alias("vc_entity_id"),
            F.lit(VC_ID).alias("vc_entity_pid"),
            F.lit("").alias("vcenter_name"),
            F.lit(False).alias("deleted"),
            F.lit(False).alias("is_dummy"),
            F.lit(ENTITY_SOURCE).alias("entity_source"),
        ),
        "entity_storages": accepted.select(
            "entity_id",
            gb_to_bytes("capacity_gb").alias("disk_size_capacity_bytes"),
            F.lit(0.0).alias("disk_size_provisioned_bytes"),
            gb_to_bytes("used_gb").alias("disk_size_used_bytes"),
            "dns_name",
        ),
        "storages_lun_detail": accepted.select(
            "entity_id", "LUN", wall.alias("date"), "pool", "label",
        ),
        "storage_configuration": accepted.select(
            "entity_id", "media_type", "storage_type", "file_system", "used_for",
            "raid_level", "capacity_type", usage_values(c).alias("usage_values"),
        ),
    }


def write_outputs(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each table to ``out_dir/<name>``; an existing folder is an error, never overwritten."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")


def ingest_tables(
    records: DataFrame,
    taken: DataFrame,
    entity_base: int,
    capture_base: int,
    as_of: dt.datetime | None = None,
    order: tuple[str, ...] = ("seq",),
    restrict_live: bool = False,
) -> dict[str, DataFrame]:
    """Outcomes and the five storage tables of a batch of records judged against ``taken``.

    ``taken`` holds the ``(organization_id, identifier)`` names live before the batch; new
    ids start after ``entity_base`` and ``capture_base``.
    """
    checkpoint_dir(records.sparkSession)
    stamp = run_time(as_of)
    parsed = parse_records(records, list(order))
    numbered = number_accepted(decide(parsed, taken, restrict_live), entity_base, capture_base)
    outputs = fan_out(accepted_documents(parsed, numbered), stamp)
    outputs["outcomes"] = numbered.select(*OUTCOME_COLUMNS)
    return outputs


def add_storage(
    records: DataFrame,
    warehouse: DataFrame,
    out_dir: str,
    as_of: dt.datetime | None = None,
    order: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Ingest ``records`` (seq, doc, excluded_name[, order columns]) against ``warehouse``.

    Writes the five storage tables for accepted documents and an ``outcomes`` table under
    ``out_dir``, and returns the outcomes: one row per distinct seq with status,
    description (NULL on success) and the new entity_id (NULL on failure).
    """
    outputs = ingest_tables(
        records, live_keys(warehouse), max_key(warehouse, "entity_id"), max_key(warehouse, "capture_id"),
        as_of, order,
    )
    write_outputs(outputs, out_dir)
    return records.sparkSession.read.parquet(f"{out_dir}/outcomes")


def validate_records(
    records: DataFrame, warehouse: DataFrame, order: tuple[str, ...] = ("seq",)
) -> DataFrame:
    """Verdicts of an ingest batch without ingesting it: ``(seq, status, description)``.

    The same rules and call order as :func:`add_storage`, so a caller can check a batch
    before committing it; no ids are drawn and nothing is written.
    """
    checkpoint_dir(records.sparkSession)
    decided = decide(parse_records(records, list(order)), live_keys(warehouse))
    return decided.select("seq", "status", "description")


def storage_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of ingest over the whole ``storage_records`` table of ``data_dir``."""
    return validate_records(
        read_table(spark, data_dir, "storage_records"), read_table(spark, data_dir, "warehouse_storages")
    )


def add_storage_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the whole ``storage_records`` table of ``data_dir`` in seq order."""
    out = out_dir or new_output_dir(spark, "add_storage")
    return add_storage(
        read_table(spark, data_dir, "storage_records"),
        read_table(spark, data_dir, "warehouse_storages"),
        out,
    )

