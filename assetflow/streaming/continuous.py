"""Continuous storage ingest and merge/split over Structured Streaming.

The source table is read with ``readStream`` and its declared schema; every micro-batch
is handed to ``foreachBatch``, which runs the same set-based judgement as the batch job
on the rows of that batch, in arrival order, against what earlier batches accepted.

The warehouse is read once per run: its live names go into a narrow table in the
checkpoint folder and its highest ids are kept. What earlier batches accepted lives in
the output tables themselves: each batch writes its outcome and storage rows under
``<out>/<table>/batch_id=<n>``, plus one progress row with the highest ids so far. A
batch reads the names accepted by the batches before it, cut down to the names it
claims, and the progress rows, so its result does not depend on how the stream was cut.

Repeated keys (copies of a record, a request sent twice) are dropped by the stream
itself, which keeps the keys seen so far in its state store and looks each new key up
there. Progress and that state are kept in the stream checkpoint; after a stop, the
engine replays the last uncommitted batch with the same rows and the same ``batch_id``,
and rewriting that batch's folders makes the replay idempotent. Nothing is reprocessed
or skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from assetflow.operators.ids import max_key
from assetflow.plans.ingest import ingest_tables, live_keys
from assetflow.plans.merge_split import merge_split_tables
from assetflow.plans.requests import allow_duplicate_keys
from assetflow.session import materialize, new_output_dir
from assetflow.sources.schemas import SCHEMAS
from assetflow.sources.tables import read_table

BATCH_COL = "batch_id"


def _earlier(spark: SparkSession, out_dir: str, table: str, batch_id: int) -> DataFrame | None:
    """Rows written to ``table`` by batches before ``batch_id`` (None before the first)."""
    try:
        rows = spark.read.parquet(f"{out_dir}/{table}")
    except AnalysisException:
        return None
    return rows.where(F.col(BATCH_COL) < F.lit(batch_id)).drop(BATCH_COL)


def _write_batch(tables: dict[str, DataFrame], out_dir: str, batch_id: int, bases: tuple[int, int]) -> None:
    """Write a batch's tables, then its progress row, then its outcomes.

    Outcomes come last: a batch whose outcomes exist has written everything. The progress
    row keeps the highest ids so far, so later batches need not scan earlier entities.
    """
    spark = tables["outcomes"].sparkSession
    names = [n for n in tables if n != "outcomes"]
    for name in names:
        tables[name].write.mode("overwrite").parquet(f"{out_dir}/{name}/{BATCH_COL}={batch_id}")
    entity = spark.read.parquet(f"{out_dir}/entity/{BATCH_COL}={batch_id}")
    top = entity.agg(
        F.greatest(F.coalesce(F.max("entity_id"), F.lit(0)), F.lit(bases[0])).alias("entity_max"),
        F.greatest(F.coalesce(F.max("capture_id"), F.lit(0)), F.lit(bases[1])).alias("capture_max"),
    )
    top.write.mode("overwrite").parquet(f"{out_dir}/progress/{BATCH_COL}={batch_id}")
    tables["outcomes"].write.mode("overwrite").parquet(f"{out_dir}/outcomes/{BATCH_COL}={batch_id}")


def _warehouse_state(warehouse: DataFrame) -> tuple[DataFrame, int, int]:
    """Live names and highest ids of the warehouse, computed once per stream run.

    The warehouse is a fixed input while the stream runs, so its names are written once
    as a narrow table in the checkpoint folder and its id maxima are read once, instead
    of scanning the warehouse again in every micro-batch.
    """
    live = materialize(live_keys(warehouse), "live-names")
    return live, max_key(warehouse, "entity_id"), max_key(warehouse, "capture_id")


def _taken_and_bases(
    spark: SparkSession, start: tuple[DataFrame, int, int], out_dir: str, batch_id: int
) -> tuple[DataFrame, int, int]:
    """Names taken before a batch and the highest entity and capture ids so far."""
    taken, entity_base, capture_base = start
    entities = _earlier(spark, out_dir, "entity", batch_id)
    if entities is not None:
        taken = taken.unionByName(entities.select("organization_id", F.col("entity_name").alias("identifier")))
    progress = _earlier(spark, out_dir, "progress", batch_id)
    if progress is not None:
        # One row per earlier batch.
        row = progress.agg(F.max("entity_max"), F.max("capture_max")).first()
        if row[0] is not None:
            entity_base = max(entity_base, int(row[0]))
            capture_base = max(capture_base, int(row[1]))
    return taken, entity_base, capture_base


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``handle`` on every micro-batch until the source has no more data."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_stream(
    spark: SparkSession,
    source_dir: str,
    warehouse: DataFrame,
    out_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Ingest storage records arriving as files in ``source_dir`` until none are left.

    Records are judged in arrival order (``received_at``, then ``seq``); a row whose seq
    was already decided, in this or an earlier batch, counts once. Returns all outcomes.
    """
    reader = spark.readStream.schema(SCHEMAS["storage_records"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Copies of a seq are equal rows: the first one seen is kept, by a keyed lookup in the
    # stream's state store, so a batch never scans the seqs of earlier batches.
    stream = reader.parquet(source_dir).dropDuplicates(["seq"])
    start = _warehouse_state(warehouse)

    def handle(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        taken, entity_base, capture_base = _taken_and_bases(session, start, out_dir, batch_id)
        tables = ingest_tables(
            rows, taken, entity_base, capture_base, as_of, order=("received_at", "seq"), restrict_live=True
        )
        _write_batch(tables, out_dir, batch_id, (entity_base, capture_base))

    _run(stream, handle, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/outcomes").drop(BATCH_COL)


def merge_split_stream(
    spark: SparkSession,
    source_dir: str,
    warehouse: DataFrame,
    out_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Apply merge and split requests arriving as files in ``source_dir`` until none are left.

    Requests are decided in arrival order (``submitted_at``, then ``request_id``), each
    seeing the live warehouse and the children accepted before it. Returns all outcomes.
    """
    allow_duplicate_keys(spark)
    reader = spark.readStream.schema(SCHEMAS["storage_requests"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir).dropDuplicates(["request_id"])
    start = _warehouse_state(warehouse)

    def handle(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        taken, entity_base, capture_base = _taken_and_bases(session, start, out_dir, batch_id)
        tables = merge_split_tables(
            rows, taken, entity_base, capture_base, as_of, order=("submitted_at", "request_id")
        )
        _write_batch(tables, out_dir, batch_id, (entity_base, capture_base))

    _run(stream, handle, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/outcomes").drop(BATCH_COL)


def _table_files(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file pattern that a stream over a table watches.

    A table stored as a folder of part files is watched itself; a table in a single file
    is the one file of its name in the data folder.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return f"{data_dir}/{table}.parquet", "*.parquet"
    return data_dir, f"{table}.parquet"


def add_storage_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``storage_records`` table of ``data_dir`` through continuous ingest."""
    folder, pattern = _table_files(spark, data_dir, "storage_records")
    return ingest_stream(
        spark, folder, read_table(spark, data_dir, "warehouse_storages"),
        new_output_dir(spark, "add_storage_stream"), file_glob=pattern,
    )


def merge_split_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``storage_requests`` table of ``data_dir`` through continuous merge/split."""
    folder, pattern = _table_files(spark, data_dir, "storage_requests")
    return merge_split_stream(
        spark, folder, read_table(spark, data_dir, "warehouse_storages"),
        new_output_dir(spark, "merge_split_stream"), file_glob=pattern,
    )
