"""Usage report over the storage tables an ingest run writes.

An ingest run stores each accepted storage with its capacity in ``entity_storages`` and
its configuration, with a nested usage document of performance metrics, in
``storage_configuration``. This report groups the new storages by storage type and media
type and gives, per group, the count, the total capacity and used bytes, the mean of the
mean metrics and the peak of the peak metrics.

The usage documents are parsed with ``from_json`` against their declared schema, so the
whole report stays JVM-side: one join on ``entity_id`` and one grouped aggregate with
partial aggregation, so a type pair holding most storages costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from assetflow.plans.ingest import add_storage_job
from assetflow.session import new_output_dir

_METRIC = StructType([
    StructField("mean_value", DecimalType(38, 9)),
    StructField("acceptability", StringType()),
    StructField("peak_value", DecimalType(38, 9)),
    StructField("unit", StringType()),
])
#: Declared shape of the ``usage_values`` document of a storage configuration row.
USAGE_SCHEMA = StructType([
    StructField("iops", _METRIC),
    StructField("throughput", _METRIC),
    StructField("disk_latency", _METRIC),
    StructField("access_frequency", StructType([StructField("acceptability", StringType())])),
])
METRICS = ["iops", "throughput", "disk_latency"]
USAGE_COLUMNS = [
    "storage_type", "media_type", "storages", "capacity_bytes", "used_bytes",
    *[f"{kind}_{m}" for m in METRICS for kind in ("mean", "peak")],
]


def config_usage(configuration: DataFrame, storages: DataFrame) -> DataFrame:
    """Per ``(storage_type, media_type)``: storages, summed bytes, mean of means, peak of peaks.

    ``configuration`` and ``storages`` are the ``storage_configuration`` and
    ``entity_storages`` tables of an ingest run, one row per ``entity_id``. Types may be
    NULL and form their own group; a metric missing from every storage of a group is
    NULL, and a sum over no known sizes is NULL.
    """
    usage = F.from_json(F.col("usage_values"), USAGE_SCHEMA)
    parsed = configuration.select("entity_id", "storage_type", "media_type", usage.alias("_u"))
    joined = parsed.join(
        storages.select("entity_id", "disk_size_capacity_bytes", "disk_size_used_bytes"), "entity_id", "left"
    )
    aggs = [
        F.count(F.lit(1)).alias("storages"),
        F.sum("disk_size_capacity_bytes").alias("capacity_bytes"),
        F.sum("disk_size_used_bytes").alias("used_bytes"),
    ]
    for m in METRICS:
        aggs.append(F.avg(F.col("_u")[m]["mean_value"]).alias(f"mean_{m}"))
        aggs.append(F.max(F.col("_u")[m]["peak_value"]).alias(f"peak_{m}"))
    return joined.groupBy("storage_type", "media_type").agg(*aggs).select(*USAGE_COLUMNS)


def storage_config_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ``storage_records`` of ``data_dir`` and report usage of the new storages."""
    out_dir = new_output_dir(spark, "storage_config_usage")
    add_storage_job(spark, data_dir, out_dir)
    return config_usage(
        spark.read.parquet(f"{out_dir}/storage_configuration"), spark.read.parquet(f"{out_dir}/entity_storages")
    )
