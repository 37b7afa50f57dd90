"""Session settings and shared folders.

Jobs never pick machine-local folders on a cluster: lineage is cut by writing a table
into the folder the cluster names in ``spark.checkpoint.dir`` and reading it back, and
job outputs go under an output root that the caller passes in (or, by default, a fresh
folder under that same shared checkpoint folder).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings the jobs are designed for: adaptive execution (coalescing small
#: shuffle partitions, splitting skewed join partitions), ANSI SQL semantics, and stream
#: state kept in RocksDB on executor disks (snapshotted to the stream checkpoint) rather
#: than in the JVM heap, so the set of keys a stream has seen can grow large.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_ROOT_CONF = "assetflow.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).
    Only a local-mode session without one gets a fresh temporary folder; a cluster
    session without one is a configuration error, since a local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="assetflow-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``assetflow.output.dir`` or a folder in the checkpoint dir."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/assetflow-output"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused output folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "step", **options: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but the copy is columnar and compressed,
    later steps read only the columns they use, and the planner sees its real size when
    it chooses join strategies. A lost executor costs nothing: the files are on shared
    storage. Each call writes a new folder. ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/assetflow-steps/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's cores when its input comes in fewer parts.

    A source file with one large row group is read by a single task, and heavy per-row
    work on it (parsing documents) would leave the other cores idle. Such an input is
    redistributed round-robin first. An input already split into at least as many parts
    as the cluster has cores is returned as it is, so large inputs pay no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
