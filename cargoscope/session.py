"""Session settings and the shared storage root used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster deployment should carry; tests use the same ones on local[*].
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "cargoscope") -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# The private storage folder of each local application that has no configured one.
_local_roots: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, models, exports and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh private folder, the same one for as long as the
    application runs; it also becomes the checkpoint directory, so
    ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        if sc.applicationId not in _local_roots:
            _local_roots[sc.applicationId] = "file://" + tempfile.mkdtemp(prefix="cargoscope-")
        root = _local_roots[sc.applicationId]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """The path of a new folder under the storage root for one run of one job; Spark's writers create it."""
    return f"{storage_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the storage root and read it back.

    The copy cuts the lineage: when an executor is lost, later stages reread it
    instead of computing it again. Zstandard keeps it small, as such copies of a
    large table share the disks with its shuffles.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
