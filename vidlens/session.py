"""Session helpers: time zone, shared work folders and table loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Every time feature is defined in UTC; the library pins the session to it.
SESSION_TIME_ZONE = "UTC"


# Settings for a large cluster reading tens of terabytes. Input splits of 512 MB keep the
# task count of a full scan in the hundreds of thousands rather than millions. Shuffles start
# wide (8000 partitions) and adaptive execution coalesces them to about 256 MB each, so the
# same job fits a small week and a full backfill. A shuffle partition five times the median
# and over 512 MB counts as skewed and is split. Only sides measured under 64 MB at runtime
# are broadcast.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "vidlens", master: str | None = None,
                  shuffle_partitions: int | None = None, cluster: bool = False) -> SparkSession:
    """Create or reuse a session configured the way the library expects.

    Adaptive execution stays on so that joins against small derived tables
    become broadcasts only after their real size has been measured, and
    skewed shuffle partitions are split at runtime. ``cluster`` applies
    :data:`CLUSTER_CONF` for large inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if cluster:
        for key, value in CLUSTER_CONF.items():
            builder = builder.config(key, value)
    builder = (builder
               .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC before any plan is built."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Jobs that must write intermediate tables put them
    under this folder, never under a machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/vidlens-{purpose}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but in one job, in a columnar
    format: later passes that need only a few columns read only those.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
