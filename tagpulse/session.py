"""Session settings the jobs rely on, and the shared folder for checkpoints."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for sessions this module builds (local runs and tests).  On a
# cluster the jobs run in the cluster's session with its own sizing; none of
# them is needed for correct results.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Pane and window counts are small in bytes but costly per row (each is
    # copied into W / slide windows); do not coalesce them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# For streams whose window state outgrows executor memory (very many tags):
# RocksDB keeps state off-heap, spills to local disk and checkpoints only each
# batch's changes.  It costs about a second per micro-batch on small state,
# so it is opt-in.  It must be chosen before a checkpoint's first start.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tagpulse", extra: dict | None = None,
                  large_state: bool = False) -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's session."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if large_state:
        conf.update(LARGE_STATE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, idempotent sinks and lineage cuts live below it so
    that any executor, and a restarted driver, can read them.  A session on one
    machine gets a fresh temporary folder when the setting is missing.  A cluster
    session raises: a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A path below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def reliable(df: DataFrame) -> DataFrame:
    """The rows computed once and kept in the shared checkpoint folder, in the same partitions."""
    root = checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()
