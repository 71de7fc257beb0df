"""Session settings the pipeline relies on, and where its stored layers live."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Times have no zone: read and print them in UTC everywhere.
PIPELINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that can change on a live session."""
    for key, value in PIPELINE_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate output (``spark.checkpoint.dir``).

    Stored layers and streaming checkpoints go below it so that they survive lost executors.
    Only a local-mode session with no setting gets a fresh local folder; on a cluster the
    setting is required, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gatehouse-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_store_root(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one pipeline store."""
    return f"{shared_root(spark)}/gatehouse/{label}-{uuid.uuid4().hex[:12]}"
