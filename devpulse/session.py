"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Event times are UTC instants; buckets, days and
# hours of day are UTC.  Timestamps are written as INT64 microseconds so that
# Parquet row-group statistics on ``time`` can prune scans.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Python's json module reads duplicate keys (the last wins); so do we.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def ensure_session(spark: SparkSession) -> SparkSession:
    """Apply the engine's session settings (UTC clock, Parquet layout)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, staging folders and streaming checkpoints below it,
    so that every executor sees them and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/devpulse/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Use ``folder`` as the checkpoint root when the session names none."""
    if spark.conf.get("spark.checkpoint.dir", None):
        return
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
