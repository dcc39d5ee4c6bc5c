"""Where jobs write their tables when the caller names no folder.

Jobs that run on a cluster must write to storage every executor can reach. The folder the
cluster configures as ``spark.checkpoint.dir`` is such a place, so default outputs live
below it, each run in a folder of its own.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or set with setCheckpointDir)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir to storage all executors can reach"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path that no earlier run used, below the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/farcast/{label}-{stamp}-{uuid.uuid4().hex[:12]}"
