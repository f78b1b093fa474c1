"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "streetpulse",
                  conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs that cut lineage or hand a table from one stage to the next write
    below it, never to a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the shared folder, unique to this call."""
    base = shared_dir(spark)
    return os.path.join(base, "streetpulse", f"{label}-{uuid.uuid4().hex}")


def output_dir(spark: SparkSession, path: str | None, label: str) -> str:
    """`path` when the caller names one, else a fresh folder below the shared folder."""
    return path if path is not None else scratch_path(spark, label)
