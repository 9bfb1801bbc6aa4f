"""Spark session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock time, adaptive execution (runtime
# re-planning, skew-join splitting, partition coalescing) and ANSI semantics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "netframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in spark.checkpoint.dir.

    Iterative jobs cut their lineage there and multi-step jobs write their
    intermediate tables below it, so both survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None:
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "every executor can reach")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return configured or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate tables, below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/netframe-work/{name}-{uuid.uuid4().hex[:12]}"
