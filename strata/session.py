"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every warehouse job relies on.  AQE re-plans joins at run time
# (broadcast when a side is measured small, split skewed partitions), and the
# session time zone is pinned so dates and timestamps never shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs that must cut lineage or stage intermediate tables write below this
    folder, which a cluster points at shared storage.  It is never guessed.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.sc().getCheckpointDir().get()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_dir(spark)


def run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's stored tables, below the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/strata-{label}-{uuid.uuid4().hex[:12]}"
