"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock for text times and folder names,
# JSON objects that repeat a member name (the last value counts),
# adaptive execution for runtime join choice, skew splitting and partition coalescing.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "riverbed",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder.config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin what results depend on: every text time and bucket name is UTC, and JSON objects may repeat a member name."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        if spark.conf.get(key, None) != JOB_CONF[key]:
            spark.conf.set(key, JOB_CONF[key])


def work_folder(spark: SparkSession) -> str:
    """The path of a new folder that all executors share: below ``spark.checkpoint.dir``,
    or below a local folder where that is unset."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return f"{(shared or tempfile.mkdtemp(prefix='riverbed-work-')).rstrip('/')}/work-{uuid.uuid4().hex}"
