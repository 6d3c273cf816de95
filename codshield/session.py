"""Spark session defaults and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Tables have a folder for each day: list them in a few tasks, not in one each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "codshield", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Timestamps in the tables carry no zone; the streaming jobs turn them into
    instants for watermarks, which is exact only in a UTC session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs keep state and tables.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``);
    a machine-local folder would not survive the loss of an executor, so there is
    no fallback.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")
