"""Spark session setup and accessors for the configuration used by the jobs."""

import re

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.planara.broadcastBytes"
TASK_ROWS = "spark.planara.taskRows"
TASK_BYTES = "spark.planara.taskBytes"

_SPARK_THRESHOLDS = (
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
    "spark.sql.autoBroadcastJoinThreshold",
)
_DEFAULT_BROADCAST_BYTES = 64 << 20
_DEFAULT_TASK_BYTES = 16 << 20

_SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size estimates from compressed text are unreliable for geometries, so broadcast only on AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(_DEFAULT_BROADCAST_BYTES),
    # Geometry operations are CPU-intensive per byte, so even small shuffle partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Jobs and micro-batches repeat the same stages, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "planara", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(name).config(
        map=_SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which one side of a join is broadcast.

    If ``BROADCAST_BYTES`` is unset, fall back to the session's Spark broadcast thresholds, then to the default.
    """
    for config_key in (BROADCAST_BYTES, *_SPARK_THRESHOLDS):
        if config_value := spark.conf.get(config_key, None):
            number, unit = re.fullmatch(
                r"\s*(-?\d+)([kmgtp]?)b?\s*", config_value.lower()
            ).groups()
            return max(int(number), 0) << 10 * " kmgtp".index(unit)
    return _DEFAULT_BROADCAST_BYTES


def task_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def task_bytes(spark: SparkSession) -> int:
    """Return the target measured size, in bytes, for one task to group or sort. Memory use is a multiple of this."""
    return int(spark.conf.get(TASK_BYTES, str(_DEFAULT_TASK_BYTES)))
