"""Spark session setup with recommended tuning settings. Job results do not depend on these settings."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Refreshes rerun the same plans, so cache their generated code and share it across streams.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode: one shuffle partition per core, small splits and memory pages, and a JVM tuned for throughput.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.sql.files.openCostInBytes": "512k",
    "spark.buffer.pageSize": "2m",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m",
}

# Config key and default for the maximum input bytes per micro-batch.
MAX_BYTES_PER_TRIGGER = "spark.ridelake.maxBytesPerTrigger"
_DEFAULT_BYTES_PER_TRIGGER = 256 << 30
# Config key and default for the number of rows per task in a large aggregation.
ROWS_PER_TASK = "spark.ridelake.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ridelake").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that cap the micro-batch size and prevent old files from being skipped."""
    max_bytes = spark.conf.get(MAX_BYTES_PER_TRIGGER, str(_DEFAULT_BYTES_PER_TRIGGER))
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return {"maxFileAge": "36500d", "maxBytesPerTrigger": max_bytes}


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate row limit for a task that must hold all its rows in memory."""
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def overrides(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
