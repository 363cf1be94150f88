"""Spark session creation, default configuration and temporarily scoped settings."""

import os
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# All settings in this module affect only performance and file formats, not results.
SMALL_FILE_SETTINGS = {
    # Records are only tens of bytes, so even a small file benefits from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Tasks that read many small files keep one aggregation buffer per file rather than sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}
DEFAULT_SETTINGS = SMALL_FILE_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# These must be set before Spark starts, so they apply only when not using `spark-submit`.
LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Short jobs spend much of their time planning and compiling.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_setting_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, respecting the master and other settings from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        builder = builder.config(map=LAUNCH_SETTINGS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_default_settings(spark, DEFAULT_SETTINGS | local_settings(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings: one shuffle partition per core and driver-side file listing."""
    if not is_local(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that the user has not already configured.

    Contexts may overlap across threads. Settings are reference-counted and unset on the last exit.
    """
    with _lock:
        ref_counts = _setting_ref_counts.setdefault(spark, Counter())
        acquired_keys = [
            key for key in settings if ref_counts[key]
        ] + apply_default_settings(spark, settings)
        ref_counts.update(acquired_keys)
    try:
        yield
    finally:
        with _lock:
            ref_counts.subtract(acquired_keys)
            for key in acquired_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any unconfigured `settings` for the rest of the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
