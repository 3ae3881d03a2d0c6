"""Spark session configuration and a helper for running actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window functions are CPU-intensive, so even small shuffles should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A run issues many short queries, so cache their generated code and reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("pricewarden")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently to make use of idle cores.

    Actions inherit the caller's job group and scheduler pool. All of them finish before the first
    error is raised, so no write is still in progress when a job is retried. No two actions may
    write to the same table.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
