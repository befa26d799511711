"""Spark session setup for the CLI and tests. Library code uses the session passed by the caller."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins and partitioned writes rely on adaptive query execution to split skewed keys and date partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression dominates planning time for wide jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single run or batch generates more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default each daily partition gets its own listing task, which takes longer to launch than to run.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("shoplake").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
