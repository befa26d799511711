"""Helpers for partitioning work, running Python in Spark tasks, and running actions concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

CONCURRENT_ACTIONS = 8
WRITE_LANES = 8

# Starting a Python task costs more than processing a small file, so small files share a task up to either limit.
FILE_BYTES_PER_TASK = 4 << 20
FILES_PER_TASK = 256


def register_pickle_by_value() -> None:
    """Serialize this package's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Call ``mapInArrow`` with this package's functions pickled by value."""
    register_pickle_by_value()
    return rows.mapInArrow(task, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    task: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Call ``applyInArrow`` with this package's functions pickled by value. The caller must bound group sizes."""
    register_pickle_by_value()
    return rows.groupBy(key).applyInArrow(task, schema)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Iterate over the rows of Arrow batches as dicts, for work that is inherently row-by-row."""
    return (row for batch in batches for row in batch.to_pylist())


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` into one partition per core.

    Spark sizes partitions by bytes, which gives too little parallelism for expensive per-row work
    such as downloads or file operations.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def file_task_weight(file_bytes: Column) -> Column:
    """Return the fraction of a task's capacity that a file uses, capped at 1 for a file that needs its own task."""
    return least(
        greatest(file_bytes / FILE_BYTES_PER_TASK, lit(1 / FILES_PER_TASK)), lit(1.0)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan if it has fewer partitions than cores. Use before expensive per-row work."""
    return (
        repartition_across_cores(df)
        if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def cluster_by(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Cluster rows by output partition for writing, salting to spread skewed partitions across tasks.

    A rebalance only splits partitions that exceed the advisory size. A small salt derived from the
    input partition ID also splits those that are large only relative to the others.
    """
    salted_df = rows.withColumn("_lane", spark_partition_id() % WRITE_LANES)
    return salted_df.hint("rebalance", *partition_columns, "_lane").drop("_lane")


def is_clustered(df: DataFrame, *partition_columns: Column | str) -> bool:
    """Return whether a file scan is clustered well enough for a partitioned write without a shuffle.

    This holds if the scan has enough parallelism and each task writes to few partitions, as in a
    table built by daily appends. The check reads only ``partition_columns``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < num_cores:
        return False
    files_df = df.select(
        spark_partition_id().alias("task"), struct(*partition_columns).alias("folder")
    ).distinct()
    num_files, num_tasks, num_dirs = files_df.agg(
        count("*"), count_distinct("task"), count_distinct("folder")
    ).first()
    return num_tasks * 2 > num_cores and num_files <= 2 * (num_tasks + num_dirs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
