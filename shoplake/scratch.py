"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoplake.errors import LakeError
from shoplake.sources.storage import Storage, TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("disposable_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise LakeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/shoplake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to shared scratch space as Parquet and return a DataFrame that reads them back.

    This truncates the lineage, isolates the result from later source changes, and gives the
    optimizer accurate size statistics. Filters on the ``partition_by`` columns get partition pruning.
    """
    spark = rows.sparkSession
    scratch_dir = _scratch_folder.get()
    path = (
        new_scratch_path(spark, "rows")
        if scratch_dir is None
        else f"{scratch_dir}/{uuid.uuid4().hex}"
    )
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in a ``with`` block on exit. Its DataFrames must not be used afterwards."""
    with TempFolder(
        Storage(spark), f"{get_shared_folder(spark)}/shoplake"
    ) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
