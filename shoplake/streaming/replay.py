"""Backfill a streaming job's table by replaying historical data through the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when

from shoplake.sources.storage import TempFolder
from shoplake.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def inbox_path(job: StreamJob) -> str:
    """Return the default input directory for ``job`` within its lake."""
    return job.lake.path(f"inbox/{job.name}")


def replay(
    job: StreamJob,
    df: DataFrame,
    order_by: Column,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay ``df`` through the job's inbox, ordered by ``order_by``, and return the job's result.

    Rows are split into ``deliveries`` batches of roughly equal size on ``order_by``, a numeric or
    temporal column. The job starts for each batch and stops once it has caught up, like a scheduled
    run, so every batch after the first resumes from the checkpoint.
    """
    storage = job.lake.storage
    inbox_dir = inbox_path(job)
    batched_df = df.select(
        *job.schema.names, _batch_index(df, order_by, deliveries).alias("delivery")
    )
    storage.make_folder(inbox_dir)
    staging_dir = TempFolder(storage, job.lake.path("runs/replay"))
    with staging_dir as staging_path:
        batched_df.write.partitionBy("delivery").parquet(f"{staging_path}/rows")
        for index in range(deliveries):
            batch_path = f"{staging_path}/rows/delivery={index}"
            if storage.exists(batch_path):
                storage.move(batch_path, f"{inbox_dir}/{staging_dir.name}-{index}")
                job.run(inbox_dir, once=True)
    return job.read()


def _batch_index(df: DataFrame, order_by: Column, deliveries: int) -> Column:
    """Return each row's batch index: the number of quantile boundaries its ``order_by`` value exceeds."""
    quantiles = percentile_approx(
        order_by, [index / deliveries for index in range(deliveries)]
    )
    # Collect as strings so timestamps round-trip through Python without time zone conversion.
    bounds = df.agg(quantiles.cast("array<string>")).first()[0] or []
    data_type = df.select(order_by).schema[0].dataType
    return sum(
        (
            when(order_by > lit(bound).cast(data_type), 1).otherwise(0)
            for bound in bounds[1:]
        ),
        lit(0),
    )
