"""Reports on sources, URLs and target paths, built from the ingestion manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    left,
    lit,
    struct,
    when,
)

from shoplake.functions.columns import sum_or_zero
from shoplake.functions.dates import day_literal
from shoplake.functions.values import as_date
from shoplake.operators.ordering import sort_rows
from shoplake.scratch import materialize
from shoplake.sources.manifest import FETCHED, SKIPPED

MAX_INACTIVE_DAYS = 6


def daily_summary(manifest: DataFrame) -> DataFrame:
    """Summarize requests, fetched and skipped files and bytes, distinct paths and refetches per source and day."""
    is_skipped = col("status") == SKIPPED
    metrics = {
        "calls": count("*"),
        "fetched": count_if(_was_fetched()),
        "skipped": count_if(is_skipped),
        "fetched_bytes": sum_or_zero(when(_was_fetched(), col("bytes"))),
        "skipped_bytes": sum_or_zero(when(is_skipped, col("bytes"))),
    }
    per_path = manifest.groupBy(
        "source_id", _run_day().alias("run_day"), "out_path"
    ).agg(*(value.alias(name) for name, value in metrics.items()))
    return per_path.groupBy("source_id", "run_day").agg(
        *(F.sum(name).alias(name) for name in metrics),
        count("*").alias("paths"),
        F.sum(greatest(col("fetched") - 1, lit(0))).alias("refetched"),
    )


def content_versions(manifest: DataFrame) -> DataFrame:
    """Number each URL's content versions from 1. Every checksum change starts a new version, even a revert."""
    fetches = (
        manifest.filter(_was_fetched())
        .select("input_url", "run_ts", "checksum")
        .dropna()
        .distinct()
    )
    versioned = (
        sort_rows(fetches, ["run_ts", "checksum"], by=["input_url"])
        .looking_back(1, lambda window: {"previous": lag("checksum").over(window)})
        .running(
            version=(F.sum, (~col("checksum").eqNullSafe(col("previous"))).cast("int"))
        )
    )
    return versioned.rows.groupBy(
        "input_url", col("version").cast("int").alias("version"), "checksum"
    ).agg(
        F.min("run_ts").alias("first_seen"),
        F.max("run_ts").alias("last_seen"),
        count("*").alias("fetches"),
    )


def shared_targets(manifest: DataFrame) -> DataFrame:
    """Find paths shared by multiple URLs, with the last URL fetched and counts of overwritten and skipped URLs."""
    per_url = manifest.groupBy("out_path", "input_url").agg(
        F.max(when(_was_fetched(), col("run_ts"))).alias("fetched_at")
    )
    fetched_url_count = count("fetched_at")
    latest_fetch = F.max(
        when(col("fetched_at").isNotNull(), struct("fetched_at", "input_url"))
    )
    return (
        per_url.groupBy("out_path")
        .agg(
            count("*").alias("urls"),
            latest_fetch["input_url"].alias("holder_url"),
            greatest(fetched_url_count - 1, lit(0)).alias("overwritten_urls"),
            (count("*") - fetched_url_count).alias("never_fetched_urls"),
        )
        .filter(col("urls") > 1)
    )


def freshness(
    manifest: DataFrame, max_silent_days: int = MAX_INACTIVE_DAYS
) -> DataFrame:
    """Report each source's last fetch date and flag stale sources, as of the manifest's latest date."""
    daily_activity = materialize(
        manifest.groupBy("source_id", as_date(_run_day()).alias("day"))
        .agg(bool_or(_was_fetched()).alias("delivered"))
        .dropna(subset="day")
    )
    as_of_date = day_literal(daily_activity.agg(F.max("day")).first()[0])
    fetch_date = when(col("delivered"), col("day"))
    gap_days = datediff(
        fetch_date,
        lag(fetch_date).over(Window.partitionBy("source_id").orderBy(fetch_date)),
    )
    per_source = (
        daily_activity.withColumn("gap", gap_days)
        .groupBy("source_id")
        .agg(
            count(fetch_date).alias("delivery_days"),
            F.max(fetch_date).alias("last_day"),
            datediff(as_of_date, F.max(fetch_date)).alias("days_silent"),
            F.max("gap").alias("longest_gap"),
        )
    )
    return per_source.withColumn(
        "status", when(col("days_silent") <= max_silent_days, "OK").otherwise("FAIL")
    )


def _was_fetched() -> Column:
    return col("status") == FETCHED


def _run_day() -> Column:
    return left("run_ts", lit(len("YYYY-MM-DD")))
