"""Gaps-and-islands operators that group consecutive time series rows into periods.

Both operators use a window partitioned by key, so they expect input pre-aggregated to day or
minute grain. This bounds the rows per key by the number of time buckets, even for skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, make_dt_interval, struct


def assign_streak_ids(
    df: DataFrame,
    key_col: str,
    date_col: str,
    state_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based streak ID per key, shared by consecutive rows with equal ``state_cols``.

    The comparison is null-safe. A state that recurs after a different one starts a new streak.
    """
    window = Window.partitionBy(key_col).orderBy(date_col)
    state = struct(*state_cols)
    is_streak_start = ~state.eqNullSafe(lag(state).over(window))
    return df.withColumn(output_col, is_streak_start).withColumn(
        output_col, count_if(output_col).over(window).cast("int")
    )


def merge_intervals(
    df: DataFrame,
    key_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing ``sum_cols``."""
    window = Window.partitionBy(*key_cols).orderBy(start_col, end_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_interval = make_dt_interval(secs=lit(max_gap.total_seconds()))
    return (
        df.withColumn("_breaks", col(start_col) > max_prior_end + gap_interval)
        .withColumn("_breaks", count_if("_breaks").over(window))
        .groupBy(*key_cols, "_breaks")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_breaks")
    )
