"""Queries over order version history: late arrivals, point-in-time snapshots and status changes."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    make_dt_interval,
    max_by,
    struct,
    trim,
    when,
)

from shoplake.functions.columns import ascii_lower
from shoplake.functions.money import sum_money
from shoplake.operators.ordering import sort_rows

# Each day's extract runs at this time the following morning.
EXTRACT_TIME = time(6, 10)


def mornings_late() -> Column:
    """Return the number of daily extract runs an order version missed, starting with the run for its order date."""
    run_offset = make_dt_interval(
        hours=lit(EXTRACT_TIME.hour), mins=lit(EXTRACT_TIME.minute)
    )
    missed_runs = datediff(
        (col("recorded_at") - run_offset).cast("date"), col("order_date").cast("date")
    )
    return when(missed_runs < 0, 0).otherwise(missed_runs)


def is_late_arrival() -> Column:
    """Return whether an order version missed the scheduled extract for its order date."""
    return mornings_late() > 0


def summarise_lateness(versions: DataFrame) -> DataFrame:
    """Aggregate row count and revenue by ``mornings_late``, to help size the backfill lookback window."""
    return (
        versions.dropna(subset="order_date")
        .groupBy(mornings_late().alias("mornings_late"))
        .agg(count("*").alias("row_count"), sum_money("order_total").alias("revenue"))
    )


def get_orders_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest version of each order recorded strictly before ``as_of``, to reproduce a past report.

    The ``versions`` column counts the order's versions before that time, and ``changed_later``
    indicates whether a later version exists.
    """
    before_cutoff = col("recorded_at") < lit(as_of.isoformat()).cast("timestamp_ntz")
    return (
        versions.distinct()
        .groupBy("order_id")
        .agg(
            max_by(
                struct(*versions.columns), when(before_cutoff, col("recorded_at"))
            ).alias("latest"),
            count_if(before_cutoff).alias("versions"),
            bool_or(~before_cutoff).alias("changed_later"),
        )
        .filter(col("versions") > 0)
        .select("latest.*", "versions", "changed_later")
    )


def count_status_changes(versions: DataFrame) -> DataFrame:
    """Count status transitions between consecutive order versions and sum the revenue they restate.

    Extracts include every version, so they count this revenue more than once. Statuses are compared
    ignoring case and leading or trailing spaces, and versions with an unchanged status are excluded.
    """
    deduped = versions.select(
        "order_id", "recorded_at", "order_total", "status"
    ).distinct()
    history = sort_rows(
        deduped.withColumn("status", ascii_lower(trim("status"))),
        ["recorded_at"],
        by=["order_id"],
    )
    lagged = history.looking_back(
        1, lambda window: {"previous": lag(struct("status")).over(window)}
    )
    return (
        lagged.rows.filter(
            col("previous").isNotNull()
            & ~col("previous.status").eqNullSafe(col("status"))
        )
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(count("*").alias("changes"), sum_money("order_total").alias("revenue"))
    )
