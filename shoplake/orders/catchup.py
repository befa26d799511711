"""Reload days with late-arriving orders, which reached the store after the day's extract ran."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from shoplake.days import days_in
from shoplake.functions.money import from_cents, sum_cents
from shoplake.lake import Lake
from shoplake.orders.bronze import load_raw_days, read_bronze
from shoplake.orders.extract import extract_days, extract_rows
from shoplake.orders.silver import merge_days
from shoplake.orders.store import Store
from shoplake.quality.layers import days_with_stale_facts
from shoplake.scratch import materialize
from shoplake.sources.tables import day_table


def catch_up(lake: Lake, store: Store) -> DataFrame:
    """Re-extract and reload each day for which the store now has more rows than bronze.

    Returns one row per ``order_day`` in the store: its bronze ``rows_before`` and ``rows_after``,
    whether it was ``reloaded``, and the ``added_revenue``. Only the reloaded days' files are modified.
    """
    days = store.order_days()
    source_counts = (
        extract_rows(store)
        .groupBy(col("order_date").alias("order_day"))
        .agg(count("*").alias("rows_due"))
    )
    baseline = materialize(
        day_table(lake.spark, days, "order_day")
        .join(source_counts, "order_day", "left")
        .join(
            _aggregate_daily_totals(read_bronze(lake, days), "before"),
            "order_day",
            "left",
        )
        .fillna(0)
    )
    stale_days = days_in(
        baseline.filter(col("rows_due") > col("rows_before")), "order_day"
    )

    extract_days(lake, store, stale_days)
    load_raw_days(lake, stale_days)

    rows_after = coalesce("rows_after", "rows_before")
    return materialize(
        baseline.join(
            _aggregate_daily_totals(read_bronze(lake, stale_days), "after"),
            "order_day",
            "left",
        ).select(
            "order_day",
            "rows_before",
            rows_after.alias("rows_after"),
            (rows_after != col("rows_before")).alias("reloaded"),
            from_cents(
                coalesce("cents_after", "cents_before") - col("cents_before")
            ).alias("added_revenue"),
        )
    )


def catch_up_silver(lake: Lake, store: Store) -> None:
    """Merge the store's order days whose facts differ from bronze, regardless of which run reloaded them."""
    merge_days(lake, days_with_stale_facts(lake, store.order_days()))


def _aggregate_daily_totals(bronze: DataFrame, suffix: str) -> DataFrame:
    return bronze.groupBy(col("extract_day").alias("order_day")).agg(
        count("*").alias(f"rows_{suffix}"),
        sum_cents("order_total").alias(f"cents_{suffix}"),
    )
