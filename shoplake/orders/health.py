"""The health check at the end of a run: a day passes only if the warehouse has fact rows for that date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, format_string, when

from shoplake.days import Day, parse_day
from shoplake.errors import HealthCheckError
from shoplake.functions.dates import iso_day, is_on_days
from shoplake.lake import Lake
from shoplake.orders.silver import read_facts_by_order_date
from shoplake.sources.tables import day_table


@dataclass(frozen=True)
class DayHealth:
    """The health check result for one day."""

    check_day: date
    row_count: int
    status: str
    message: str


def build_health_report(
    facts: DataFrame, days: Sequence[date], **metrics: Column
) -> DataFrame:
    """Return one row per day: ``check_day``, ``row_count``, any extra ``metrics``, ``status``, ``message``.

    ``metrics`` are numeric aggregates over the day's fact rows. Like the count, they are 0 for empty days.
    """
    daily_metrics = (
        facts.filter(is_on_days(col("order_date"), days))
        .groupBy(col("order_date").alias("check_day"))
        .agg(
            count("*").alias("row_count"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
    )
    has_rows = col("row_count") > 0
    formatted_day = iso_day(col("check_day"))
    return (
        day_table(facts.sparkSession, days, "check_day")
        .join(daily_metrics, "check_day", "left")
        .fillna(0)
        .withColumn("status", when(has_rows, "OK").otherwise("FAIL"))
        .withColumn(
            "message",
            when(
                has_rows,
                format_string("OK: %d rows for %s", "row_count", formatted_day),
            ).otherwise(format_string("FAIL: no rows for %s", formatted_day)),
        )
    )


def check_days(lake: Lake, days: Sequence[date]) -> list[DayHealth]:
    """Check each of ``days`` against the lake's ``fact_orders`` and return the results sorted by day."""
    return [
        DayHealth(*row)
        for row in sorted(
            build_health_report(read_facts_by_order_date(lake, days), days).collect()
        )
    ]


def require_healthy(results: Sequence[DayHealth]) -> None:
    """Raise :class:`HealthCheckError` with all failure messages if any day has no fact rows."""
    failures = [result.message for result in results if not result.row_count]
    if failures:
        raise HealthCheckError("\n".join(failures))


def require_healthy_day(lake: Lake, day: Day) -> DayHealth:
    """Return one day's health check result, or raise :class:`HealthCheckError` if it has no fact rows."""
    results = check_days(lake, [parse_day(day)])
    require_healthy(results)
    return results[0]
