"""Data quality checks on the loaded order history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lit,
    percentile,
    struct,
    weekday,
    when,
)

from shoplake.functions.columns import sum_or_zero
from shoplake.functions.dates import explode_date_range
from shoplake.operators.id_sets import find_run_boundaries
from shoplake.operators.ordering import sort_rows
from shoplake.orders.silver import DIMENSIONS
from shoplake.scratch import materialize

BASELINE_WEEKS = 4
VOLUME_TOLERANCE = 2


def row_rules() -> dict[str, Column]:
    """Return the row-level violation conditions for bronze, keyed by metric name."""
    qty, price, total, status = (
        col(name) for name in ("qty", "unit_price", "order_total", "status")
    )
    return {
        "misfiled_rows": col("order_date") != col("extract_day"),
        "incomplete_rows": qty.isNull()
        | price.isNull()
        | total.isNull()
        | status.isNull(),
        "bad_qty_rows": qty < 1,
        "bad_total_rows": F.abs(total - qty * price) > 0.005,
        "unpaid_rows": status != "paid",
    }


def rule_violations(bronze: DataFrame) -> DataFrame:
    """Count rows, exact duplicates, rows of multi-day orders and :func:`row_rules` violations per partition."""
    rules, occurrences = row_rules(), col("count")
    per_order_df = (
        bronze.groupBy(*bronze.columns)
        .count()
        .groupBy("order_id", "extract_day")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("repeated_rows"),
            *(
                sum_or_zero(when(is_violated, occurrences)).alias(name)
                for name, is_violated in rules.items()
            ),
        )
    )
    spans_days = F.count("*").over(Window.partitionBy("order_id")) > 1
    return (
        per_order_df.withColumn(
            "cross_day_rows", when(spans_days, col("row_count")).otherwise(0)
        )
        .groupBy("extract_day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "repeated_rows", "cross_day_rows", *rules)
            )
        )
    )


def id_gaps(bronze: DataFrame) -> DataFrame:
    """Return the gaps in the order ID sequence, with the order dates before and after each gap."""
    boundaries_df = (
        find_run_boundaries(bronze, "order_id")
        .groupBy("order_id", "ends_run")
        .agg(F.min("order_date").alias("earliest"), F.max("order_date").alias("latest"))
    )
    with_previous = sort_rows(boundaries_df, ["order_id"]).looking_back(
        1,
        lambda window: {
            "previous": lag(struct("order_id", "ends_run", "latest")).over(window)
        },
    )
    previous_id = col("previous.order_id")
    current_id = col("order_id")
    return with_previous.rows.filter(
        col("previous.ends_run") & (previous_id + 1 < current_id)
    ).select(
        (previous_id + 1).alias("gap_start"),
        (current_id - 1).alias("gap_end"),
        (current_id - 1 - previous_id).alias("missing_ids"),
        col("previous.latest").alias("date_before"),
        col("earliest").alias("date_after"),
    )


def volume_verdicts(
    bronze: DataFrame, weeks: int = BASELINE_WEEKS, tolerance: float = VOLUME_TOLERANCE
) -> DataFrame:
    """Classify each day's row count as ``empty``, ``low``, ``high`` or ``ok``.

    The baseline, ``usual_rows``, is the median for the same weekday over the preceding ``weeks``,
    excluding empty days. A count within a factor of ``tolerance`` of the baseline is ``ok``.
    """
    counts_df = materialize(
        bronze.groupBy(col("order_date").alias("check_day")).count()
    )
    calendar_df = counts_df.select(explode_date_range("check_day").alias("check_day"))
    baseline_window = (
        Window.partitionBy(weekday("check_day"))
        .orderBy("check_day")
        .rowsBetween(-weeks, -1)
    )
    daily_volume_df = calendar_df.join(counts_df, "check_day", "left").select(
        "check_day",
        coalesce("count", lit(0)).alias("row_count"),
        percentile("count", 0.5).over(baseline_window).alias("usual_rows"),
    )
    count = col("row_count")
    median = col("usual_rows")
    status = (
        when(count == 0, "empty")
        .when(count * tolerance < median, "low")
        .when(count > median * tolerance, "high")
    )
    return daily_volume_df.withColumn("verdict", status.otherwise("ok"))


def attribute_conflicts(bronze: DataFrame) -> DataFrame:
    """Return dimension attributes with conflicting values for the same ID, along with the most frequent value."""
    structs = [
        struct(
            lit(name).alias("attribute"),
            col(key).alias("member_id"),
            col(name).alias("value"),
        )
        for key, *attributes in (schema.names for schema in DIMENSIONS.values())
        for name in attributes
    ]
    grouped = (
        bronze.select(inline(array(*structs)))
        .dropna(subset="value")
        .groupBy("attribute", "member_id", "value")
    )
    return (
        grouped.count()
        .groupBy("attribute", "member_id")
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("count").alias("value_rows"),
            F.min(struct(-col("count"), "value"))["value"].alias("top_value"),
            F.max("count").alias("top_rows"),
        )
        .filter(col("distinct_values") > 1)
    )
