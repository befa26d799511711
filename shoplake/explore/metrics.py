"""Per-key totals and moving sums of a metric column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    assert_true,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    lit,
)
from pyspark.sql.types import DecimalType

from shoplake.functions.columns import column, precise_sum
from shoplake.functions.values import LENIENT_NUMBER_PATTERN, as_number
from shoplake.operators.ordering import sort_rows
from shoplake.operators.ranking import top_k

TOP_KEYS_LIMIT = 10
MOVING_WINDOW_ROWS = 3
MOVING_SUMS_LIMIT = 30
TEXT_SUM_DECIMALS = 6


def sum_per_key(df: DataFrame, key_col: str, metric_col: str) -> DataFrame:
    """Sum the metric per key, returning ``day_key`` and ``total_metric``. Timestamps are not truncated to dates."""
    total = F.sum(_cast_for_sum(df, metric_col)).cast("double")
    return df.groupBy(column(key_col).alias("day_key")).agg(total.alias("total_metric"))


def top_keys(totals_df: DataFrame, k: int = TOP_KEYS_LIMIT) -> DataFrame:
    """Return the ``k`` largest totals with their ``position``. Nulls sort last; ties are broken by ascending key."""
    return top_k(
        totals_df, [desc_nulls_last("total_metric"), asc_nulls_last("day_key")], k
    )


def compute_moving_sums(
    df: DataFrame,
    order_col: str,
    metric_col: str,
    tie_break_cols: Sequence[str],
    window_size: int = MOVING_WINDOW_ROWS,
) -> DataFrame:
    """Return each row's ``t``, ``metric`` and ``metric_ma3``, the trailing sum (not mean) of ``window_size`` rows.

    Rows are sorted globally by ``order_col`` with nulls last, then by ``tie_break_cols``.
    """
    sorted_rows = sort_rows(
        _select_series(df, order_col, metric_col, tie_break_cols),
        _series_sort_keys(tie_break_cols),
    )
    with_sums = sorted_rows.looking_back(
        window_size - 1,
        lambda window: {"metric_ma3": _trailing_sum(window, window_size)},
    )
    tie_breakers = [
        col(f"_tie{index}").alias(name) for index, name in enumerate(tie_break_cols)
    ]
    return with_sums.rows.select(
        *tie_breakers, "t", col("metric").cast("double"), "metric_ma3"
    )


def compute_first_moving_sums(
    df: DataFrame,
    order_col: str,
    metric_col: str,
    tie_break_cols: Sequence[str],
    limit: int = MOVING_SUMS_LIMIT,
    window_size: int = MOVING_WINDOW_ROWS,
) -> DataFrame:
    """Return the first ``limit`` rows of :func:`compute_moving_sums`, with their ``position``.

    The window has no following rows, so the limit is applied first to avoid a global sort.
    """
    head_df = top_k(
        _select_series(df, order_col, metric_col, tie_break_cols),
        _series_sort_keys(tie_break_cols),
        limit,
    )
    moving_sum = _trailing_sum(Window.orderBy("position"), window_size)
    return head_df.select(
        "position", "t", col("metric").cast("double"), moving_sum.alias("metric_ma3")
    )


def sum_text_per_key(
    df: DataFrame, key_col: str, metric_col: str, strict: bool = False
) -> DataFrame:
    """Sum a string metric column per key, and count each key's valid, invalid and null values.

    With ``strict``, a non-numeric value fails the job instead of being counted.
    """
    text, value = col("text"), col("value")
    is_invalid = text.isNotNull() & value.isNull()
    parsed_df = df.select(
        column(key_col).alias("day_key"), column(metric_col).alias("text")
    ).withColumn("value", as_number(text, LENIENT_NUMBER_PATTERN))
    if strict:
        parsed_df = parsed_df.filter(
            assert_true(
                ~is_invalid, concat(lit(f"{metric_col} is no number: "), text)
            ).isNull()
        )
    return parsed_df.groupBy("day_key").agg(
        F.round(precise_sum(value), TEXT_SUM_DECIMALS).alias("total_metric"),
        count(value).alias("good_values"),
        count_if(is_invalid).alias("bad_values"),
        count_if(text.isNull()).alias("null_values"),
    )


def _cast_for_sum(df: DataFrame, metric_col: str) -> Column:
    """Cast the metric to double, leaving decimals unchanged so that their sum stays exact."""
    is_decimal = isinstance(df.schema[metric_col].dataType, DecimalType)
    return column(metric_col) if is_decimal else column(metric_col).cast("double")


def _select_series(
    df: DataFrame, order_col: str, metric_col: str, tie_break_cols: Sequence[str]
) -> DataFrame:
    tie_breakers = [
        column(name).alias(f"_tie{index}") for index, name in enumerate(tie_break_cols)
    ]
    return df.select(
        column(order_col).alias("t"),
        _cast_for_sum(df, metric_col).alias("metric"),
        *tie_breakers,
    )


def _series_sort_keys(tie_break_cols: Sequence[str]) -> list[Column]:
    """Return the sort keys. Rows still tied after the metric are interchangeable, so results are deterministic."""
    tie_breakers = [f"_tie{index}" for index in range(len(tie_break_cols))]
    return [asc_nulls_last(name) for name in ("t", *tie_breakers, "metric")]


def _trailing_sum(window: WindowSpec, window_size: int) -> Column:
    return (
        F.sum("metric")
        .over(window.rowsBetween(1 - window_size, Window.currentRow))
        .cast("double")
    )
