"""Revenue forecasts per category from a linear trend and weekday seasonality."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    get,
    lit,
    sequence,
    try_divide,
    when,
)

from shoplake.analytics.revenue import aggregate_daily_category_revenue
from shoplake.days import days_in
from shoplake.functions.columns import sum_or_zero
from shoplake.functions.dates import day_literal
from shoplake.functions.money import from_cents
from shoplake.scratch import materialize

HORIZON_DAYS = 14
WEEKDAYS = range(7)


def forecast_revenue(bronze: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each category's ``forecast`` for the ``horizon_days`` after the last order date.

    The model has one intercept per weekday and a shared slope, fitted by least squares on days with
    at least one order; days with none are treated as missed loads. The closed-form fit needs only
    sums: the slope is the within-weekday covariance over the within-weekday variance, and each
    weekday's line passes through its own means. A forecast is null if it is underdetermined.
    """
    daily_revenue = materialize(aggregate_daily_category_revenue(bronze))
    training_days = days_in(daily_revenue, "order_date")
    last_day = max(training_days, default=date.today())
    offsets = defaultdict(list)
    for day in training_days:
        offsets[day.weekday()].append((day - last_day).days)
    mean_offsets = [fmean(offsets[weekday] or [0]) for weekday in WEEKDAYS]
    sum_squares = sum(
        (offset - mean_offsets[weekday]) ** 2
        for weekday in WEEKDAYS
        for offset in offsets[weekday]
    )

    def centred_offset(date_col: str) -> Column:
        return datediff(date_col, day_literal(last_day)) - get(
            lit(mean_offsets), F.weekday(date_col)
        )

    def weekday_mean(weekday: int) -> Column:
        total = sum_or_zero(when(F.weekday("order_date") == weekday, col("cents")))
        return try_divide(total, lit(len(offsets[weekday])))

    coefficients = daily_revenue.groupBy("category").agg(
        array(*map(weekday_mean, WEEKDAYS)).alias("means"),
        try_divide(
            F.sum(centred_offset("order_date") * col("cents")), lit(sum_squares)
        ).alias("slope"),
    )
    horizon = sequence(
        date_add(day_literal(last_day), 1),
        date_add(day_literal(last_day), horizon_days),
    )
    predicted_cents = get("means", F.weekday("forecast_day")) + col(
        "slope"
    ) * centred_offset("forecast_day")
    return coefficients.withColumn("forecast_day", explode(horizon)).select(
        "category",
        "forecast_day",
        from_cents(predicted_cents).alias("forecast"),
        lit(len(training_days)).cast("bigint").alias("training_days"),
    )
