"""Predict each customer's probability of a repeat purchase."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    least,
    lit,
    log1p,
    when,
)

from shoplake.scratch import materialize

HORIZON_DAYS = 30
LOOKBACK_DAYS = 90
FEATURES = ("months_away", "log_tenure", "log_visits", "log_recent_visits")

REGULARISATION = 1e-3

# Coefficients are rounded because their last digits vary with partitioning.
WEIGHT_DECIMALS = 4


def predict_repeat_purchases(
    bronze: DataFrame, as_of: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's ``last_order`` and ``probability`` of ordering in the horizon starting at ``as_of``.

    Only orders before ``as_of`` are used. The model is a logistic regression trained one horizon
    earlier, where the labels are already known. Features use a fixed lookback window, so they are
    comparable between training and prediction.
    """
    order_days = materialize(
        bronze.filter(col("order_date") < as_of)
        .select("customer_id", "order_date")
        .distinct()
    )
    training_df = materialize(
        _build_customer_features(
            order_days, as_of - timedelta(days=horizon_days), horizon_days
        )
    )
    return _build_customer_features(order_days, as_of, horizon_days).select(
        "customer_id", "last_order", _fit(training_df).alias("probability")
    )


def backtest(
    bronze: DataFrame, as_of: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Join the output of :func:`predict_repeat_purchases` with the actual ``ordered_again`` outcome."""
    in_horizon = col("order_date").between(
        as_of, as_of + timedelta(days=horizon_days - 1)
    )
    actuals = (
        bronze.filter(in_horizon)
        .select("customer_id", lit(True).alias("ordered_again"))
        .distinct()
    )
    return (
        predict_repeat_purchases(bronze, as_of, horizon_days)
        .join(actuals, "customer_id", "left")
        .fillna(False)
    )


def _build_customer_features(
    order_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build features for customers seen before ``cutoff``; ``label`` marks those who ordered on or after it."""
    age_days = when(col("order_date") < cutoff, datediff(lit(cutoff), "order_date"))
    return (
        order_days.groupBy("customer_id")
        .agg(
            F.max(when(age_days.isNotNull(), col("order_date"))).alias("last_order"),
            (F.min(age_days) / 30).alias("months_away"),
            log1p(least(F.max(age_days), lit(LOOKBACK_DAYS))).alias("log_tenure"),
            log1p(count_if(age_days <= LOOKBACK_DAYS)).alias("log_visits"),
            log1p(count_if(age_days <= horizon_days)).alias("log_recent_visits"),
            bool_or(age_days.isNull()).cast("double").alias("label"),
        )
        .dropna(subset="last_order")
    )


def _fit(training_df: DataFrame) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate if all labels are equal."""
    count, positive_count = training_df.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, count):
        return lit((positive_count + 1) / (count + 2))
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training_df)
    model = LogisticRegression(regParam=REGULARISATION).fit(features_df)
    log_odds = lit(round(model.intercept, WEIGHT_DECIMALS))
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
        log_odds += col(name) * round(weight, WEIGHT_DECIMALS)
    return 1 / (1 + exp(-log_odds))
