"""Anomaly scoring of orders against product and customer baselines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from shoplake.scratch import materialize

# Orders with a z-score at or above this threshold are flagged for review.
REVIEW_THRESHOLD = 4.0

# Minimum spread per product, so that a small discount or a second unit is not an outlier for a
# product with a constant price or quantity. The price spread is on a log scale.
MIN_PRICE_SPREAD = 0.1
MIN_QTY_SPREAD = 1.0

# A customer's own history has the same weight as the global prior after this many orders.
PRIOR_ORDERS = 5
MIN_SPEND_SPREAD = 0.5

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


@dataclass(frozen=True)
class OrderBaselines:
    """Price and quantity baselines per product, plus per-customer and global spend baselines."""

    products: DataFrame
    customers: DataFrame
    spend_mean: float
    spend_variance: float


def fit_baselines(history: DataFrame) -> OrderBaselines:
    """Compute baselines from ``history``. Product baselines use quartiles, which are robust to outliers."""
    quartiles = [0.25, 0.5, 0.75]
    products = history.groupBy("product_id").agg(
        percentile_approx(_log_price(), quartiles).alias("price_quartiles"),
        percentile_approx("qty", quartiles).alias("qty_quartiles"),
    )
    spend = _log_spend()
    customers = materialize(
        history.groupBy("customer_id").agg(
            F.count(spend).alias("spends"),
            F.sum(spend).alias("spend_sum"),
            F.sum(spend**2).alias("spend_squares"),
        )
    )
    count, total, sum_squares = customers.agg(
        F.sum("spends"), F.sum("spend_sum"), F.sum("spend_squares")
    ).first()
    mean = total / count if count else 0.0
    return OrderBaselines(
        materialize(products),
        customers,
        mean,
        sum_squares / count - mean**2 if count else 0.0,
    )


def score_orders(
    orders: DataFrame,
    baselines: OrderBaselines,
    review_threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Add ``score``, its main ``reason`` and ``needs_review`` to ``orders``, which may be unseen data.

    The score is the largest absolute z-score among ``price``, ``quantity`` and ``spend``. Orders that
    are ``incomplete`` or fail the ``arithmetic`` or sign checks are always flagged; a larger
    discrepancy in the order total gives a higher score.
    """
    qty = col("qty")
    price = col("unit_price")
    total = col("order_total")
    error = zeroifnull(F.abs(total - qty * price))
    scores_by_reason = {
        "price": _robust_z_score(
            _log_price(), col("price_quartiles"), MIN_PRICE_SPREAD
        ),
        "quantity": _robust_z_score(qty, col("qty_quartiles"), MIN_QTY_SPREAD),
        "spend": _customer_spend_z_score(baselines),
        "arithmetic": when(
            (error > 0.005) | (qty < 1) | (price <= 0), review_threshold + log1p(error)
        ),
        "incomplete": when(
            qty.isNull() | price.isNull() | total.isNull(), review_threshold
        ),
    }
    top_score = greatest(
        *(
            struct(score.alias("score"), lit(reason).alias("reason"))
            for reason, score in scores_by_reason.items()
        )
    )
    return (
        orders.join(baselines.products, "product_id", "left")
        .join(baselines.customers, "customer_id", "left")
        .withColumn("worst", top_score)
        .select(
            *orders.columns, F.round("worst.score", 3).alias("score"), "worst.reason"
        )
        .withColumn("needs_review", col("score") >= review_threshold)
    )


def _log_price() -> Column:
    return log(col("unit_price"))


def _log_spend() -> Column:
    return log(col("order_total"))


def _robust_z_score(value: Column, quartiles: Column, min_spread: float) -> Column:
    spread = greatest((quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(min_spread))
    return F.abs(value - quartiles[1]) / spread


def _customer_spend_z_score(baselines: OrderBaselines) -> Column:
    """Return the absolute z-score of log spend, shrinking both customer moments towards the global ones."""

    def smoothed_moment(sum_col: str, global_moment: float) -> Column:
        weight = zeroifnull("spends") + PRIOR_ORDERS
        return (zeroifnull(sum_col) + PRIOR_ORDERS * global_moment) / weight

    mean = smoothed_moment("spend_sum", baselines.spend_mean)
    variance = (
        smoothed_moment(
            "spend_squares", baselines.spend_variance + baselines.spend_mean**2
        )
        - mean**2
    )
    return F.abs(_log_spend() - mean) / sqrt(
        greatest(variance, lit(MIN_SPEND_SPREAD**2))
    )
