"""Forecasting, segmentation, prediction and scoring jobs trained on the order history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoplake.models.anomalies import fit_baselines, score_orders
from shoplake.models.forecast import forecast_revenue
from shoplake.models.recommend import recommend
from shoplake.models.repeat_purchase import backtest
from shoplake.models.segments import segment_customers
from shoplake.plans.inputs import open_table
from shoplake.schemas import FACT_ORDERS

# Predictive models train on orders before this date, leaving June as the holdout set.
HOLDOUT_START = date(2025, 6, 1)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily revenue two weeks ahead."""
    return forecast_revenue(open_table(spark, data_dir, "bronze_orders"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(open_table(spark, data_dir, "bronze_orders"))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the repeat-purchase model on the June holdout; return predicted probabilities and actual outcomes."""
    scored_df = backtest(open_table(spark, data_dir, "bronze_orders"), HOLDOUT_START)
    return scored_df.select(
        "customer_id",
        "last_order",
        col("ordered_again").alias("ordered_in_june"),
        "probability",
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten unpurchased products to each customer, based on orders before ``as_of``."""
    return recommend(
        open_table(spark, data_dir, "bronze_orders").filter(col("order_date") < as_of)
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order against its product and customer baselines, and flag anomalies for review."""
    orders_df = open_table(spark, data_dir, "bronze_orders").select(
        *FACT_ORDERS.names, "extract_day"
    )
    return score_orders(orders_df, fit_baselines(orders_df))
