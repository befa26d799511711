"""Product analytics: top sellers, price history and market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    desc,
    lag,
    size,
    struct,
    try_divide,
    when,
)

from shoplake.functions.columns import sum_or_zero
from shoplake.functions.dates import month_start
from shoplake.functions.money import from_cents, sum_cents
from shoplake.operators.cooccurrence import count_cooccurrences
from shoplake.operators.itemsets import find_frequent_itemsets
from shoplake.operators.joins import null_safe_join
from shoplake.operators.periods import assign_streak_ids
from shoplake.operators.ranking import top_k_per_group
from shoplake.scratch import materialize

BASKET_KEY_COLUMNS = ["customer_id", "order_date"]


def get_top_products_by_revenue(
    bronze: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue per month and current category, with their revenue ``share``."""
    group_cols = ["order_month", "category"]
    monthly_revenue = materialize(
        bronze.groupBy(month_start("order_date").alias("order_month"), "product_id")
        .agg(sum_cents("order_total").alias("cents"))
        .join(products.select("product_id", "product_name", "category"), "product_id")
    )
    top_products = top_k_per_group(
        monthly_revenue, group_cols, [desc("cents"), asc("product_id")], k
    )
    category_totals = monthly_revenue.groupBy(*group_cols).agg(
        F.sum("cents").alias("category_cents")
    )
    return null_safe_join(top_products, category_totals, group_cols).select(
        *group_cols,
        "position",
        "product_id",
        "product_name",
        from_cents("cents").alias("revenue"),
        try_divide("cents", "category_cents").alias("share"),
    )


def price_periods(bronze: DataFrame) -> DataFrame:
    """Infer each product's list price history from consecutive sales days with the same most frequent price."""
    price_counts = (
        bronze.dropna(subset="unit_price")
        .groupBy("product_id", "order_date", "unit_price")
        .count()
    )
    modal_price = F.max(struct("count", "unit_price"))["unit_price"]
    daily_prices = price_counts.groupBy("product_id", "order_date").agg(
        modal_price.alias("price")
    )
    prices_with_period = assign_streak_ids(
        daily_prices, "product_id", "order_date", ["price"], "period"
    )
    periods = (
        null_safe_join(price_counts, prices_with_period, ["product_id", "order_date"])
        .groupBy("product_id", "period", "price")
        .agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            F.sum("count").alias("row_count"),
            sum_or_zero(when(col("unit_price") < col("price"), col("count"))).alias(
                "discounted_rows"
            ),
        )
    )
    previous = lag("price").over(Window.partitionBy("product_id").orderBy("period"))
    return periods.select(
        "product_id",
        "first_day",
        "last_day",
        "price",
        previous.alias("previous_price"),
        "row_count",
        "discounted_rows",
    )


def bought_together(bronze: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift.

    A basket is the set of products a customer bought on a single day.
    """
    items = materialize(bronze.select(*BASKET_KEY_COLUMNS, "product_id").distinct())
    total_baskets = items.select(*BASKET_KEY_COLUMNS).distinct().count()
    frequent_items = materialize(
        items.groupBy("product_id").count().filter(col("count") > 1)
    )
    pairs = count_cooccurrences(
        items.join(frequent_items, "product_id", "left_semi"),
        BASKET_KEY_COLUMNS,
        "product_id",
    )
    lift = (
        col("baskets")
        * float(total_baskets)
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return (
        pairs.toDF("product_a", "product_b", "baskets")
        .filter(col("baskets") > 1)
        .join(frequent_items.toDF("product_a", "baskets_a"), "product_a")
        .join(frequent_items.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b")
        .withColumns({"confidence": col("baskets") / col("baskets_a"), "lift": lift})
    )


def frequent_sets(
    bronze: DataFrame, min_share: Fraction = Fraction(2, 100), min_customers: int = 10
) -> DataFrame:
    """Find all product itemsets whose support among customers meets both ``min_share`` and ``min_customers``."""
    customer_products = materialize(
        bronze.select("customer_id", "product_id").distinct()
    )
    num_customers = customer_products.select("customer_id").distinct().count()
    min_support_count = max(min_customers, math.ceil(min_share * num_customers))
    return find_frequent_itemsets(
        customer_products, "customer_id", "product_id", min_support_count
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("products"),
        size("items").alias("set_size"),
        col("baskets").alias("customers"),
        (col("baskets") / max(num_customers, 1)).alias("support"),
    )
