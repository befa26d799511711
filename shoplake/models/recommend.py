"""Product recommendations based on each customer's category affinity.

A product's score is its buyer count times the customer's affinity for its category, relative to
the average customer. The ranking within a category is therefore the same for all customers, and
the exact top ``k`` is among the highest-ranked products in the customer's categories and overall.
Only those candidates are scored, which avoids a cross join of customers and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    sequence,
    struct,
    trim,
    when,
)

from shoplake.operators.joins import null_safe_join, with_group_totals
from shoplake.operators.ordering import sort_rows
from shoplake.operators.ranking import top_k_per_group
from shoplake.scratch import materialize

# Smoothing prior: each customer gets this many pseudo-purchases with the average category mix.
PRIOR_PURCHASES = 2.0


def recommend(history: DataFrame, k: int = 10) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products from ``history``, ranked by ``position``."""
    purchases = materialize(history.select("customer_id", "product_id").distinct())
    catalogue = _get_latest_categories(history).join(
        purchases.groupBy("product_id").agg(count("*").alias("buyers")), "product_id"
    )
    # ``shelf`` is the ranking scope: a category, or null for the global ranking.
    scoped = catalogue.withColumn("shelf", explode(array("category", lit(None)))).drop(
        "category"
    )
    ranked = (
        sort_rows(scoped, [desc("buyers"), "product_id"], by=["shelf"])
        .running(rank=(F.sum, lit(1)))
        .rows
    )
    popularity = materialize(
        with_group_totals(
            ranked, ["shelf"], "product_id", shelf_buyers=(F.sum, col("buyers"))
        )
    )

    # From here on, a customer has at most a few rows per product, and they stay in one partition.
    candidate_ranks = F.slice(
        array_except(sequence(lit(1), count("*") + k), collect_list("rank")), 1, k
    )
    candidates = (
        purchases.repartition("customer_id")
        .join(popularity, "product_id")
        .groupBy("customer_id", "shelf")
        .agg(count("*").alias("bought"), candidate_ranks.alias("ranks"))
        .select("customer_id", "shelf", "bought", explode("ranks").alias("rank"))
    )
    category_share = col("shelf_buyers") / max(purchases.count(), 1)
    affinity = (
        when(col("shelf").isNull(), 0).otherwise(col("bought") / category_share)
        + PRIOR_PURCHASES
    )
    scored = (
        null_safe_join(candidates, popularity, ["shelf", "rank"])
        .groupBy("customer_id", "product_id")
        .agg(F.max(affinity * col("buyers")).alias("score"))
    )
    recommendations = top_k_per_group(
        scored, ["customer_id"], [desc("score"), asc("product_id")], k
    )
    return recommendations.select("customer_id", "position", "product_id")


def _get_latest_categories(history: DataFrame) -> DataFrame:
    """Return each product's latest category, trimmed and lowercased, or an empty string if it never had one."""
    category = lower(trim("category")).alias("category")
    latest = F.max(when(col("category").isNotNull(), struct("last_sold", category)))
    return (
        history.groupBy("product_id", "category")
        .agg(F.max("order_date").alias("last_sold"))
        .groupBy("product_id")
        .agg(coalesce(latest["category"], lit("")).alias("category"))
    )
