"""Revenue by day, month and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, unix_date

from shoplake.functions.dates import month_start
from shoplake.functions.money import from_cents, sum_cents, to_cents
from shoplake.operators.id_sets import cube_with_distinct_ids


def daily_totals(orders: DataFrame) -> DataFrame:
    """Return daily revenue as ``day_key`` and ``total_metric``. Revenue is null if all of a day's totals are null."""
    total = from_cents(F.sum(to_cents("order_total")))
    return orders.groupBy(col("order_date").alias("day_key")).agg(
        total.alias("total_metric")
    )


def aggregate_daily_category_revenue(bronze: DataFrame) -> DataFrame:
    """Aggregate ``row_count`` and revenue in ``cents`` by category and day, omitting days without sales."""
    return bronze.groupBy("category", "order_date").agg(
        count("*").alias("row_count"), sum_cents("order_total").alias("cents")
    )


def category_trend(bronze: DataFrame) -> DataFrame:
    """Return daily revenue per category with rolling three-day, month-to-date and same-day-last-week revenue."""
    day_window = Window.partitionBy("category").orderBy(unix_date("order_date"))
    month_window = Window.partitionBy("category", month_start("order_date")).orderBy(
        "order_date"
    )

    def sum_revenue_over(window: WindowSpec) -> Column:
        return from_cents(coalesce(F.sum("cents").over(window), lit(0)))

    return aggregate_daily_category_revenue(bronze).select(
        "category",
        "order_date",
        "row_count",
        from_cents("cents").alias("revenue"),
        sum_revenue_over(day_window.rangeBetween(-2, 0)).alias("revenue_3d"),
        sum_revenue_over(month_window).alias("month_to_date"),
        sum_revenue_over(day_window.rangeBetween(-7, -7)).alias("week_before"),
    )


def build_monthly_rollup(bronze: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, customers, units and revenue by month and current category, including all subtotals.

    ``level`` identifies each row's grouping set, which distinguishes subtotals from null categories.
    """
    orders = (
        bronze.drop("category")
        .join(products.select("product_id", "category"), "product_id", "left")
        .withColumn("order_month", month_start("order_date"))
    )
    cube = cube_with_distinct_ids(
        orders,
        ["order_month", "category"],
        distinct={"orders": "order_id", "customers": "customer_id"},
        sums={
            "row_count": lit(1),
            "units": col("qty"),
            "cents": to_cents("order_total"),
        },
    )
    level = get(
        lit(["month_category", "month", "category", "total"]), col("grouping_id")
    )
    return cube.withColumns({"level": level, "revenue": from_cents("cents")}).select(
        "level",
        "order_month",
        "category",
        "row_count",
        "orders",
        "customers",
        "units",
        "revenue",
    )
