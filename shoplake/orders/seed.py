"""Generate synthetic operational tables of any size.

Every random value in a row is a hash of the seed and the row's id, so rows can be generated in
parallel and are deterministic regardless of partitioning.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, when

from shoplake.days import Day, parse_day_or_today, get_trailing_days
from shoplake.functions.columns import deterministic_randint
from shoplake.functions.dates import day_literal, is_on_days
from shoplake.functions.money import line_total
from shoplake.operators.ordering import sort_rows
from shoplake.orders.store import Store
from shoplake.schemas import ORDERS, PRODUCTS
from shoplake.sources.catalog import Database
from shoplake.sources.tables import conform_to_schema, literal_table
from shoplake.tasks import run_concurrently

# Defaults for the demo store: product catalogue, data volume and random seed.
DEMO_PRODUCTS = (
    (1, "T-Shirt", "Apparel", 19.0),
    (2, "Hoodie", "Apparel", 39.0),
    (3, "Mug", "Home", 12.5),
    (4, "Sticker", "Accessories", 3.0),
    (5, "Cap", "Apparel", 15.0),
)
DEMO_CUSTOMERS = 200
DEMO_DAYS = 30
DEMO_ORDERS_PER_DAY = (20, 59)
DEMO_SEED = 42
MAX_QTY = 3


def seed_store(
    database: Database,
    num_customers: int = DEMO_CUSTOMERS,
    orders_per_day: tuple[int, int] = DEMO_ORDERS_PER_DAY,
    num_days: int = DEMO_DAYS,
    end_day: Day | None = None,
    seed: int = DEMO_SEED,
) -> Store:
    """Create or replace ``customers``, ``products`` and ``orders`` using the demo catalogue.

    Orders cover the ``num_days`` days ending on ``end_day`` (today by default). Each day's order
    count is sampled from the inclusive range ``orders_per_day``.
    """
    rng = random.Random(seed)
    volumes = {
        day: rng.randint(*orders_per_day)
        for day in get_trailing_days(parse_day_or_today(end_day), num_days)
    }
    products = literal_table(database.spark, DEMO_PRODUCTS, PRODUCTS)
    return _replace_store(database, num_customers, products, volumes, seed)


def seed_store_like(
    database: Database,
    reference: Store,
    end_day: Day,
    num_days: int = DEMO_DAYS,
    seed: int = DEMO_SEED,
) -> Store:
    """Seed a store with the customer count, daily order counts and priced products of ``reference``."""
    num_customers = reference.customers.select("customer_id").distinct().count()
    volumes = count_daily_orders(reference.orders, get_trailing_days(end_day, num_days))
    return _replace_store(
        database,
        num_customers,
        reference.products.dropna(subset="price"),
        volumes,
        seed,
    )


def count_daily_orders(orders: DataFrame, days: Sequence[date]) -> dict[date, int]:
    """Count the orders on each of ``days``, omitting days with no orders."""
    order_date = col("order_date")
    return dict(
        orders.filter(is_on_days(order_date, days))
        .groupBy(order_date.cast("date"))
        .count()
        .collect()
    )


def synthetic_identity(customer_id: Column) -> list[Column]:
    """Return synthetic ``name`` and ``email`` columns derived from ``customer_id``."""
    return [
        format_string("Customer %d", customer_id).alias("name"),
        format_string("user%d@example.com", customer_id).alias("email"),
    ]


def generate_customers(spark: SparkSession, count: int) -> DataFrame:
    """Generate customers with ids from 1 to ``count``."""
    return spark.range(1, count + 1).select(
        col("id").alias("customer_id"), *synthetic_identity(col("id"))
    )


def generate_orders(
    products: DataFrame, num_customers: int, volumes: Mapping[date, int], seed: int
) -> DataFrame:
    """Generate ``volumes[day]`` paid orders per day, timestamped at midnight, with ids from 1 in date order."""
    spark = products.sparkSession
    days = sorted(day for day, count in volumes.items() if count)
    if not days:
        return literal_table(spark, [], ORDERS)
    catalogue = sort_rows(
        products.select("product_id", col("price").alias("unit_price")), ["product_id"]
    )
    if not num_customers or not catalogue.row_count:
        raise ValueError(
            "orders need at least one customer and one product with a price"
        )

    last_ids = list(accumulate(volumes[day] for day in days))
    order_id = col("id")
    orders = spark.range(1, last_ids[-1] + 1).select(
        order_id.alias("order_id"),
        _day_for_order_id(order_id, days, last_ids).alias("order_date"),
        (deterministic_randint(num_customers, seed, "customer", order_id) + 1).alias(
            "customer_id"
        ),
        deterministic_randint(catalogue.row_count, seed, "product", order_id).alias(
            "shelf"
        ),
        (deterministic_randint(MAX_QTY, seed, "qty", order_id) + 1).alias("qty"),
        lit("paid").alias("status"),
    )
    priced_orders = orders.join(catalogue.numbered("shelf").rows, "shelf")
    return conform_to_schema(
        priced_orders.withColumn("order_total", line_total("unit_price", "qty")), ORDERS
    )


def _day_for_order_id(
    order_id: Column, days: list[date], last_ids: list[int]
) -> Column:
    """Build a binary search expression for the day whose id range contains ``order_id``."""
    if len(days) == 1:
        return day_literal(days[0])
    mid = len(days) // 2
    earlier = _day_for_order_id(order_id, days[:mid], last_ids[:mid])
    later = _day_for_order_id(order_id, days[mid:], last_ids[mid:])
    return when(order_id <= last_ids[mid - 1], earlier).otherwise(later)


def _replace_store(
    database: Database,
    num_customers: int,
    products: DataFrame,
    volumes: Mapping[date, int],
    seed: int,
) -> Store:
    tables = {
        "customers": generate_customers(database.spark, num_customers),
        "products": products,
        "orders": generate_orders(products, num_customers, volumes, seed),
    }
    run_concurrently(
        database.spark,
        (partial(database.replace_table, name, df) for name, df in tables.items()),
    )
    return Store.open(database)
