"""Extract daily orders from the operational store to raw CSV."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoplake.days import Day, parse_day_or_today
from shoplake.lake import Lake
from shoplake.orders.store import Store
from shoplake.schemas import EXTRACT
from shoplake.sources.tables import conform_to_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawExtract:
    """The output path and row count of one day's extract."""

    day: date
    path: str
    rows: int


def with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each order to every matching customer row. Orders with no matching customer are dropped."""
    renamed_customers = customers.withColumnsRenamed(
        {"name": "customer_name", "email": "customer_email"}
    )
    return orders.join(renamed_customers, "customer_id")


def join_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add each order's product name and category. Orders with no matching product are dropped."""
    return orders.join(
        products.select("product_id", "product_name", "category"), "product_id"
    )


def extract_rows(store: Store) -> DataFrame:
    """Return orders with a non-null date, joined to customers and products, in the 12-column extract schema.

    The joins have no hints: Spark broadcasts a side that it finds small enough, and otherwise
    shuffles and splits skewed customer partitions. ``store.orders`` may be a streaming DataFrame.
    """
    dated_orders = store.orders.filter(col("order_date").isNotNull())
    return conform_to_schema(
        join_products(with_customers(dated_orders, store.customers), store.products),
        EXTRACT,
    )


def extract_days(lake: Lake, store: Store, days: Sequence[date]) -> None:
    """Overwrite the raw CSV for each of ``days`` in a single pass over the store."""
    lake.raw_orders.replace(extract_rows(store), col("order_date"), days)


def extract_day(lake: Lake, store: Store, day: Day | None = None) -> RawExtract:
    """Overwrite the raw CSV for one day (today by default) and return its path and row count."""
    day = parse_day_or_today(day)
    extract_days(lake, store, [day])
    extract = RawExtract(
        day, lake.raw_orders.path(day), read_extracts(lake, [day]).count()
    )
    log.info("extracted %d rows to %s", extract.rows, extract.path)
    return extract


def read_extracts(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Read the stored extracts for ``days`` using the extract schema. Fails on malformed lines."""
    return lake.raw_orders.read(days, EXTRACT).select(*EXTRACT.names)
