"""The operational store that orders are extracted from."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, format_string, lit

from shoplake.days import days_in
from shoplake.functions.money import from_cents, line_total, to_cents
from shoplake.schemas import CUSTOMERS, ORDERS, PRODUCTS
from shoplake.sources.tables import TableSource, conform_to_schema


@dataclass(frozen=True)
class Store:
    """The three operational tables. Keys are not enforced, so duplicate ids and orphaned foreign keys can occur."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame

    @classmethod
    def open(cls, source: TableSource, prefix: str = "") -> Store:
        """Read ``<prefix>orders``, ``<prefix>customers`` and ``<prefix>products`` from ``source``."""
        return cls(
            conform_to_schema(source.table(f"{prefix}orders"), ORDERS),
            conform_to_schema(source.table(f"{prefix}customers"), CUSTOMERS),
            conform_to_schema(source.table(f"{prefix}products"), PRODUCTS),
        )

    def order_days(
        self, start_day: date | None = None, end_day: date | None = None
    ) -> list[date]:
        """Return the sorted days that have orders, optionally limited to an inclusive range."""
        day = col("order_date").cast("date")
        orders = self.orders
        if start_day is not None:
            orders = orders.filter(day >= start_day)
        if end_day is not None:
            orders = orders.filter(day <= end_day)
        return days_in(orders, "order_date")


def with_list_prices(
    orders: DataFrame, products: DataFrame, strict: bool = False
) -> DataFrame:
    """Join orders to catalogue prices and compute the difference between the charged and list totals.

    Adds ``known_product``, ``list_price``, ``list_total`` and ``difference``. With ``strict``, an
    order for an unknown product fails the job instead of producing nulls.
    """
    catalogue = products.select(
        "product_id", lit(True).alias("known_product"), col("price").alias("list_price")
    )
    priced_orders = orders.join(catalogue, "product_id", "left").withColumn(
        "known_product", col("known_product").isNotNull()
    )
    if strict:
        error_message = format_string(
            "order %s has the unknown product %s", "order_id", "product_id"
        )
        priced_orders = priced_orders.filter(
            assert_true("known_product", error_message).isNull()
        )
    return priced_orders.withColumn(
        "list_total", line_total("list_price", "qty")
    ).withColumn(
        "difference", from_cents(to_cents("order_total") - to_cents("list_total"))
    )
