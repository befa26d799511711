"""Reconcile extracts against the source store and the bronze partitions they would overwrite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import StringType

from shoplake.days import days_in
from shoplake.functions.columns import sum_or_zero
from shoplake.functions.dates import is_on_days
from shoplake.functions.money import from_cents, sum_cents, to_cents
from shoplake.operators.joins import join_aggregate
from shoplake.orders.lines import validate_lines, get_valid_rows
from shoplake.orders.store import Store
from shoplake.schemas import EXTRACT


def find_dropped_orders(store: Store) -> DataFrame:
    """Return order rows excluded from every extract, with ``no_date``, ``customer_fault`` and ``product_fault``.

    A fault column is ``empty`` for a null foreign key and ``unknown`` for a key with no match in the store.
    """
    joined = _with_match_count(
        _with_match_count(store.orders, store.products, "product_id"),
        store.customers,
        "customer_id",
    )
    flagged = joined.select(
        *store.orders.columns,
        col("order_date").isNull().alias("no_date"),
        _foreign_key_violation("customer_id").alias("customer_fault"),
        _foreign_key_violation("product_id").alias("product_fault"),
    )
    return flagged.filter(
        col("no_date") | coalesce("customer_fault", "product_fault").isNotNull()
    )


def reconcile(store: Store) -> DataFrame:
    """Compare source and extract row counts and revenue per day, accounting for dropped rows and join fan-out."""
    per_customer = (
        _with_match_count(store.orders, store.products, "product_id")
        .groupBy(
            col("order_date").cast("date").alias("order_day"),
            "customer_id",
            "product_id_rows",
        )
        .agg(count("*").alias("orders"), sum_cents("order_total").alias("cents"))
    )
    fanout = when(
        col("order_day").isNotNull(), col("customer_id_rows") * col("product_id_rows")
    )
    order_count = col("orders")
    cents = col("cents")
    is_dropped = fanout.isNull()
    return (
        _with_match_count(per_customer, store.customers, "customer_id")
        .groupBy("order_day")
        .agg(
            F.sum(order_count).alias("source_rows"),
            sum_or_zero(when(is_dropped, order_count)).alias("dropped_rows"),
            sum_or_zero(order_count * (fanout - 1)).alias("extra_rows"),
            sum_or_zero(order_count * fanout).alias("extract_rows"),
            from_cents(F.sum(cents)).alias("source_revenue"),
            from_cents(sum_or_zero(when(is_dropped, cents))).alias("dropped_revenue"),
            from_cents(sum_or_zero(cents * fanout)).alias("extract_revenue"),
        )
    )


def compute_reload_diff(bronze: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the orders that loading ``lines`` would add, remove or change in existing bronze partitions.

    Rows are compared as multisets. Empty strings are treated as null, matching a CSV round trip.
    """
    day = col("extract_day")
    old = bronze.filter(is_on_days(day, days_in(lines, "extract_day")))
    new = get_valid_rows(
        validate_lines(lines.filter(is_on_days(day, days_in(old, "extract_day"))))
    )

    empty_to_null = {
        field.name: nullif(col(field.name), lit(""))
        for field in EXTRACT
        if field.dataType == StringType()
    }
    combined = old.withColumns({**empty_to_null, "is_new": lit(False)}).unionByName(
        new.withColumn("is_new", lit(True))
    )
    row_counts = combined.groupBy("extract_day", *EXTRACT.names).agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    count_delta = col("new") - col("old")
    order_diffs = row_counts.groupBy("extract_day", "order_id").agg(
        when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .otherwise("changed")
        .alias("change"),
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        from_cents(sum_or_zero(count_delta * to_cents("order_total"))).alias(
            "revenue_change"
        ),
        bool_or(count_delta != 0).alias("differs"),
    )
    return order_diffs.filter("differs").drop("differs")


def _with_match_count(orders: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Add ``<key>_rows``: the number of ``dimension`` rows matching the join key, or null if none match."""
    return join_aggregate(
        orders, dimension.groupBy(key).agg(count("*").alias(f"{key}_rows")), key
    )


def _foreign_key_violation(key: str) -> Column:
    return when(col(key).isNull(), "empty").when(col(f"{key}_rows").isNull(), "unknown")
