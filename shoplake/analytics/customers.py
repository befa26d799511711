"""Customer analytics: spend, retention, contact history and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lag,
    lead,
    lit,
    struct,
    trim,
    try_divide,
    when,
)

from shoplake.functions.columns import ascii_lower
from shoplake.functions.dates import week_start
from shoplake.functions.money import from_cents, sum_cents, to_cents
from shoplake.operators.components import find_connected_components
from shoplake.operators.joins import with_group_totals
from shoplake.operators.ordering import sort_rows
from shoplake.operators.periods import assign_streak_ids
from shoplake.scratch import materialize


def spend_per_order(bronze: DataFrame) -> DataFrame:
    """Return each order with the customer's rolling three-order spend and cumulative spend.

    Orders are deduplicated first, using the earliest date and maximum total.
    """
    orders = bronze.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"),
        coalesce(F.max(to_cents("order_total")), lit(0)).alias("cents"),
    )

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "last_three": F.sum("cents").over(
                window.rowsBetween(-2, Window.currentRow)
            ),
            "previous_date": lag("order_date").over(window),
        }

    sorted_orders = (
        sort_rows(orders, ["order_date", "order_id"], by=["customer_id"])
        .looking_back(2, build_lookback_columns)
        .running(order_no=(F.sum, lit(1)), so_far=(F.sum, col("cents")))
    )
    return sorted_orders.rows.select(
        "customer_id",
        "order_id",
        "order_date",
        "order_no",
        from_cents("cents").alias("amount"),
        from_cents("last_three").alias("spend_3"),
        from_cents("so_far").alias("spend_to_date"),
        datediff("order_date", "previous_date").alias("days_since_previous"),
    )


def value_ranking(bronze: DataFrame) -> DataFrame:
    """Rank customers by lifetime revenue and compute the cumulative share of total revenue."""
    customers = bronze.groupBy("customer_id").agg(
        count_distinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        sum_cents("order_total").alias("cents"),
    )
    ranked = sort_rows(customers, [desc("cents"), asc("customer_id")])
    total_cents = ranked.rows.agg(F.sum("cents")).first()[0]
    return (
        ranked.numbered("position", start=1)
        .running(so_far=(F.sum, col("cents")))
        .rows.select(
            "customer_id",
            "orders",
            "first_order",
            "last_order",
            from_cents("cents").alias("revenue"),
            "position",
            try_divide("so_far", lit(total_cents or 0)).alias("cumulative_share"),
        )
    )


def weekly_retention(bronze: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, with cohorts defined by the week of each customer's first order."""
    active_weeks = bronze.select(
        "customer_id", week_start("order_date").alias("week")
    ).distinct()
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_activity = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first week, so the maximum active count is the cohort size.
    size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week", "weeks_since", size.alias("cohort_size"), "active_customers"
    ).withColumn("retention", col("active_customers") / col("cohort_size"))


def contact_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer dimension with a new ``version`` whenever the name or email changes.

    Each day uses the values from its last order. ``valid_to`` is exclusive, and null for the current version.
    """
    scd_cols = ["customer_name", "customer_email"]
    daily_snapshots = (
        bronze.groupBy("customer_id", "order_date")
        .agg(
            F.max(struct("order_id", *scd_cols)).alias("last"),
            count("*").alias("fact_rows"),
        )
        .select("customer_id", "order_date", "last.*", "fact_rows")
    )
    versions = (
        assign_streak_ids(
            daily_snapshots, "customer_id", "order_date", scd_cols, "version"
        )
        .groupBy("customer_id", "version", *scd_cols)
        .agg(
            F.min("order_date").alias("valid_from"),
            F.sum("fact_rows").alias("fact_rows"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("version")
    )
    return versions.select(
        "customer_id",
        "version",
        *scd_cols,
        "valid_from",
        valid_to.alias("valid_to"),
        "fact_rows",
    )


def resolve_customer_identities(emails: DataFrame) -> DataFrame:
    """Group accounts that have ever shared an email address, directly or transitively.

    ``emails`` has ``customer_id`` and ``email`` columns. Matching ignores case and leading or trailing spaces,
    and values without an ``@`` never match. Each account is assigned its group's minimum id and size.
    """
    address = ascii_lower(trim("email"))
    normalized = materialize(
        emails.distinct().select(
            "customer_id", when(address.contains("@"), address).alias("address")
        )
    )
    # Linking each account to the lowest customer id for an address connects them all with one edge each.
    edges = with_group_totals(
        normalized.dropna(),
        ["address"],
        "customer_id",
        holder=(F.min, col("customer_id")),
    )
    components = find_connected_components(
        edges, "customer_id", "holder"
    ).withColumnRenamed("node", "customer_id")
    accounts = (
        normalized.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
    )
    identities = accounts.select(
        "customer_id", coalesce("root", "customer_id").alias("identity_id")
    )
    return with_group_totals(
        identities, ["identity_id"], "customer_id", accounts=(F.sum, lit(1))
    )
