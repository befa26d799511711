"""Reports on revenue, products and customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics import customers, products, revenue, sketches
from shoplake.explore.metrics import top_keys
from shoplake.lake import Lake
from shoplake.orders.extract import extract_rows
from shoplake.orders.versions import get_orders_as_of, count_status_changes
from shoplake.plans.inputs import open_store, open_table
from shoplake.plans.sql_parts import JOINED_ORDERS_CTE, ascii_lower, money

REPORT_AS_OF = datetime(2025, 9, 11, 6, 10)


def top_days_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten days by revenue, reading directly from the operational store."""
    return top_keys(revenue.daily_totals(extract_rows(open_store(spark, data_dir))))


TOP_DAYS_BY_REVENUE_SQL = f"""
WITH {JOINED_ORDERS_CTE},
days AS (
    SELECT order_date AS day_key, sum(order_total::DECIMAL(18, 2))::DOUBLE AS total_metric FROM pairings GROUP BY 1
)
SELECT row_number() OVER (ORDER BY total_metric DESC NULLS LAST, day_key)::INTEGER AS position, *
FROM days QUALIFY position <= 10
"""


def orders_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of orders just before ``as_of``."""
    return get_orders_as_of(open_table(spark, data_dir, "ops_orders"), as_of)


ORDERS_AS_OF_SQL = f"""
SELECT *, count(DISTINCT recorded_at) OVER (PARTITION BY order_id) AS versions,
       order_id IN (SELECT order_id FROM ops_orders WHERE recorded_at >= '{REPORT_AS_OF}') AS changed_later
FROM ops_orders WHERE recorded_at < '{REPORT_AS_OF}'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY recorded_at DESC) = 1
"""


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between order versions and sum the revenue they restate."""
    return count_status_changes(open_table(spark, data_dir, "ops_orders"))


ORDER_STATUS_CHANGES_SQL = f"""
WITH steps AS (
    SELECT {ascii_lower("trim(status, ' ')")} AS to_status, lag(to_status) OVER own AS from_status, order_total
    FROM (SELECT DISTINCT * FROM ops_orders)
    WINDOW own AS (PARTITION BY order_id ORDER BY recorded_at) QUALIFY row_number() OVER own > 1
)
SELECT from_status, to_status, count(*) AS changes, {money("order_total")} AS revenue
FROM steps WHERE from_status IS DISTINCT FROM to_status GROUP BY 1, 2
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per category with a three-day rolling sum, month-to-date total and seven-day lag."""
    return revenue.category_trend(open_table(spark, data_dir, "bronze_orders"))


DAILY_REVENUE_TREND_SQL = f"""
WITH days AS (
    SELECT category, order_date, count(*) AS row_count, {money("order_total")} AS revenue
    FROM bronze_orders GROUP BY category, order_date
)
SELECT d.category, d.order_date, d.row_count, d.revenue,
       {money("if(d.order_date - e.order_date <= 2, e.revenue, 0)")} AS revenue_3d,
       {money("if(last_day(d.order_date) = last_day(e.order_date), e.revenue, 0)")} AS month_to_date,
       {money("if(d.order_date - e.order_date = 7, e.revenue, 0)")} AS week_before
FROM days d JOIN days e ON e.category IS NOT DISTINCT FROM d.category AND e.order_date <= d.order_date
GROUP BY 1, 2, 3, 4
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a revenue rollup by month and current category, with all subtotals."""
    bronze, catalogue = (
        open_table(spark, data_dir, name) for name in ("bronze_orders", "ops_products")
    )
    return Lake.scratch(spark).warehouse.replace_table(
        "revenue_rollup", revenue.build_monthly_rollup(bronze, catalogue)
    )


REVENUE_ROLLUP_SQL = f"""
SELECT ['month_category', 'month', 'category', 'total'][grouping(order_month, category) + 1] AS level,
       order_month, category, count(*) AS row_count, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, coalesce(sum(qty), 0)::BIGINT AS units,
       {money("order_total")} AS revenue
FROM (
    SELECT b.* EXCLUDE (category), date_trunc('month', order_date)::DATE AS order_month, p.category
    FROM bronze_orders b LEFT JOIN ops_products p USING (product_id)
)
GROUP BY CUBE (order_month, category) HAVING row_count > 0
"""


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products by revenue for each category and month."""
    bronze, catalogue = (
        open_table(spark, data_dir, name) for name in ("bronze_orders", "ops_products")
    )
    return products.get_top_products_by_revenue(bronze, catalogue)


TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, p.category, product_id, p.product_name,
           {money("order_total")} AS revenue
    FROM bronze_orders JOIN ops_products p USING (product_id) GROUP BY 1, 2, 3, 4
)
SELECT order_month, category,
       row_number() OVER (PARTITION BY order_month, category ORDER BY revenue DESC, product_id)::INTEGER AS position,
       product_id, product_name, revenue,
       round(revenue * 100) / nullif(sum(round(revenue * 100)) OVER (PARTITION BY order_month, category), 0) AS share
FROM monthly QUALIFY position <= 10
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's list price history from the unit prices charged."""
    return products.price_periods(open_table(spark, data_dir, "bronze_orders"))


PRODUCT_PRICE_HISTORY_SQL = """
WITH day_prices AS (
    SELECT product_id, order_date, unit_price AS price FROM bronze_orders WHERE unit_price IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY count(*) DESC, unit_price DESC) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY order_date) AS island
    FROM day_prices
)
SELECT product_id, min(order_date) AS first_day, max(order_date) AS last_day, price,
       lag(price) OVER (PARTITION BY product_id ORDER BY min(order_date)) AS previous_price,
       count(unit_price) AS row_count, count(*) FILTER (unit_price < price) AS discounted_rows
FROM islands JOIN bronze_orders USING (product_id, order_date) GROUP BY product_id, price, island
"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by the same customer on the same day, with confidence and lift."""
    return products.bought_together(open_table(spark, data_dir, "bronze_orders"))


PRODUCT_PAIRS_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT customer_id, order_date, product_id FROM bronze_orders)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets / a.n AS confidence,
       baskets * (SELECT count(DISTINCT (customer_id, order_date)) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b USING (customer_id, order_date) WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING baskets >= 2
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in customers' purchase histories, as candidates for product bundles."""
    return products.frequent_sets(open_table(spark, data_dir, "bronze_orders"))


FREQUENT_PRODUCT_SETS_SQL = """
WITH RECURSIVE
popular AS (
    SELECT product_id, list(DISTINCT customer_id) AS buyers, any_value(everyone) AS everyone
    FROM (SELECT *, count(DISTINCT customer_id) OVER () AS everyone FROM bronze_orders)
    GROUP BY product_id HAVING len(buyers) >= 10 AND len(buyers) * 50 >= any_value(everyone)
),
grown AS (
    SELECT [product_id] AS items, buyers, everyone FROM popular
    UNION ALL
    FROM (
        SELECT list_append(g.items, p.product_id), list_intersect(g.buyers, p.buyers) AS shared, g.everyone
        FROM grown g JOIN popular p ON p.product_id > g.items[-1]
    ) WHERE len(shared) >= 10 AND len(shared) * 50 >= everyone
)
SELECT array_to_string(items, ',') AS products, len(items)::INTEGER AS set_size, len(buyers) AS customers,
       len(buyers) / everyone AS support
FROM grown
"""


def customer_moving_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, compute the customer's rolling and cumulative spend and days since their previous order."""
    return customers.spend_per_order(open_table(spark, data_dir, "bronze_orders"))


CUSTOMER_MOVING_SPEND_SQL = """
SELECT customer_id, order_id, order_date, row_number() OVER own AS order_no, total::DOUBLE AS amount,
       (sum(total) OVER (own ROWS 2 PRECEDING))::DOUBLE AS spend_3, (sum(total) OVER own)::DOUBLE AS spend_to_date,
       (order_date - lag(order_date) OVER own)::INTEGER AS days_since_previous
FROM (
    SELECT customer_id, order_id, min(order_date) AS order_date, coalesce(max(order_total), 0)::DECIMAL(18, 2) AS total
    FROM bronze_orders GROUP BY customer_id, order_id
)
WINDOW own AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime revenue, with the cumulative share."""
    return customers.value_ranking(open_table(spark, data_dir, "bronze_orders"))


CUSTOMER_VALUE_RANKING_SQL = f"""
SELECT *, row_number() OVER ranking AS position,
       sum(round(revenue * 100)) OVER ranking / nullif(sum(round(revenue * 100)) OVER (), 0) AS cumulative_share
FROM (
    SELECT customer_id, count(DISTINCT order_id) AS orders, min(order_date) AS first_order,
           max(order_date) AS last_order, {money("order_total")} AS revenue
    FROM bronze_orders GROUP BY customer_id
)
WINDOW ranking AS (ORDER BY revenue DESC, customer_id)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention for customer cohorts defined by the week of their first order."""
    return customers.weekly_retention(open_table(spark, data_dir, "bronze_orders"))


COHORT_RETENTION_SQL = """
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT customer_id, date_trunc('week', min(order_date))::DATE AS cohort_week FROM bronze_orders GROUP BY 1)
)
SELECT cohort_week, ((order_date - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM bronze_orders JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
"""


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 customer dimension that tracks name and email changes."""
    history = customers.contact_history(open_table(spark, data_dir, "bronze_orders"))
    return Lake.scratch(spark).warehouse.replace_table("dim_customer_history", history)


DIM_CUSTOMER_HISTORY_SQL = """
WITH days AS (
    SELECT customer_id, order_date, customer_name, customer_email,
           count(*) OVER (PARTITION BY customer_id, order_date) AS n
    FROM bronze_orders
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_date
        ORDER BY order_id DESC, customer_name DESC NULLS LAST, customer_email DESC NULLS LAST
    ) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date)
              - row_number() OVER (PARTITION BY customer_id, customer_name, customer_email ORDER BY order_date)
              AS island
    FROM days
)
SELECT customer_id, (row_number() OVER own)::INTEGER AS version, customer_name, customer_email,
       min(order_date) AS valid_from, lead(min(order_date)) OVER own AS valid_to, sum(n)::BIGINT AS fact_rows
FROM islands GROUP BY customer_id, customer_name, customer_email, island
WINDOW own AS (PARTITION BY customer_id ORDER BY min(order_date))
"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts linked directly or transitively by a current or past email into one identity."""
    current_emails = open_table(spark, data_dir, "ops_customers").select(
        "customer_id", "email"
    )
    historical_emails = open_table(spark, data_dir, "bronze_orders").select(
        "customer_id", "customer_email"
    )
    return customers.resolve_customer_identities(
        current_emails.union(historical_emails)
    )


CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE
addresses AS (
    SELECT DISTINCT customer_id, {ascii_lower("trim(email, ' ')")} AS address
    FROM (SELECT customer_id, email FROM ops_customers UNION SELECT customer_id, customer_email FROM bronze_orders)
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM addresses a JOIN addresses b USING (address) WHERE contains(address, '@')
),
reached AS (
    SELECT customer_id, customer_id AS account FROM addresses
    UNION SELECT customer_id, other FROM reached JOIN links ON one = account
)
SELECT customer_id, min(account) AS identity_id, count(*) AS accounts FROM reached GROUP BY customer_id
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one customer sketch per day and use them to estimate daily, weekly and monthly active customers."""
    sketch_table = sketches.customer_sketches(Lake.scratch(spark))
    sketches.update_sketches(sketch_table, open_table(spark, data_dir, "bronze_orders"))
    return sketches.active_customers(sketch_table.read())


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and category."""
    return sketches.order_value_quantiles(open_table(spark, data_dir, "bronze_orders"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that account for a large share of fact rows."""
    dimensions = {"customer": "customer_id", "product": "product_id"}
    return sketches.find_heavy_hitters(
        open_table(spark, data_dir, "bronze_orders"), dimensions
    )
