"""Data quality checks for operational orders, pending extracts and the bronze order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.lake import Lake
from shoplake.orders.bronze import quarantine_lines
from shoplake.orders.store import with_list_prices
from shoplake.orders.versions import summarise_lateness
from shoplake.plans.inputs import open_lines, open_store, open_table
from shoplake.plans.sql_parts import VALIDATED_LINES_CTE, EXTRACT_COLUMNS, money
from shoplake.quality import extracts, history


def price_orders(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Compute each order's total at list price and its difference from the charged total."""
    store = open_store(spark, data_dir)
    return with_list_prices(store.orders, store.products, strict).select(
        "order_id",
        "recorded_at",
        "product_id",
        "qty",
        "known_product",
        "list_price",
        "list_total",
        "difference",
    )


PRICE_ORDERS_SQL = """
SELECT order_id, recorded_at, o.product_id, qty, p.product_id IS NOT NULL AS known_product, price AS list_price,
       round(price * qty, 2) AS list_total, round(order_total - list_total, 2) AS difference
FROM ops_orders o LEFT JOIN ops_products p ON p.product_id = o.product_id
"""


def extract_dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders excluded from every daily extract, with the reasons."""
    order_columns = [
        "order_id",
        "recorded_at",
        "customer_id",
        "product_id",
        "order_total",
    ]
    dropped = extracts.find_dropped_orders(open_store(spark, data_dir))
    return dropped.select(*order_columns, "no_date", "customer_fault", "product_fault")


EXTRACT_DROPPED_ORDERS_SQL = """
FROM (
    SELECT order_id, recorded_at, customer_id, product_id, order_total, order_date IS NULL AS no_date,
           CASE WHEN customer_id IS NULL THEN 'empty'
                WHEN customer_id NOT IN (SELECT customer_id FROM ops_customers) THEN 'unknown' END AS customer_fault,
           CASE WHEN product_id IS NULL THEN 'empty'
                WHEN product_id NOT IN (SELECT product_id FROM ops_products) THEN 'unknown' END AS product_fault
    FROM ops_orders
) WHERE no_date OR customer_fault IS NOT NULL OR product_fault IS NOT NULL
"""


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts and revenue between the extract and the source store."""
    return extracts.reconcile(open_store(spark, data_dir))


EXTRACT_RECONCILIATION_SQL = f"""
WITH counted AS (
    SELECT order_date::DATE AS order_day, order_total,
           (order_date IS NOT NULL)::INTEGER
               * (SELECT count(*) FROM ops_customers c WHERE c.customer_id = o.customer_id)
               * (SELECT count(*) FROM ops_products p WHERE p.product_id = o.product_id) AS copies
    FROM ops_orders o
)
SELECT order_day, count(*) AS source_rows, count(*) FILTER (copies = 0) AS dropped_rows,
       sum(greatest(copies - 1, 0))::BIGINT AS extra_rows, sum(copies)::BIGINT AS extract_rows,
       {money("order_total")} AS source_revenue, {money("if(copies = 0, order_total, 0)")} AS dropped_revenue,
       {money("order_total * copies")} AS extract_revenue
FROM counted GROUP BY order_day
"""


def order_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise orders by the number of morning runs they missed before reaching the store."""
    return summarise_lateness(open_table(spark, data_dir, "ops_orders"))


ORDER_LATENESS_SQL = f"""
SELECT greatest((recorded_at - INTERVAL '6 hours 10 minutes')::DATE - order_date::DATE, 0)::INTEGER AS mornings_late,
       count(*) AS row_count, {money("order_total")} AS revenue
FROM ops_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def raw_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from the pending extracts and return the stored rejection reasons."""
    rejects = quarantine_lines(Lake.scratch(spark), open_lines(spark, data_dir))
    return rejects.select("line_id", "extract_day", "reason", "field_name")


RAW_ORDER_REJECTS_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT line_id, extract_day, reason,
       CASE reason WHEN 'missing' THEN missing_field WHEN 'bad_value' THEN bad_field END AS field_name
FROM checked_lines WHERE reason IS NOT NULL
"""


def reextract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders added, removed or changed by re-extracting an already loaded day."""
    return extracts.compute_reload_diff(
        open_table(spark, data_dir, "bronze_orders"), open_lines(spark, data_dir)
    )


REEXTRACT_DIFF_SQL = f"""
WITH {VALIDATED_LINES_CTE},
stored AS (
    SELECT * REPLACE (
        nullif(customer_name, '') AS customer_name, nullif(customer_email, '') AS customer_email,
        nullif(product_name, '') AS product_name, nullif(category, '') AS category, nullif(status, '') AS status
    )
    FROM bronze_orders WHERE extract_day IN (SELECT extract_day FROM raw_order_lines)
),
waiting AS (
    SELECT {EXTRACT_COLUMNS}, extract_day FROM good_lines WHERE extract_day IN (SELECT extract_day FROM bronze_orders)
),
differing AS ((FROM stored EXCEPT ALL FROM waiting) UNION ALL (FROM waiting EXCEPT ALL FROM stored)),
sides AS (SELECT *, -1 AS side FROM stored UNION ALL SELECT *, 1 FROM waiting)
SELECT extract_day, order_id,
       CASE WHEN min(side) = 1 THEN 'added' WHEN max(side) = -1 THEN 'removed' ELSE 'changed' END AS change,
       count(*) FILTER (side = -1) AS old_rows, count(*) FILTER (side = 1) AS new_rows,
       {money("side * order_total")} AS revenue_change
FROM sides SEMI JOIN differing USING (extract_day, order_id) GROUP BY extract_day, order_id
"""


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each data quality rule, per bronze partition."""
    return history.rule_violations(open_table(spark, data_dir, "bronze_orders"))


ORDER_QUALITY_REPORT_SQL = """
WITH spanning AS (SELECT order_id FROM bronze_orders GROUP BY order_id HAVING count(DISTINCT extract_day) > 1)
SELECT extract_day, count(*) AS row_count, count(*) - count(DISTINCT b) AS repeated_rows,
       count(*) FILTER (order_id IN (FROM spanning)) AS cross_day_rows,
       count(*) FILTER (order_date <> extract_day) AS misfiled_rows,
       count(*) FILTER (qty IS NULL OR unit_price IS NULL OR order_total IS NULL OR status IS NULL) AS incomplete_rows,
       count(*) FILTER (qty < 1) AS bad_qty_rows,
       count(*) FILTER (abs(order_total - qty * unit_price) > 0.005) AS bad_total_rows,
       count(*) FILTER (status <> 'paid') AS unpaid_rows
FROM bronze_orders b GROUP BY extract_day
"""


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the bronze order id sequence, which indicate missing orders or days."""
    return history.id_gaps(open_table(spark, data_dir, "bronze_orders"))


ORDER_ID_GAPS_SQL = """
SELECT lag(order_id) OVER ids + 1 AS gap_start, order_id - 1 AS gap_end,
       order_id - lag(order_id) OVER ids - 1 AS missing_ids,
       lag(max(order_date)) OVER ids AS date_before, min(order_date) AS date_after
FROM bronze_orders GROUP BY order_id WINDOW ids AS (ORDER BY order_id) QUALIFY missing_ids > 0
"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with no rows or with a row count far from the baseline for their weekday."""
    return history.volume_verdicts(open_table(spark, data_dir, "bronze_orders"))


VOLUME_ANOMALIES_SQL = """
WITH counts AS (SELECT order_date, count(*) AS n FROM bronze_orders GROUP BY order_date),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS check_day FROM counts
),
days AS (
    SELECT check_day, coalesce((SELECT n FROM counts WHERE order_date = check_day), 0) AS row_count,
           (SELECT median(n::DOUBLE) FROM counts WHERE check_day - order_date IN (7, 14, 21, 28)) AS usual_rows
    FROM calendar
)
SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN row_count < usual_rows / 2 THEN 'low'
               WHEN row_count > usual_rows * 2 THEN 'high' ELSE 'ok' END AS verdict
FROM days
"""


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension attributes that have conflicting values in bronze."""
    return history.attribute_conflicts(open_table(spark, data_dir, "bronze_orders"))


DIMENSION_CONFLICTS_SQL = """
WITH cells AS (
    SELECT 'customer_name' AS attribute, customer_id AS member_id, customer_name AS v FROM bronze_orders
    UNION ALL SELECT 'customer_email', customer_id, customer_email FROM bronze_orders
    UNION ALL SELECT 'product_name', product_id, product_name FROM bronze_orders
    UNION ALL SELECT 'category', product_id, category FROM bronze_orders
)
SELECT attribute, member_id, count(*) AS distinct_values, sum(n)::BIGINT AS value_rows,
       first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_rows
FROM (SELECT attribute, member_id, v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL)
GROUP BY attribute, member_id HAVING distinct_values > 1
"""
