"""Order pipeline jobs, from the operational store to the silver star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct
from pyspark.sql.types import DateType, LongType, StringType

from shoplake.days import Day, get_date_range, days_in, parse_day
from shoplake.functions.money import sum_money
from shoplake.lake import Lake
from shoplake.orders import bronze, current, erasure, extract, health, seed, silver
from shoplake.orders.daily import DailyRun
from shoplake.plans.inputs import (
    create_lake_with_history,
    open_lines,
    open_store,
    open_table,
)
from shoplake.plans.sql_parts import (
    VALIDATED_LINES_CTE,
    EXTRACT_COLUMNS,
    FACT_COLUMNS,
    JOINED_ORDERS_CTE,
    RELOADED_CTE,
    money,
    parts,
)
from shoplake.quality.layers import diff_members, snapshot_members
from shoplake.schemas import FACT_ORDERS, ORDERS, build_schema
from shoplake.sources.tables import literal_table, table_path

RUN_DAY = date(2025, 8, 15)
LOAD_DAY = date(2025, 7, 9)
HEALTH_CHECK_RANGE = (date(2025, 1, 1), date(2025, 7, 1))
SEED_END_DAY = date(2025, 9, 12)


def seed_retail_tables(
    spark: SparkSession, data_dir: str, end_day: Day = SEED_END_DAY
) -> DataFrame:
    """Seed a synthetic store the same size as the real one; return its orders joined to their customers."""
    store = seed.seed_store_like(
        Lake.scratch(spark).seeded_store, open_store(spark, data_dir), end_day
    )
    return store.orders.join(store.customers, "customer_id").select(
        *ORDERS.names, "name", "email"
    )


def extract_day(spark: SparkSession, data_dir: str, day: Day = RUN_DAY) -> DataFrame:
    """Extract one day's orders, joined to customers and products, to raw CSV; return the rows read back."""
    lake = Lake.scratch(spark)
    extract_result = extract.extract_day(lake, open_store(spark, data_dir), day)
    return extract.read_extracts(lake, [extract_result.day])


EXTRACT_DAY_SQL = f"WITH {JOINED_ORDERS_CTE} SELECT {EXTRACT_COLUMNS} FROM extracted WHERE order_date = '{RUN_DAY}'"


def bronze_day(spark: SparkSession, data_dir: str, day: Day = LOAD_DAY) -> DataFrame:
    """Load one day's pending lines into its bronze partition; return the partition."""
    lake = Lake.scratch(spark)
    load_result = bronze.load_day(lake, day, open_lines(spark, data_dir))
    return lake.bronze.read_days([load_result.day])


BRONZE_DAY_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT {EXTRACT_COLUMNS}, {parts("extract_day")} FROM good_lines WHERE extract_day = '{LOAD_DAY}'
"""


def bronze_reload_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending days into existing bronze, overwriting only their partitions; return all bronze rows."""
    lake = create_lake_with_history(spark, data_dir)
    bronze.load_lines(lake, open_lines(spark, data_dir))
    return lake.bronze.read()


BRONZE_RELOAD_DAYS_SQL = f"WITH {RELOADED_CTE} SELECT {EXTRACT_COLUMNS}, {parts('extract_day')} FROM reloaded"


def bronze_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the pending days with no malformed lines; report each day's line counts and stored row counts."""
    lake = create_lake_with_history(spark, data_dir)
    lines_df = open_lines(spark, data_dir)
    days = days_in(lines_df, "extract_day")
    rows_before = lake.bronze.rows_per_day(days)
    load_results = bronze.load_lines(lake, lines_df, strict=True)
    rows_after = lake.bronze.rows_per_day(days)
    return literal_table(
        spark,
        [
            (
                r.day,
                r.good_lines,
                r.bad_lines,
                r.status,
                rows_before[r.day],
                rows_after[r.day],
            )
            for r in load_results
        ],
        build_schema(
            extract_day=DateType(),
            good_lines=LongType(),
            bad_lines=LongType(),
            status=StringType(),
            rows_before=LongType(),
            rows_after=LongType(),
        ),
    )


BRONZE_STRICT_LOAD_SQL = f"""
WITH {VALIDATED_LINES_CTE},
days AS (
    SELECT extract_day,
           (SELECT count(*) FROM good_lines g WHERE g.extract_day = d.extract_day) AS good_lines,
           (SELECT count(reason) FROM checked_lines c WHERE c.extract_day = d.extract_day) AS bad_lines,
           (SELECT count(*) FROM bronze_orders b WHERE b.extract_day = d.extract_day) AS rows_before
    FROM (SELECT DISTINCT extract_day FROM raw_order_lines) d
)
SELECT extract_day, good_lines, bad_lines, if(bad_lines = 0, 'LOADED', 'FAILED') AS status,
       rows_before, if(bad_lines = 0, good_lines, rows_before) AS rows_after
FROM days
"""


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from all bronze rows; return each stored fact with its dimension attributes."""
    lake = create_lake_with_history(spark, data_dir)
    silver.build_silver(lake)
    return silver.read_star(lake)


SILVER_BUILD_SQL = """
SELECT order_id, order_date, customer_id,
       min(customer_name) OVER customer AS customer_name, min(customer_email) OVER customer AS customer_email,
       product_id, min(product_name) OVER product AS product_name, min(category) OVER product AS category,
       qty, unit_price, order_total, status
FROM bronze_orders
WINDOW customer AS (PARTITION BY customer_id), product AS (PARTITION BY product_id)
"""


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending days into the star schema; report which customers and products were added, kept or removed."""
    lake = create_lake_with_history(spark, data_dir)
    silver.replace_star(lake)
    members_before = snapshot_members(lake)
    load_results = bronze.load_lines(lake, open_lines(spark, data_dir))
    silver.merge_days(lake, [r.day for r in load_results])
    return diff_members(lake, members_before)


SILVER_INCREMENTAL_SQL = f"""
WITH {RELOADED_CTE},
facts AS (
    SELECT customer_id, product_id, NULL AS total, false AS is_after FROM bronze_orders
    UNION ALL SELECT customer_id, product_id, order_total, true FROM reloaded
),
members AS (
    SELECT 'customer' AS dimension, customer_id AS member_id, total, is_after FROM facts
    UNION ALL SELECT 'product', product_id, total, is_after FROM facts
)
SELECT dimension, member_id,
       CASE WHEN bool_and(is_after) THEN 'added' WHEN bool_or(is_after) THEN 'kept' ELSE 'removed' END AS change,
       count(*) FILTER (is_after) AS fact_rows, {money("total")} AS revenue
FROM members GROUP BY dimension, member_id
"""


def health_check(
    spark: SparkSession,
    data_dir: str,
    first: Day = HEALTH_CHECK_RANGE[0],
    last: Day = HEALTH_CHECK_RANGE[1],
) -> DataFrame:
    """Attach the order history in place as ``fact_orders`` and check that each day in the range has rows."""
    lake = Lake.scratch(spark)
    lake.warehouse.attach_table(
        silver.FACT_TABLE, table_path(data_dir, "bronze_orders"), FACT_ORDERS
    )
    return health.build_health_report(
        silver.read_facts(lake), get_date_range(first, last)
    )


HEALTH_CHECK_SQL = f"""
SELECT check_day, count(order_id) AS row_count, if(row_count > 0, 'OK', 'FAIL') AS status,
       if(row_count > 0, 'OK: ' || row_count || ' rows', 'FAIL: no rows') || ' for ' || check_day AS message
FROM (
    SELECT d::DATE AS check_day
    FROM generate_series(DATE '{HEALTH_CHECK_RANGE[0]}', DATE '{HEALTH_CHECK_RANGE[1]}', INTERVAL 1 DAY) AS days(d)
) LEFT JOIN bronze_orders ON order_date = check_day
GROUP BY check_day
"""


def daily_orders_run(
    spark: SparkSession, data_dir: str, day: Day = RUN_DAY
) -> DataFrame:
    """Run the pipeline end to end for one day on top of the order history; report the resulting row counts."""
    day = parse_day(day)
    lake = create_lake_with_history(spark, data_dir)
    (health_result,) = DailyRun(lake, open_store(spark, data_dir)).run([day])
    table_counts = silver.count_star_rows(lake)
    counts = {
        "raw_rows": extract.read_extracts(lake, [day]).count(),
        "dim_customer_rows": table_counts["dim_customer"],
        "dim_product_rows": table_counts["dim_product"],
        "fact_rows": table_counts[silver.FACT_TABLE],
        "day_rows": health_result.row_count,
    }
    schema = build_schema(
        run_day=DateType(), **dict.fromkeys(counts, LongType()), message=StringType()
    )
    return literal_table(
        spark, [(day, *counts.values(), health_result.message)], schema
    )


DAILY_ORDERS_RUN_SQL = f"""
WITH {JOINED_ORDERS_CTE},
facts AS (
    SELECT {FACT_COLUMNS}, false AS is_new FROM bronze_orders WHERE extract_day <> '{RUN_DAY}'
    UNION ALL SELECT {FACT_COLUMNS}, true FROM extracted WHERE order_date = '{RUN_DAY}'
)
SELECT DATE '{RUN_DAY}' AS run_day, count(*) FILTER (is_new) AS raw_rows,
       count(DISTINCT customer_id) AS dim_customer_rows, count(DISTINCT product_id) AS dim_product_rows,
       count(*) AS fact_rows, count(*) FILTER (order_date = '{RUN_DAY}') AS day_rows,
       if(day_rows > 0, 'OK: ' || day_rows || ' rows', 'FAIL: no rows') || ' for {RUN_DAY}' AS message
FROM facts
"""


def daily_orders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill raw, bronze and silver for every order date in the store; report daily metrics from the fact table."""
    lake = Lake.scratch(spark)
    health_results = DailyRun(lake, open_store(spark, data_dir)).backfill()
    report_df = health.build_health_report(
        (
            silver.read_facts(lake)
            if health_results
            else literal_table(spark, [], FACT_ORDERS)
        ),
        [r.check_day for r in health_results],
        customers=count_distinct("customer_id"),
        products=count_distinct("product_id"),
        revenue=sum_money("order_total"),
    )
    return report_df.withColumnsRenamed(
        {"check_day": "run_day", "row_count": "fact_rows"}
    ).drop("status")


DAILY_ORDERS_BACKFILL_SQL = f"""
WITH {JOINED_ORDERS_CTE}
SELECT run_day, count(order_id) AS fact_rows, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products, {money("order_total")} AS revenue,
       if(fact_rows > 0, 'OK: ' || fact_rows || ' rows', 'FAIL: no rows') || ' for ' || run_day AS message
FROM (SELECT DISTINCT order_date::DATE AS run_day FROM ops_orders WHERE order_date IS NOT NULL)
LEFT JOIN pairings ON order_date = run_day
GROUP BY run_day
"""


def fact_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one fact per order and upsert the pending lines; return the table with each row's ``action``."""
    fact_table = current.current_facts(Lake.scratch(spark))
    current.rebuild_from_history(
        fact_table, open_table(spark, data_dir, "bronze_orders")
    )
    changes_df = current.upsert_lines(fact_table, open_lines(spark, data_dir))
    return (
        fact_table.read()
        .join(changes_df, "order_id", "left")
        .fillna({"action": "unchanged"})
    )


FACT_ORDERS_UPSERT_SQL = f"""
WITH {VALIDATED_LINES_CTE},
target AS (
    SELECT {FACT_COLUMNS} FROM bronze_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY extract_day DESC, order_date DESC, customer_id DESC, product_id DESC, qty DESC NULLS LAST,
                 unit_price DESC NULLS LAST, order_total DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
),
updates AS (
    SELECT {FACT_COLUMNS} FROM good_lines
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extract_day DESC, line_id DESC) = 1
),
changes AS (FROM updates EXCEPT FROM target)
SELECT *, if(order_id IN (SELECT order_id FROM target), 'updated', 'inserted') AS action FROM changes
UNION ALL
SELECT *, 'unchanged' FROM target WHERE order_id NOT IN (SELECT order_id FROM changes)
"""


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers' names and emails from bronze and ``dim_customer``; return all bronze rows."""
    lake = create_lake_with_history(spark, data_dir)
    silver.replace_dimension(
        lake, "dim_customer", open_table(spark, data_dir, "bronze_orders")
    )
    erasure.erase_deleted_customers(lake, open_table(spark, data_dir, "ops_customers"))
    return bronze.read_bronze(lake)


CUSTOMER_ERASURE_SQL = """
SELECT b.* REPLACE (if(kept, customer_name, NULL) AS customer_name, if(kept, customer_email, NULL) AS customer_email)
FROM bronze_orders b
LEFT JOIN (SELECT DISTINCT customer_id, true AS kept FROM ops_customers) c ON c.customer_id = b.customer_id
"""
