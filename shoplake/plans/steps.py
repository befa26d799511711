"""Standalone plans for each transformation, for inspecting or benchmarking a step in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoplake.explore import metrics, overview, partition
from shoplake.explore.roles import detect_column_roles
from shoplake.functions import dates, files, money, values
from shoplake.ingest.targets import dry_run
from shoplake.orders import extract, seed, silver
from shoplake.orders.store import with_list_prices
from shoplake.plans.explore import MOVING_SUM_SQL, PARTITION_BY_DATE_SQL
from shoplake.plans.files import INGEST_DRY_RUN_SQL
from shoplake.plans.inputs import open_store, open_table
from shoplake.plans.orders import RUN_DAY
from shoplake.plans.sql_parts import (
    EXTRACT_COLUMNS,
    FACT_COLUMNS,
    JOINED_ORDERS_CTE,
    TARGETS_CTE,
    number,
    parts,
)
from shoplake.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS
from shoplake.sources import catalog, tables

# Seeding


def string_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic name and email from each customer id."""
    customers = open_table(spark, data_dir, "ops_customers")
    return customers.select("customer_id", *seed.synthetic_identity(col("customer_id")))


STRING_TEMPLATE_SQL = """
SELECT customer_id, 'Customer ' || customer_id AS name, 'user' || customer_id || '@example.com' AS email
FROM ops_customers
"""


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current list price for each bronze order."""
    orders, products = (
        open_table(spark, data_dir, name) for name in ("bronze_orders", "ops_products")
    )
    return with_list_prices(orders, products).select(
        "order_id", "product_id", "list_price"
    )


PRICE_LOOKUP_SQL = """
SELECT order_id, product_id, price AS list_price FROM bronze_orders LEFT JOIN ops_products USING (product_id)
"""


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each order's unit price by its quantity, rounded to the nearest cent."""
    orders = open_table(spark, data_dir, "ops_orders")
    return orders.select(
        "order_id", money.line_total("unit_price", "qty").alias("line_total")
    )


LINE_TOTAL_SQL = (
    "SELECT order_id, round(unit_price * qty, 2) AS line_total FROM ops_orders"
)


# Extract


def filter_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the orders whose timestamp falls on ``RUN_DAY``."""
    return open_table(spark, data_dir, "ops_orders").filter(
        dates.is_on_days(col("order_date"), [RUN_DAY])
    )


FILTER_DAY_SQL = f"FROM ops_orders WHERE order_date::DATE = '{RUN_DAY}'"


def day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders placed on ``RUN_DAY``."""
    return overview.count_rows(filter_day(spark, data_dir))


DAY_COUNT_SQL = f'SELECT count(*) AS "rows" FROM ({FILTER_DAY_SQL})'


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast source orders to the fact schema, truncating their timestamps to dates."""
    return tables.conform_to_schema(
        open_table(spark, data_dir, "ops_orders"), FACT_ORDERS
    )


CAST_DATE_SQL = "SELECT * EXCLUDE (recorded_at) REPLACE (order_date::DATE AS order_date) FROM ops_orders"


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to every matching customer row."""
    store = open_store(spark, data_dir)
    return extract.with_customers(store.orders, store.customers).select(
        "order_id", *DIM_CUSTOMER.names
    )


JOIN_CUSTOMERS_SQL = """
SELECT order_id, customer_id, name AS customer_name, email AS customer_email
FROM ops_orders JOIN ops_customers USING (customer_id)
"""


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to customers and products, including orders with a null date."""
    store = open_store(spark, data_dir)
    joined = extract.join_products(
        extract.with_customers(store.orders, store.customers), store.products
    )
    return joined.select("order_id", *DIM_CUSTOMER.names, *DIM_PRODUCT.names)


JOIN_STAR_SQL = """
SELECT order_id, customer_id, name AS customer_name, email AS customer_email, product_id, product_name, category
FROM ops_orders JOIN ops_customers USING (customer_id) JOIN ops_products USING (product_id)
"""


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project dated orders onto the twelve extract columns."""
    return extract.extract_rows(open_store(spark, data_dir))


PROJECT_RENAME_SQL = f"WITH {JOINED_ORDERS_CTE} SELECT {EXTRACT_COLUMNS} FROM pairings"


# Bronze and silver


def partition_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition path of each bronze row."""
    bronze = open_table(spark, data_dir, "bronze_orders")
    return bronze.select(
        "order_id", dates.partition_path(col("extract_day")).alias("folder")
    )


PARTITION_PATH_SQL = "SELECT order_id, strftime(extract_day, 'year=%Y/month=%m/day=%d') AS folder FROM bronze_orders"


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fact table columns from bronze."""
    return silver.fact_rows(open_table(spark, data_dir, "bronze_orders")).drop(
        "extract_day"
    )


FACT_ORDERS_SQL = f"SELECT {FACT_COLUMNS} FROM bronze_orders"


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from bronze, with one row per customer."""
    return silver.build_dimension(
        open_table(spark, data_dir, "bronze_orders"), DIM_CUSTOMER
    )


DIM_CUSTOMER_SQL = """
SELECT customer_id, min(customer_name) AS customer_name, min(customer_email) AS customer_email
FROM bronze_orders GROUP BY customer_id
"""


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from bronze, with one row per product."""
    return silver.build_dimension(
        open_table(spark, data_dir, "bronze_orders"), DIM_PRODUCT
    )


DIM_PRODUCT_SQL = """
SELECT product_id, min(product_name) AS product_name, min(category) AS category FROM bronze_orders GROUP BY product_id
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table of the star schema."""
    star_tables = {
        plan.__name__: plan(spark, data_dir)
        for plan in (dim_customer, dim_product, fact_orders)
    }
    return catalog.table_counts(**star_tables)


TABLE_COUNTS_SQL = """
SELECT unnest(['dim_customer', 'dim_product', 'fact_orders']) AS table_name,
       unnest([count(DISTINCT customer_id), count(DISTINCT product_id), count(*)]) AS "rows"
FROM bronze_orders
"""


def date_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a midnight timestamp for each day in the bronze date range, including days without orders."""
    days = open_table(spark, data_dir, "bronze_orders").select(
        dates.explode_date_range("order_date").alias("day")
    )
    return days.select(col("day").cast("timestamp_ntz").alias("midnight"))


DATE_SERIES_SQL = """
SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS midnight FROM bronze_orders
"""


# File ingestion


def url_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the filename from each request's URL."""
    requests = open_table(spark, data_dir, "ingest_requests")
    return requests.select(
        "request_id", files.url_filename(col("url")).alias("filename")
    )


URL_FILENAME_SQL = f"WITH {TARGETS_CTE} SELECT request_id, filename FROM targets"


def iso_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request time as the ISO date used in its path and the ISO timestamp used in the manifest."""
    requested_at = col("requested_at")
    return open_table(spark, data_dir, "ingest_requests").select(
        "request_id",
        dates.iso_day(requested_at).alias("run_day"),
        dates.iso_second(requested_at).alias("run_ts"),
    )


ISO_STAMPS_SQL = """
SELECT request_id, strftime(requested_at, '%Y-%m-%d') AS run_day, strftime(requested_at, '%Y-%m-%dT%H:%M:%S') AS run_ts
FROM ingest_requests
"""


def skip_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the requests that require a fetch."""
    plan = dry_run(
        open_table(spark, data_dir, "ingest_requests"),
        open_table(spark, data_dir, "landed_files"),
    )
    return plan.filter(col("action") == "fetch").select("request_id", "out_path")


SKIP_EXISTING_SQL = (
    f"SELECT request_id, out_path FROM ({INGEST_DRY_RUN_SQL}) WHERE action = 'fetch'"
)


def sha256_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHA-256 checksum of each landed file."""
    return open_table(spark, data_dir, "landed_files").select(
        "out_path", files.checksum("content").alias("checksum")
    )


SHA256_CHECKSUM_SQL = "SELECT out_path, sha256(content) AS checksum FROM landed_files"


def byte_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each landed file in bytes."""
    return open_table(spark, data_dir, "landed_files").select(
        "out_path", files.byte_size("content").alias("bytes")
    )


BYTE_SIZE_SQL = "SELECT out_path, octet_length(content) AS bytes FROM landed_files"


# Exploration


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five ledger entries."""
    return (
        open_table(spark, data_dir, "ledger_entries")
        .orderBy("entry_id")
        .limit(overview.HEAD_ROWS)
    )


HEAD_SQL = "FROM ledger_entries ORDER BY entry_id LIMIT 5"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger entries."""
    return overview.count_rows(open_table(spark, data_dir, "ledger_entries"))


ROW_COUNT_SQL = 'SELECT count(*) AS "rows" FROM ledger_entries'


def detect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ledger's key, metric and order columns, as detected from their names."""
    ledger = open_table(spark, data_dir, "ledger_entries")
    roles = detect_column_roles(ledger.columns)
    return ledger.select(roles.key, roles.metric, roles.order).toDF(
        "day_key", "metric", "t"
    )


DETECT_COLUMNS_SQL = (
    'SELECT "day" AS day_key, amount AS metric, date AS t FROM ledger_entries'
)


def cast_double(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Cast the ledger's decimal and string metrics to double; non-numeric strings become null, or raise if strict."""
    metric = values.parse_lenient_number(col("example_metric"), strict).alias(
        "example_metric"
    )
    return open_table(spark, data_dir, "ledger_entries").select(
        "entry_id", col("amount").cast("double"), metric
    )


CAST_DOUBLE_SQL = f"""
SELECT entry_id, amount::DOUBLE AS amount, {number("example_metric", " *[-+.0-9eE]*[.0-9] *")} AS example_metric
FROM ledger_entries
"""


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ledger's amount per trading day."""
    return metrics.sum_per_key(
        open_table(spark, data_dir, "ledger_entries"), "day", "amount"
    )


SUM_BY_KEY_SQL = 'SELECT "day" AS day_key, sum(amount)::DOUBLE AS total_metric FROM ledger_entries GROUP BY 1'


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten trading days by total amount."""
    return metrics.top_keys(sum_by_key(spark, data_dir))


TOP_K_SQL = f"""
SELECT row_number() OVER (ORDER BY total_metric DESC NULLS LAST, day_key NULLS LAST)::INTEGER AS position, *
FROM ({SUM_BY_KEY_SQL}) QUALIFY position <= 10
"""


def ordered_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's first thirty moving sums in date order."""
    return metrics.compute_first_moving_sums(
        open_table(spark, data_dir, "ledger_entries"), "date", "amount", ["entry_id"]
    )


ORDERED_PREFIX_SQL = f"""
SELECT row_number() OVER (ORDER BY t NULLS LAST, entry_id)::INTEGER AS position, t, metric, metric_ma3
FROM ({MOVING_SUM_SQL}) QUALIFY position <= 30
"""


def ensure_date(spark: SparkSession, data_dir: str, rows_per_day: int = 1) -> DataFrame:
    """Assign consecutive dates to the pending extract lines, which have no ``date`` column."""
    lines = open_table(spark, data_dir, "raw_order_lines").select("line_id")
    return partition.ensure_date_column(lines, ["line_id"], rows_per_day)


ENSURE_DATE_SQL = """
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS row_index, DATE '2024-01-01' + row_index::INTEGER AS date
FROM raw_order_lines
"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each entry's date into year, month and day, overwriting the existing ``day`` column."""
    ledger = open_table(spark, data_dir, "ledger_entries")
    return ledger.withColumns(dates.date_parts(col("date"))).select(
        "entry_id", *dates.DATE_PART_COLUMNS
    )


DATE_PARTS_SQL = f"SELECT entry_id, {parts('date')} FROM ledger_entries"


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each year/month/day partition."""
    return partition.count_rows_per_partition(date_parts(spark, data_dir))


PARTITION_COUNTS_SQL = PARTITION_BY_DATE_SQL


def multi_key_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the partition counts by year, month and day, nulls last."""
    return partition.sort_by_date_parts(partition_counts(spark, data_dir))


MULTI_KEY_SORT_SQL = f"{PARTITION_BY_DATE_SQL} ORDER BY 1 NULLS LAST, 2, 3"
