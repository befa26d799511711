"""Streaming plans. Each replays a stored table in several batches, restarting the job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoplake.lake import Lake
from shoplake.plans.inputs import create_ingestion_with_files, open_store, open_table
from shoplake.plans.sql_parts import (
    VALIDATED_LINES_CTE,
    EXTRACT_COLUMNS,
    JOINED_ORDERS_CTE,
    INGEST_OUTCOMES_CTE,
    money,
    parts,
)
from shoplake.streaming.files import FileCatalog, FileIngest
from shoplake.streaming.orders import (
    BronzeLoad,
    CurrentOrders,
    CustomerDimension,
    CustomerVisits,
    DailyTotals,
    OrderExtract,
)
from shoplake.streaming.replay import replay


def stream_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream extract lines into bronze, quarantining malformed ones; return the bronze table."""
    return replay(
        BronzeLoad(Lake.scratch(spark)),
        open_table(spark, data_dir, "raw_order_lines"),
        col("line_id"),
    )


STREAM_BRONZE_LOAD_SQL = f"WITH {VALIDATED_LINES_CTE} SELECT {EXTRACT_COLUMNS}, {parts('extract_day')} FROM good_lines"


def stream_order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming orders with customer and product details; return the stored extract."""
    store = open_store(spark, data_dir)
    job = OrderExtract(Lake.scratch(spark), store.customers, store.products)
    return replay(job, store.orders, col("recorded_at"))


STREAM_ORDER_EXTRACT_SQL = (
    f"WITH {JOINED_ORDERS_CTE} SELECT {EXTRACT_COLUMNS} FROM pairings"
)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate order count, revenue and late rows per day; return the stored totals."""
    return replay(
        DailyTotals(Lake.scratch(spark)),
        open_table(spark, data_dir, "ops_orders"),
        col("recorded_at"),
    )


STREAM_DAILY_TOTALS_SQL = f"""
SELECT order_date::DATE AS order_day, count(*) AS row_count, {money("order_total")} AS revenue,
       count(*) FILTER (recorded_at >= order_date::DATE + INTERVAL '1 day 6 hours 10 minutes') AS late_rows,
       max(recorded_at) AS last_recorded_at
FROM (SELECT DISTINCT * FROM ops_orders WHERE order_date IS NOT NULL) GROUP BY order_day
"""


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming orders, keeping the latest version of each; return the stored table."""
    return replay(
        CurrentOrders(Lake.scratch(spark)),
        open_table(spark, data_dir, "ops_orders"),
        col("recorded_at"),
    )


STREAM_ORDER_UPSERT_SQL = """
FROM ops_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY recorded_at DESC) = 1
"""


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's latest non-null name and email as bronze rows arrive; return the dimension."""
    job = CustomerDimension(Lake.scratch(spark))
    return replay(job, open_table(spark, data_dir, "bronze_orders"), col("order_id"))


STREAM_DIM_CUSTOMER_SQL = """
SELECT customer_id,
       first(b.customer_name ORDER BY order_date DESC, b.customer_name)
           FILTER (b.customer_name IS NOT NULL) AS customer_name,
       first(b.customer_email ORDER BY order_date DESC, b.customer_email)
           FILTER (b.customer_email IS NOT NULL) AS customer_email,
       min(order_date) AS first_order, max(order_date) AS last_order, count(*) AS fact_rows
FROM bronze_orders b GROUP BY customer_id
"""


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise incoming orders into shopping visits per customer; return the visits."""
    return replay(
        CustomerVisits(Lake.scratch(spark)),
        open_table(spark, data_dir, "ops_orders"),
        col("recorded_at"),
    )


STREAM_CUSTOMER_VISITS_SQL = f"""
WITH paused AS (
    SELECT *, order_date > lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM ops_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY order_date) AS visit FROM paused
)
SELECT customer_id, min(order_date) AS visit_start, max(order_date) AS visit_end, count(*) AS row_count,
       {money("order_total")} AS revenue
FROM numbered GROUP BY customer_id, visit
"""


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as requests arrive; return request counts and the final size and checksum per target path."""
    job = FileIngest(create_ingestion_with_files(spark, data_dir))
    return replay(
        job, open_table(spark, data_dir, "ingest_requests"), col("request_id")
    )


STREAM_FILE_INGEST_SQL = f"""
WITH {INGEST_OUTCOMES_CTE},
per_target AS (
    SELECT out_path, count(*) FILTER (status = 'OK') AS fetched, count(*) FILTER (status = 'SKIP') AS skipped,
           count(*) FILTER (status IS NULL) AS failed, arg_max(url, request_id) FILTER (status = 'OK') AS url
    FROM played GROUP BY out_path
)
SELECT out_path, fetched, skipped, failed, coalesce(g.bytes, octet_length(content)) AS bytes,
       coalesce(g.checksum, sha256(content)) AS checksum
FROM per_target LEFT JOIN good_urls g USING (url) LEFT JOIN landed_files USING (out_path)
"""


def stream_manifest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a catalog of raw zone files from the manifest stream; return the catalog."""
    job = FileCatalog(Lake.scratch(spark))
    return replay(
        job,
        open_table(spark, data_dir, "ingest_log"),
        col("run_ts").try_cast("timestamp_ntz"),
    )


STREAM_MANIFEST_CATALOG_SQL = """
WITH calls AS (
    SELECT out_path, count(*) FILTER (status = 'OK') AS fetches, count(*) FILTER (status = 'SKIP') AS skips,
           max(run_ts) AS last_call
    FROM ingest_log GROUP BY out_path
),
latest AS (
    SELECT out_path, run_ts AS fetched_at, input_url, bytes, checksum FROM ingest_log WHERE status = 'OK'
    QUALIFY row_number() OVER (
        PARTITION BY out_path ORDER BY run_ts DESC, checksum DESC NULLS LAST, input_url DESC, bytes DESC
    ) = 1
)
FROM calls LEFT JOIN latest USING (out_path)
"""
