"""Standalone plans for each reader and writer. Writer plans read their output back and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, substring_index

from shoplake.explore.metrics import sum_per_key
from shoplake.explore.partition import count_rows_per_partition, partition_table
from shoplake.ingest.audit import compute_file_checksums
from shoplake.lake import Lake
from shoplake.orders.extract import extract_days, read_extracts
from shoplake.orders.lines import validate_lines, get_valid_rows
from shoplake.plans.inputs import (
    create_lake_with_history,
    open_lines,
    open_store,
    open_table,
    open_web,
)
from shoplake.plans.sql_parts import (
    VALIDATED_LINES_CTE,
    EXTRACT_COLUMNS,
    FACT_COLUMNS,
    JOINED_ORDERS_CTE,
    parts,
)
from shoplake.schemas import ORDERS
from shoplake.scratch import new_scratch_path
from shoplake.sources.csv_files import read_csv, write_csv
from shoplake.sources.tables import table_path
from shoplake.sources.trees import list_parquet_files, read_dated_tree


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger, including its decimal, array and struct columns."""
    return open_table(spark, data_dir, "ledger_entries")


PARQUET_SCAN_SQL = "FROM ledger_entries"


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the total amount per trading day as CSV, largest first."""
    totals = sum_per_key(open_table(spark, data_dir, "ledger_entries"), "day", "amount")
    path = new_scratch_path(spark, "day-totals")
    write_csv(totals.orderBy(desc("total_metric"), asc_nulls_last("day_key")), path)
    return read_csv(spark, path, totals.schema)


CSV_SINK_SQL = """
SELECT "day" AS day_key, sum(amount)::DOUBLE AS total_metric FROM ledger_entries GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST
"""


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger partitioned by year, month and day, leaving all other columns unchanged."""
    return partition_table(
        spark,
        table_path(data_dir, "ledger_entries"),
        new_scratch_path(spark, "by-date"),
    ).dataset.read()


PARTITIONED_SINK_SQL = (
    f"""SELECT * EXCLUDE ("day"), {parts("date")} FROM ledger_entries"""
)


def partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bronze partitions as one table."""
    return create_lake_with_history(spark, data_dir).bronze.read()


PARTITIONED_SCAN_SQL = (
    f"SELECT {EXTRACT_COLUMNS}, {parts('extract_day')} FROM bronze_orders"
)


def recursive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze files recursively, parsing the date parts from their paths."""
    bronze = create_lake_with_history(spark, data_dir).bronze
    return read_dated_tree(spark, bronze.path, bronze.schema)


RECURSIVE_SCAN_SQL = PARTITIONED_SCAN_SQL


def dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the relative path and size of each bronze data file, sorted by path."""
    files = list_parquet_files(
        spark, create_lake_with_history(spark, data_dir).bronze.path
    )
    return files.withColumn("path", substring_index("path", "/", -4)).orderBy("path")


def partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bronze partitions that have valid pending rows; return row counts for all partitions."""
    lake = create_lake_with_history(spark, data_dir)
    pending_rows = get_valid_rows(validate_lines(open_lines(spark, data_dir)))
    lake.bronze.replace_days(pending_rows, col("extract_day"))
    return count_rows_per_partition(lake.bronze.read())


PARTITION_OVERWRITE_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT {parts("extract_day")}, count(*) AS row_count
FROM (
    SELECT extract_day FROM bronze_orders WHERE extract_day NOT IN (SELECT extract_day FROM good_lines)
    UNION ALL SELECT extract_day FROM good_lines
) GROUP BY ALL
"""


def raw_day_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each daily extract to its own raw CSV directory."""
    lake = Lake.scratch(spark)
    store = open_store(spark, data_dir)
    days = store.order_days()
    extract_days(lake, store, days)
    return read_extracts(lake, days)


RAW_DAY_SINK_SQL = f"WITH {JOINED_ORDERS_CTE} SELECT {EXTRACT_COLUMNS} FROM extracted"


def db_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source orders by table name from a catalog database."""
    database = Lake.scratch(spark).warehouse
    database.attach_table("orders", table_path(data_dir, "ops_orders"), ORDERS)
    return database.table("orders")


DB_TABLE_SCAN_SQL = f"SELECT {FACT_COLUMNS} FROM ops_orders"


def url_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each requested URL; return the checksum of the response body, or null if the fetch fails."""
    urls = open_table(spark, data_dir, "ingest_requests").select("url").distinct()
    return open_web(spark, data_dir).fetch(urls).select("url", "checksum")


URL_FETCH_SQL = """
SELECT url, if(http_status < 400 AND wait_ms <= 30000, sha256(body), NULL) AS checksum
FROM (SELECT DISTINCT url FROM ingest_requests) LEFT JOIN http_responses USING (url)
"""


def land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each payload unchanged to its own path in a raw zone; return the file sizes and checksums."""
    raw_zone = Lake.scratch(spark).raw_zone
    raw_zone.write(open_table(spark, data_dir, "landed_files"))
    return compute_file_checksums(raw_zone.read()).drop("modified_at")


LAND_FILES_SQL = "SELECT out_path, octet_length(content) AS bytes, sha256(content) AS checksum FROM landed_files"
