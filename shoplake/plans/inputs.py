"""Helpers that build job inputs from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_extract

from shoplake import schemas
from shoplake.functions.dates import iso_day
from shoplake.ingest.landing import Ingestion
from shoplake.lake import Lake
from shoplake.orders.bronze import import_history
from shoplake.orders.silver import FACT_TABLE
from shoplake.orders.store import Store
from shoplake.sources.tables import read_table
from shoplake.sources.web import RecordedFetcher
from shoplake.tasks import cluster_by, ensure_min_partitions

# Tables with a known schema. Any other table, such as ``ledger_entries``, is read as is.
TABLE_SCHEMAS = {
    "ops_orders": schemas.ORDER_VERSIONS,
    "ops_customers": schemas.CUSTOMERS,
    "ops_products": schemas.PRODUCTS,
    "raw_order_lines": schemas.RAW_LINES,
    "raw_order_files": schemas.RAW_FILES,
    "quarantined_lines": schemas.RAW_LINES,
    "bronze_orders": schemas.BRONZE_ROWS,
    "silver_facts": schemas.STORED_FACTS,
    "ingest_requests": schemas.REQUESTS,
    "http_responses": schemas.RECORDED_RESPONSES,
    "landed_files": schemas.LANDED_FILES,
    "ingest_log": schemas.MANIFEST,
}


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, using its declared schema if it has one."""
    return read_table(spark, data_dir, name, TABLE_SCHEMAS.get(name))


def open_store(spark: SparkSession, data_dir: str) -> Store:
    """Return the operational store; its orders include a ``recorded_at`` column."""
    return Store(
        *(
            open_table(spark, data_dir, name)
            for name in ("ops_orders", "ops_customers", "ops_products")
        )
    )


def open_web(spark: SparkSession, data_dir: str) -> RecordedFetcher:
    """Return a fetcher that replays the responses recorded in ``http_responses``."""
    return RecordedFetcher(open_table(spark, data_dir, "http_responses"))


def open_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending extracts from ``raw_order_lines``, partitioned for parsing on all cores."""
    return ensure_min_partitions(open_table(spark, data_dir, "raw_order_lines"))


def open_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone files from ``landed_files``, partitioned for parsing on all cores."""
    return ensure_min_partitions(open_table(spark, data_dir, "landed_files"))


def create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with its bronze layer loaded from ``bronze_orders``."""
    lake = Lake.scratch(spark)
    import_history(lake, open_table(spark, data_dir, "bronze_orders"))
    return lake


def store_raw_files(lake: Lake, data_dir: str) -> Lake:
    """Write ``raw_order_files`` unchanged to the daily raw directories of ``lake`` as ``<file_id>.csv``."""
    out_path = format_string(
        "db/orders/%s/%d.csv", iso_day(col("extract_day")), "file_id"
    )
    lake.raw_zone.write(
        open_table(lake.spark, data_dir, "raw_order_files").withColumn(
            "out_path", out_path
        )
    )
    return lake


def raw_file_id(path_column: str) -> Column:
    """Extract the file ID from a file name or path generated by :func:`store_raw_files`."""
    return regexp_extract(path_column, r"([^/]*)\.csv$", 1).cast("bigint")


def create_lake_with_all_layers(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake from the raw, bronze and fact input tables, which may be mutually inconsistent."""
    lake = store_raw_files(create_lake_with_history(spark, data_dir), data_dir)
    facts_df = cluster_by(open_table(spark, data_dir, "silver_facts"), "extract_day")
    lake.warehouse.replace_table(FACT_TABLE, facts_df, ["extract_day"])
    return lake


def create_ingestion_with_files(spark: SparkSession, data_dir: str) -> Ingestion:
    """Create an ``Ingestion`` for a scratch lake with its raw zone populated from ``landed_files``."""
    lake = Lake.scratch(spark)
    lake.raw_zone.write(open_table(spark, data_dir, "landed_files"))
    return Ingestion(lake, open_web(spark, data_dir))
