"""Maintenance jobs for a lake with existing raw files, quarantined records and out-of-sync layers."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index
from pyspark.sql.types import BooleanType, DateType, StringType

from shoplake.functions.money import sum_money
from shoplake.lake import Lake
from shoplake.operators.ordering import sort_rows
from shoplake.orders.bronze import load_raw_days, read_bronze, with_extract_day
from shoplake.orders.erasure import erase_from_extracts
from shoplake.orders.repair import repair_layers
from shoplake.orders.silver import read_facts
from shoplake.plans.inputs import (
    create_lake_with_all_layers,
    open_table,
    raw_file_id,
    store_raw_files,
)
from shoplake.plans.sql_parts import (
    EXTRACT_COLUMNS,
    FACT_COLUMNS,
    FILE_RECORDS_CTE,
    checked_lines,
    integer,
    money,
)
from shoplake.quality.layers import audit_layers
from shoplake.schemas import EXTRACT, build_schema
from shoplake.sources.tables import literal_table

_RAW_FILES_CTE = f"""{FILE_RECORDS_CTE}, {checked_lines("file_records")},
raw_days AS (
    SELECT extract_day, count(line_id) - count(reason) AS raw_rows, count(reason) AS bad_lines
    FROM (SELECT DISTINCT extract_day FROM raw_order_files) LEFT JOIN checked_lines USING (extract_day) GROUP BY 1
),
all_days AS (
    SELECT extract_day FROM raw_days
    UNION SELECT extract_day FROM bronze_orders UNION SELECT extract_day FROM silver_facts
)"""


def _mismatched_days_sql(left: str, right: str, columns: str) -> str:
    """Build a subquery for the days on which two tables differ, counting duplicates and treating ``''`` as null."""
    string_cols = {field.name for field in EXTRACT if field.dataType == StringType()}
    exprs = ", ".join(
        f"nullif({name}, '') AS {name}" if name in string_cols else name
        for name in columns.split(", ")
    )
    return f"""(
    SELECT extract_day FROM (
        SELECT extract_day, {exprs}, 1 AS side FROM {left} UNION ALL SELECT extract_day, {exprs}, -1 FROM {right}
    ) GROUP BY extract_day, {columns} HAVING sum(side) <> 0
)"""


def bronze_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze from the raw files; return all loaded and rejected rows with their file ID and line number."""
    lake = store_raw_files(Lake.scratch(spark), data_dir)
    load_raw_days(lake, lake.raw_orders.days())
    valid_df, rejected_df = (
        with_extract_day(ds.read(annotated=True))
        for ds in (lake.bronze, lake.quarantine)
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        raw_file_id("source_file").alias("file_id"),
        "line_no",
        "extract_day",
        *EXTRACT.names,
        col("line").alias("rejected_text"),
    )


BRONZE_FROM_FILES_SQL = f"""
WITH {_RAW_FILES_CTE}
SELECT file_id, line_id AS line_no, extract_day, {EXTRACT_COLUMNS} FROM checked_lines WHERE reason IS NULL
UNION ALL BY NAME
SELECT file_id, line_id AS line_no, extract_day, line AS rejected_text FROM checked_lines WHERE reason IS NOT NULL
"""


def raw_extract_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers' PII from the raw files and quarantine; return all stored records after erasure."""
    lake = store_raw_files(Lake.scratch(spark), data_dir)
    null_error_cols = dict.fromkeys(("reason", "field_name"), lit(None).cast("string"))
    rejected_df = open_table(spark, data_dir, "quarantined_lines").withColumns(
        null_error_cols
    )
    lake.quarantine.replace_all(rejected_df, col("extract_day"))
    erase_from_extracts(lake, open_table(spark, data_dir, "ops_customers"))

    stored_df = lake.raw_orders.read_records(lake.raw_orders.days(), len(EXTRACT))
    # Extract the ID from the file name only: running the regex on each full path costs more than reading the record.
    records_df = stored_df.withColumn("path", substring_index("path", "/", -1)).select(
        raw_file_id("path").alias("item_id"),
        "line_no",
        "extract_day",
        col("record").cast("string").alias("line"),
    )
    numbered_df = (
        sort_rows(records_df, ["line_no"], by=["item_id"])
        .running(record_no=(F.sum, lit(1)))
        .rows
    )
    raw_df = numbered_df.select(
        lit("raw").alias("area"), "item_id", "record_no", "extract_day", "line"
    )
    quarantine_df = with_extract_day(lake.quarantine.read())
    return raw_df.union(
        quarantine_df.select(
            lit("quarantine"), "line_id", lit(1), "extract_day", "line"
        )
    )


RAW_EXTRACT_ERASURE_SQL = rf"""
WITH {FILE_RECORDS_CTE},
records AS (
    SELECT 'raw' AS area, file_id AS item_id, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_id,
           extract_day, line
    FROM file_records
    UNION ALL SELECT 'quarantine', line_id, 1, extract_day, line FROM quarantined_lines
),
{checked_lines("records")},
owned AS (
    SELECT r.*, c.reason, string_split(r.line, ',') AS pieces,
           if(len(pieces) > 3, regexp_replace(pieces[3], '^"(.*)"$', '\1'), NULL) AS customer
    FROM records r LEFT JOIN checked_lines c USING (area, item_id, line_id)
)
SELECT area, item_id, line_id AS record_no, extract_day,
       CASE WHEN {integer("customer")} IS NULL OR {integer("customer")} IN (SELECT customer_id FROM ops_customers)
                THEN line
            WHEN reason IS NOT NULL THEN array_to_string(pieces[:3], ',') || ','
            ELSE regexp_replace(line, '^((?:[^,]*,){{3}})(?:(?:"[^"]*"|[^",])*,){{2}}', '\1,,') END AS line
FROM owned
"""


def layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw files, bronze and the fact table; report the first stale layer for each day."""
    return audit_layers(create_lake_with_all_layers(spark, data_dir))


LAYER_AUDIT_SQL = f"""
WITH {_RAW_FILES_CTE}
SELECT extract_day, raw_rows, bad_lines,
       (SELECT count(*) FROM bronze_orders b WHERE b.extract_day = d.extract_day) AS bronze_rows,
       (SELECT count(*) FROM silver_facts s WHERE s.extract_day = d.extract_day) AS fact_rows,
       CASE WHEN raw_rows IS NOT NULL
                 AND extract_day IN {_mismatched_days_sql("good_lines", "bronze_orders", EXTRACT_COLUMNS)} THEN 'bronze'
            WHEN extract_day IN {_mismatched_days_sql("bronze_orders", "silver_facts", FACT_COLUMNS)} THEN 'silver'
       END AS stale_layer
FROM all_days d LEFT JOIN raw_days USING (extract_day)
"""


def lake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair out-of-sync layers; report each day's repair actions and resulting row counts and revenue."""
    lake = create_lake_with_all_layers(spark, data_dir)
    repair_schema = build_schema(
        extract_day=DateType(),
        bronze_action=StringType(),
        silver_replaced=BooleanType(),
    )
    repairs_df = literal_table(spark, map(astuple, repair_layers(lake)), repair_schema)
    bronze_counts_df = (
        read_bronze(lake).groupBy("extract_day").agg(count("*").alias("bronze_rows"))
    )
    fact_totals_df = (
        read_facts(lake)
        .groupBy("extract_day")
        .agg(count("*").alias("fact_rows"), sum_money("order_total").alias("revenue"))
    )
    return (
        repairs_df.join(bronze_counts_df, "extract_day", "left")
        .join(fact_totals_df, "extract_day", "left")
        .fillna(0)
    )


LAKE_REPAIR_SQL = f"""
WITH {_RAW_FILES_CTE},
actions AS (
    SELECT extract_day,
           CASE WHEN raw_rows IS NULL
                     OR extract_day NOT IN {_mismatched_days_sql("good_lines", "bronze_orders", EXTRACT_COLUMNS)}
                THEN 'kept' WHEN bad_lines > 0 THEN 'held' ELSE 'reloaded' END AS bronze_action
    FROM all_days LEFT JOIN raw_days USING (extract_day)
),
repaired AS (
    SELECT {FACT_COLUMNS}, extract_day FROM bronze_orders JOIN actions USING (extract_day)
    WHERE bronze_action <> 'reloaded'
    UNION ALL
    SELECT {FACT_COLUMNS}, extract_day FROM good_lines JOIN actions USING (extract_day) WHERE bronze_action = 'reloaded'
),
totals AS (
    SELECT extract_day, bronze_action, count(order_id) AS stored, {money("order_total")} AS revenue
    FROM actions LEFT JOIN repaired USING (extract_day) GROUP BY 1, 2
)
SELECT extract_day, bronze_action,
       extract_day IN {_mismatched_days_sql("repaired", "silver_facts", FACT_COLUMNS)} AS silver_replaced,
       stored AS bronze_rows, stored AS fact_rows, revenue
FROM totals
"""
