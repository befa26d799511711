"""Jobs that explore and load the CSV files in the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.feeds import discover
from shoplake.feeds.load import TILLS_FEED, load_feed
from shoplake.feeds.tables import load_feed_tables, read_cells
from shoplake.functions.dates import DATE_PART_COLUMNS
from shoplake.lake import Lake
from shoplake.plans.inputs import open_payloads
from shoplake.plans.sql_parts import FEEDS_CTE, integer, iso_date, number


def _first_present(*candidates: str) -> str:
    return (
        f"list_filter({list(candidates)}, lambda n: list_contains(column_names, n))[1]"
    )


def _field(name_expr: str) -> str:
    return f"nullif(nullif(f[list_position(column_names, {name_expr})], ''), 'NA')"


_KEY = _first_present("day", "date", "dt")
_METRIC = _first_present("sales", "amount", "value", "revenue", "example_metric")


def explore_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed CSV's columns, record counts and detected key, metric and ordering columns."""
    return discover.describe_feeds(open_payloads(spark, data_dir))


EXPLORE_FEED_FILES_SQL = f"""
WITH {FEEDS_CTE}
SELECT out_path, column_names, len(data_records) AS row_count, later_records - row_count AS bad_records,
       {_KEY} AS key_column, {_METRIC} AS metric_column,
       if(list_contains(column_names, 'date'), 'date', key_column) AS order_column
FROM feeds
"""


def infer_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed CSV column's type, and its common type across all files from the same source."""
    return discover.column_types(open_payloads(spark, data_dir))


INFER_FEED_TYPES_SQL = f"""
WITH {FEEDS_CTE},
headers AS (
    SELECT out_path, source_id, unnest(column_names) AS column_name,
           generate_subscripts(column_names, 1)::INTEGER AS place
    FROM feeds
),
cells AS (SELECT h.*, r.f[place] AS v FROM headers h LEFT JOIN feed_records r USING (out_path)),
widths AS (
    SELECT out_path, source_id, place, column_name, count(*) FILTER (v IN ('', 'NA')) AS null_count,
           max(CASE WHEN {integer("v")} IS NOT NULL THEN 1 WHEN {number("v")} IS NOT NULL THEN 2
                    WHEN v NOT IN ('', 'NA') THEN 3 END) AS width
    FROM cells GROUP BY ALL
)
SELECT out_path, place AS position, column_name, null_count, ['bigint', 'double', 'string'][width] AS file_type,
       ['bigint', 'double', 'string'][max(width) OVER (PARTITION BY source_id, column_name)] AS common_type
FROM widths
"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's header layouts and classify their schema drift from its most common layout."""
    return discover.header_layouts(open_payloads(spark, data_dir))


FEED_SCHEMA_DRIFT_SQL = f"""
WITH {FEEDS_CTE},
layouts AS (
    SELECT source_id, array_to_string(column_names, ',') AS layout, count(*) AS files,
           min(modified_at) AS first_seen, max(modified_at) AS last_seen
    FROM feeds GROUP BY ALL
),
compared AS (
    SELECT *, string_split(layout, ',') AS own,
           string_split(first_value(layout) OVER (PARTITION BY source_id ORDER BY files DESC, layout), ',') AS usual
    FROM layouts
)
SELECT * EXCLUDE (own, usual),
       CASE WHEN own = usual THEN 'usual' WHEN own @> usual AND usual @> own THEN 'reordered'
            WHEN own @> usual THEN 'added' WHEN usual @> own THEN 'dropped' ELSE 'changed' END AS drift
FROM compared
"""


def till_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed till CSVs into one typed dataset partitioned by date; return the dataset."""
    load_result = load_feed(
        Lake.scratch(spark), TILLS_FEED, open_payloads(spark, data_dir)
    )
    return load_result.dataset.read().drop(*DATE_PART_COLUMNS)


TILL_FEED_LOAD_SQL = f"""
WITH {FEEDS_CTE}
SELECT out_path, record_no, {iso_date(_field("'date'"))} AS date, {_field("'store'")} AS store,
       {integer(_field("'units'"))} AS units, {number(_field("'sales'"))} AS sales, {_field("'note'")} AS note
FROM feed_records WHERE starts_with(out_path, 'files/tills/')
"""


def feed_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all landed CSVs into one typed table per source; return every cell of those tables."""
    return read_cells(
        spark,
        load_feed_tables(Lake.scratch(spark), open_payloads(spark, data_dir)).tables,
    )


FEED_TABLES_LOAD_SQL = f"""
WITH {FEEDS_CTE},
fitting AS (
    SELECT out_path, source_id, column_names, list_filter(records[2:], lambda r: len(r) <= len(records[1])) AS kept
    FROM split_files JOIN feeds USING (out_path)
),
loaded AS (SELECT * EXCLUDE (kept), unnest(kept) AS f, generate_subscripts(kept, 1) AS record_no FROM fitting),
names AS (SELECT DISTINCT source_id AS owner, unnest(column_names) AS column_name FROM loaded),
cells AS (SELECT *, {_field("column_name")} AS v FROM loaded JOIN names ON owner IS NOT DISTINCT FROM source_id),
widths AS (
    SELECT *, max(CASE WHEN {integer("v")} IS NOT NULL THEN 1 WHEN {number("v")} IS NOT NULL THEN 2
                       WHEN v IS NOT NULL THEN 3 END) OVER (PARTITION BY source_id, column_name) AS width
    FROM cells
)
SELECT source_id, out_path, record_no, column_name, ['bigint', 'double', 'string'][coalesce(width, 2)] AS column_type,
       if(width = 1, v, NULL)::BIGINT AS bigint_value, if(width = 2, v, NULL)::DOUBLE AS double_value,
       if(width = 3, v, NULL) AS string_value
FROM widths
"""


def feed_top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's top ten days by total metric across all its landed CSVs."""
    return discover.best_days(open_payloads(spark, data_dir))


FEED_TOP_DAYS_SQL = f"""
WITH {FEEDS_CTE},
readings AS (SELECT source_id, {_field(_KEY)} AS day_key, {_field(_METRIC)} AS v FROM feed_records),
totals AS (
    SELECT source_id, day_key, round(fsum({number("v")}), 6) AS total_metric, count(*) AS records
    FROM readings WHERE day_key IS NOT NULL AND {number("v")} IS NOT NULL GROUP BY ALL
)
SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY total_metric DESC, day_key)::INTEGER AS position,
       day_key, total_metric, records
FROM totals QUALIFY position <= 10
"""
