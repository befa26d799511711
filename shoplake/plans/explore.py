"""Exploration, sampling and partitioning jobs for ``ledger_entries``, a table with no declared schema."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from shoplake.explore import metrics
from shoplake.explore.overview import explore
from shoplake.explore.partition import partition_table
from shoplake.explore.profile import profile
from shoplake.operators.sampling import stratified_sample
from shoplake.plans.inputs import open_table
from shoplake.plans.sql_parts import parts
from shoplake.scratch import new_scratch_path
from shoplake.sources.tables import table_path

LEDGER_TABLE = "ledger_entries"

_LEDGER_COLUMNS = (
    "entry_id date day account revenue amount example_metric memo tags origin".split()
)
_NUMERIC_COLUMNS = ("entry_id", "day", "revenue", "amount")


def moving_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trailing three-row sum of ``amount``, ordered by time across the whole table."""
    return metrics.compute_moving_sums(
        open_table(spark, data_dir, LEDGER_TABLE), "date", "amount", ["entry_id"]
    )


MOVING_SUM_SQL = """
SELECT entry_id, date AS t, amount::DOUBLE AS metric,
       (sum(amount) OVER (ORDER BY date NULLS LAST, entry_id ROWS 2 PRECEDING))::DOUBLE AS metric_ma3
FROM ledger_entries
"""


def explore_table(
    spark: SparkSession, data_dir: str, table: str = LEDGER_TABLE
) -> DataFrame:
    """Report a table's row count, columns, top ten keys and first moving sums, and export the top ten keys."""
    return explore(
        open_table(spark, data_dir, table), new_scratch_path(spark, "top-keys")
    ).report()


EXPLORE_TABLE_SQL = f"""
SELECT 'count' AS section, 1 AS position, NULL::VARCHAR AS name, NULL::BIGINT AS day_key, NULL::TIMESTAMP AS t,
       NULL::DOUBLE AS metric, count(*)::DOUBLE AS total
FROM ledger_entries
UNION ALL BY NAME
SELECT 'column' AS section, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS name
FROM (SELECT {_LEDGER_COLUMNS} AS names)
UNION ALL BY NAME
SELECT 'top' AS section, "day" AS day_key, sum(amount)::DOUBLE AS total,
       row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, "day" NULLS LAST)::INTEGER AS position
FROM ledger_entries GROUP BY "day" QUALIFY position <= 10
UNION ALL BY NAME
SELECT 'window' AS section, t, metric, metric_ma3 AS total,
       row_number() OVER (ORDER BY t NULLS LAST, entry_id)::INTEGER AS position
FROM ({MOVING_SUM_SQL}) QUALIFY position <= 30
"""


def table_profile(
    spark: SparkSession, data_dir: str, table: str = LEDGER_TABLE
) -> DataFrame:
    """Profile each column of a table: null count, distinct count and numeric range."""
    return profile(open_table(spark, data_dir, table))


TABLE_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS position, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
           min(n) AS min_value, max(n) AS max_value
    FROM (SELECT "{name}" AS v, {"v" if name in _NUMERIC_COLUMNS else "NULL"}::DOUBLE AS n FROM ledger_entries)
    """ for position, name in enumerate(_LEDGER_COLUMNS, start=1))


def sum_text_metric(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse and sum the string metric column per timestamp, counting non-numeric values."""
    return metrics.sum_text_per_key(
        open_table(spark, data_dir, LEDGER_TABLE), "date", "example_metric", strict
    )


SUM_TEXT_METRIC_SQL = """
WITH parsed AS (
    SELECT date AS day_key, example_metric AS text, try_cast(trim(text, ' ') AS DOUBLE) AS v,
           regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
               AND coalesce(isfinite(v), false) AS good
    FROM ledger_entries
)
SELECT day_key, round(fsum(v) FILTER (good), 6) AS total_metric, count(*) FILTER (good) AS good_values,
       count(text) - good_values AS bad_values, count(*) - count(text) AS null_values
FROM parsed GROUP BY day_key
"""


def partition_by_date(
    spark: SparkSession, data_dir: str, table: str = LEDGER_TABLE
) -> DataFrame:
    """Rewrite a table partitioned by year, month and day; return the row count per partition."""
    return partition_table(
        spark, table_path(data_dir, table), new_scratch_path(spark, "by-date")
    ).counts


PARTITION_BY_DATE_SQL = f"SELECT {parts('date')}, count(*) AS row_count FROM ledger_entries GROUP BY 1, 2, 3"


def sample_table_by_day(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return a reproducible, weighted 10% sample of ledger entries, stratified by trading day."""
    entries_df = open_table(spark, data_dir, LEDGER_TABLE).select(
        "entry_id", "day", "date", "account", "amount"
    )
    return stratified_sample(entries_df, "day", "entry_id", Fraction(1, 10), seed)
