"""Convert a CSV with an unknown schema to a typed Parquet table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import LongType

from shoplake.errors import MissingInputError
from shoplake.explore.overview import HEAD_ROWS
from shoplake.schemas import build_schema
from shoplake.sources.csv_files import read_inferred_csv
from shoplake.sources.storage import Storage
from shoplake.sources.tables import literal_table, replace_parquet

log = logging.getLogger(__name__)

# Sales for days 1 to 7 of the demo table, the fallback when the input CSV is missing.
DEMO_SALES = (10, 20, 15, 25, 30, 18, 22)


@dataclass(frozen=True)
class ConversionResult:
    """The output table, its row count and its first rows."""

    table: DataFrame
    rows: int
    head: list[Row]


def create_demo_sales(spark: SparkSession) -> DataFrame:
    """Create one week of demo data with ``day`` and ``sales`` columns."""
    return literal_table(
        spark,
        enumerate(DEMO_SALES, start=1),
        build_schema(day=LongType(), sales=LongType()),
    )


def read_csv_or_default(default: DataFrame, path: str, **options) -> DataFrame:
    """Read the CSV at ``path``, or return ``default`` if it is missing. An unreadable CSV still raises."""
    try:
        return read_inferred_csv(default.sparkSession, path, **options)
    except MissingInputError:
        log.warning("%s does not exist; using the default table", path)
        return default


def convert_csv(
    spark: SparkSession, csv_path: str, parquet_path: str, **options
) -> ConversionResult:
    """Overwrite the table at ``parquet_path`` with the CSV's rows, or with demo data if the CSV is missing.

    ``options`` are passed to :func:`read_inferred_csv`.
    """
    Storage(spark).require_outside(csv_path, parquet_path)
    df = replace_parquet(
        read_csv_or_default(create_demo_sales(spark), csv_path, **options), parquet_path
    )
    result = ConversionResult(df, df.count(), df.take(HEAD_ROWS))
    log.info(
        "wrote %d rows to %s, starting with %s", result.rows, parquet_path, result.head
    )
    return result
