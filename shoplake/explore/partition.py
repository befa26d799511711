"""Rewrite any table as a date-partitioned dataset."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, date_add, lit, struct

from shoplake.errors import LakeError
from shoplake.functions.columns import integer_divide
from shoplake.functions.dates import DATE_PART_COLUMNS
from shoplake.operators.ordering import sort_rows
from shoplake.sources.partitioned import DayDataset
from shoplake.sources.storage import Storage
from shoplake.sources.tables import read_parquet
from shoplake.sources.trees import list_parquet_files
from shoplake.tasks import is_clustered

DATE_COLUMN = "date"

# Synthetic dates start on this day.
DEFAULT_START_DATE = date(2024, 1, 1)


@dataclass(frozen=True)
class PartitionResult:
    """The output ``dataset``, its ``files`` sorted by path, and the row ``counts`` per partition."""

    dataset: DayDataset
    files: DataFrame
    counts: DataFrame


def ensure_date_column(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rows_per_day: int = 1,
    first: date = DEFAULT_START_DATE,
) -> DataFrame:
    """Add consecutive synthetic dates and a ``row_index`` if ``df`` has no ``date`` column.

    Rows are indexed from 0 by ``order_by``, and the date advances every ``rows_per_day`` rows. Raises
    :class:`LakeError` with the minimum ``rows_per_day`` if the dates would overflow. Spark column names
    are case-insensitive, so a conflicting column such as ``Date`` is renamed to ``Date_original``.
    """
    if DATE_COLUMN in df.columns:
        return df
    conflict_renames = {
        name: f"{name}_original" for name in df.columns if name.lower() == DATE_COLUMN
    }
    sorted_rows = sort_rows(df, order_by)
    min_rows_per_day = max(
        1, math.ceil(sorted_rows.row_count / ((date.max - first).days + 1))
    )
    if rows_per_day < min_rows_per_day:
        raise LakeError(
            f"{sorted_rows.row_count} rows do not fit before {date.max}; put at least {min_rows_per_day} rows on a day"
        )
    day_offset = integer_divide(col("row_index"), rows_per_day).cast("int")
    indexed_df = sorted_rows.numbered("row_index").rows.withColumnsRenamed(
        conflict_renames
    )
    return indexed_df.withColumn(DATE_COLUMN, date_add(lit(first), day_offset))


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``year``, ``month`` and ``day`` partition."""
    return df.groupBy(*DATE_PART_COLUMNS).agg(count("*").alias("row_count"))


def sort_by_date_parts(df: DataFrame) -> DataFrame:
    """Sort by ``year``, ``month`` and ``day``, with nulls last."""
    return df.orderBy(*map(asc_nulls_last, DATE_PART_COLUMNS))


def partition_table(
    spark: SparkSession, source_path: str, target_path: str, rows_per_day: int = 1
) -> PartitionResult:
    """Overwrite ``target_path`` with the Parquet table at ``source_path``, partitioned as ``year=/month=/day=``.

    The partition columns replace any existing columns with those names. A table without a ``date`` column
    is assigned synthetic dates in file path and row index order, with ``rows_per_day`` rows per date.
    """
    Storage(spark).require_outside(source_path, target_path)
    df = read_parquet(spark, source_path)
    if DATE_COLUMN not in df.columns:
        with_position_df = df.withColumn(
            "_place", struct("_metadata.file_path", "_metadata.row_index")
        )
        df = ensure_date_column(with_position_df, ["_place"], rows_per_day).drop(
            "_place", "row_index"
        )

    dataset = DayDataset(spark, target_path, df.schema)
    partition_date = col(DATE_COLUMN).cast("date")
    dataset.replace_all(df, partition_date, is_clustered(df, partition_date))
    files_df = list_parquet_files(spark, target_path).orderBy("path")
    return PartitionResult(
        dataset, files_df, sort_by_date_parts(count_rows_per_partition(dataset.read()))
    )
