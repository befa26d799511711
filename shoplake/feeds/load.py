"""Load one source's feed files into a typed dataset, tolerating schema drift in their headers."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, posexplode
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from shoplake.feeds.parse import (
    data_records,
    feed_files,
    get_field_by_name,
    with_headers,
    with_record_counts,
)
from shoplake.functions.columns import sum_or_zero
from shoplake.functions.values import cast_to_type, nullify_missing
from shoplake.ingest.targets import FILES_FOLDER, landed_files
from shoplake.lake import Lake
from shoplake.schemas import build_schema
from shoplake.sources.partitioned import DayDataset
from shoplake.sources.storage import validate_folder_name
from shoplake.sources.tables import replace_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A feed definition: its source, the columns to select by header name, and the date column to partition by."""

    source_id: str
    columns: StructType
    date_column: str

    def __post_init__(self) -> None:
        validate_folder_name(self.source_id)

    @property
    def folder(self) -> str:
        """The source's directory in the raw zone."""
        return f"{FILES_FOLDER}/{self.source_id}"


TILLS_FEED = Feed(
    "tills",
    build_schema(
        date=DateType(),
        store=StringType(),
        units=LongType(),
        sales=DoubleType(),
        note=StringType(),
    ),
    date_column="date",
)


@dataclass(frozen=True)
class FeedLoadResult:
    """The output ``dataset`` and parse error counts, with per-file details in ``problems``."""

    dataset: DayDataset
    problems: DataFrame
    unreadable_files: int
    bad_records: int


def parse_typed_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per data record with its ``out_path``, 1-based ``record_no`` and the columns in ``schema``.

    A value is null if the file lacks the column, or if the field is missing or invalid for its type.
    """
    typed_cols = [
        cast_to_type(
            nullify_missing(get_field_by_name(field.name)),
            field.dataType.simpleString(),
        ).alias(field.name)
        for field in schema
    ]
    records_df = feed_files(files).select(
        "*", posexplode(data_records()).alias("index", "fields")
    )
    return records_df.select(
        "out_path", (col("index") + 1).cast("bigint").alias("record_no"), *typed_cols
    )


def find_malformed_files(files: DataFrame) -> DataFrame:
    """Return the CSV files that are entirely ``unreadable`` or contain ``bad_records``."""
    file_status_df = with_record_counts(with_headers(files)).withColumn(
        "unreadable", col("column_names").isNull()
    )
    malformed_df = file_status_df.filter(col("unreadable") | (col("bad_records") > 0))
    return malformed_df.select("out_path", "unreadable", "bad_records")


def load_feed(lake: Lake, feed: Feed, files: DataFrame | None = None) -> FeedLoadResult:
    """Overwrite the bronze dataset for ``feed`` from the raw zone, or from a DataFrame of landed ``files``."""
    if files is None:
        files = landed_files(lake, feed.folder)
    source_files_df = files.filter(col("out_path").startswith(f"{feed.folder}/"))
    records_df = parse_typed_records(source_files_df, feed.columns)
    dataset = DayDataset(
        lake.spark, lake.path(f"bronze/feeds/{feed.source_id}"), records_df.schema
    )
    dataset.replace_all(records_df, col(feed.date_column))

    quarantine_df = replace_parquet(
        find_malformed_files(source_files_df),
        lake.path(f"quarantine/feeds/{feed.source_id}"),
    )
    result = FeedLoadResult(
        dataset,
        quarantine_df,
        *quarantine_df.agg(count_if("unreadable"), sum_or_zero("bad_records")).first(),
    )
    log.info(
        "%s: could not read %d files and %d records",
        feed.source_id,
        result.unreadable_files,
        result.bad_records,
    )
    return result
