"""Migrate a legacy bronze dataset whose schema was inferred separately for each day.

The legacy loader stores dates as strings and infers double for any column that was partly or entirely
null that day. No single schema can read all of those files, so they are grouped by schema and cast.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnan,
    lit,
    make_date,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
    StructType,
)

from shoplake.days import days_in
from shoplake.errors import MalformedDataError
from shoplake.functions.dates import DATE_PART_COLUMNS, date_from_parts
from shoplake.functions.values import cast_to_type
from shoplake.lake import Lake
from shoplake.operators.joins import null_safe_join
from shoplake.orders.silver import replace_star
from shoplake.schemas import BRONZE_ROWS, EXTRACT, ORIGIN, extend_schema
from shoplake.scratch import cached, disposable_scratch, materialize
from shoplake.sources.tables import literal_table
from shoplake.sources.trees import date_parts_from_path, read_file_schemas

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileGroup:
    """Files from one ``day`` that share a schema (``layout``).

    ``paths`` lists the files, or their directory if it contains no others. ``is_partition`` means
    that Spark can derive the day from that directory through partition discovery.
    """

    day: date
    layout: StructType
    paths: list[str]
    is_partition: bool = False

    @property
    def is_legacy(self) -> bool:
        """Whether any column of the extract schema is missing or has a different type."""
        stored_types = {field.name: field.dataType for field in self.layout}
        return any(stored_types.get(field.name) != field.dataType for field in EXTRACT)


def migrate_bronze(lake: Lake) -> list[date]:
    """Build the star schema from existing bronze, cast bronze to the extract schema, and return the migrated days.

    Partitions that already match the schema are skipped, and an interrupted run loses no rows. If a
    value cannot be cast, its partition is left unchanged and the star schema is not built.
    :class:`MalformedDataError` is then raised for the affected days after the rest are migrated.
    """
    file_groups = discover_file_schemas(lake)
    legacy_days = {group.day for group in file_groups if group.is_legacy}
    bronze = read_mixed_schemas(lake, file_groups)
    with disposable_scratch(lake.spark):
        # A single scan finds the non-empty days, the days with cast failures, and the late-arriving facts.
        dates = materialize(
            bronze.select("extract_day", "order_date", "misfit").distinct()
        )
        non_empty_days = days_in(dates, "extract_day")
        invalid_days = [
            day
            for day in days_in(dates.filter("misfit"), "extract_day")
            if day in legacy_days
        ]
        if not invalid_days:
            replace_star(lake, bronze.select(*BRONZE_ROWS.names), dates)
    migrated = sorted(legacy_days.difference(invalid_days))
    if migrated:
        migrated_df = read_mixed_schemas(lake, file_groups, migrated)
        lake.bronze.rewrite(lake.bronze.filed_under(migrated_df, col("extract_day")))
        lake.bronze.clear_days(set(migrated).difference(non_empty_days))
    log.info("migrated %d bronze partitions", len(migrated))
    if invalid_days:
        raise MalformedDataError(
            f"not migrated because a value does not fit its type: {', '.join(map(str, invalid_days))}"
        )
    return migrated


def discover_file_schemas(lake: Lake) -> list[FileGroup]:
    """Group bronze files by day and schema. Individual files are listed only for mixed-schema partitions."""
    lake.bronze.recover()
    files = read_file_schemas(lake.spark, lake.bronze.path)
    with cached(files.withColumn("day", _parse_day_from_path("path"))) as dated_files:
        day_flags = dated_files.groupBy("day").agg(
            (F.min("layout") != F.max("layout")).alias("is_mixed")
        )
        read_path = when(col("is_mixed"), col("path")).otherwise(
            regexp_replace("path", "/[^/]*$", "")
        )
        flagged_files = null_safe_join(dated_files, day_flags, ["day"], "inner")
        groups = (
            flagged_files.groupBy("day", "layout").agg(collect_set(read_path)).collect()
        )
    # Files with no parsable day may be nested in a day's directory, where Spark would read them with the partition.
    all_dated = all(group.day for group in groups)
    day_path = lake.bronze.day_path
    return [
        FileGroup(
            day,
            StructType.fromJson(json.loads(schema_json)),
            paths,
            all_dated and paths == [day_path(day)],
        )
        for day, schema_json, paths in groups
        if day
    ]


def read_mixed_schemas(
    lake: Lake, file_groups: list[FileGroup], days: Collection[date] | None = None
) -> DataFrame:
    """Read ``days`` (all by default) cast to the extract schema, flagging rows with a failed cast in ``misfit``."""
    batches = defaultdict(list)
    for group in file_groups:
        if days is None or group.day in days:
            batches[group.layout, group.is_partition] += group.paths
    empty_df = literal_table(
        lake.spark,
        [],
        extend_schema(StructType([*BRONZE_ROWS, *ORIGIN]), misfit=BooleanType()),
    )
    return reduce(
        DataFrame.unionByName,
        (_read_and_cast(lake, *key, paths) for key, paths in batches.items()),
        empty_df,
    )


def _read_with_day(
    lake: Lake, layout: StructType, are_partitions: bool, paths: list[str]
) -> tuple[DataFrame, Column]:
    """Read ``paths`` and return the DataFrame together with an expression for each row's day.

    Spark parses partition values once per directory; any other path has to be parsed for every row.
    """
    reader = lake.spark.read.option("pathGlobFilter", "*.parquet")
    if not are_partitions:
        return reader.schema(layout).parquet(*paths), _parse_day_from_path(
            "_metadata.file_path"
        )
    data_schema = StructType(
        [field for field in layout if field.name.lower() not in DATE_PART_COLUMNS]
    )
    schema = extend_schema(
        data_schema, **dict.fromkeys(DATE_PART_COLUMNS, IntegerType())
    )
    return (
        reader.schema(schema).option("basePath", lake.bronze.path).parquet(*paths),
        date_from_parts(),
    )


def _read_and_cast(
    lake: Lake, layout: StructType, are_partitions: bool, paths: list[str]
) -> DataFrame:
    df, day = _read_with_day(lake, layout, are_partitions, paths)
    columns, cast_failed = [], lit(False)
    for field in [*EXTRACT, *ORIGIN]:
        stored_type = (
            layout[field.name].dataType if field.name in layout.names else None
        )
        stored_value = lit(None) if stored_type is None else col(field.name)
        if stored_type != field.dataType and isinstance(
            stored_type, DoubleType | FloatType
        ):
            stored_value = when(~isnan(stored_value), stored_value)
        cast_value = _cast_lossless(stored_value, stored_type, field.dataType)
        columns.append(cast_value.alias(field.name))
        if stored_type != field.dataType:
            cast_failed |= stored_value.isNotNull() & cast_value.isNull()
    return df.select(*columns, day.alias("extract_day"), cast_failed.alias("misfit"))


def _cast_lossless(value: Column, stored: DataType | None, target: DataType) -> Column:
    """Cast ``value`` from the ``stored`` type to the ``target`` type, returning null if the cast is lossy."""
    if stored in (None, target):
        return value.cast(target)
    if isinstance(stored, StringType):
        return cast_to_type(value, target.simpleString())
    if isinstance(stored, NumericType) and isinstance(target, NumericType):
        converted = value.try_cast(target)
        return when(converted.try_cast(stored) == value, converted)
    # Spark cannot cast between numbers and dates, but every type can be cast to and from string.
    converted = value.cast("string").try_cast(target)
    return when(converted.cast("string").try_cast(stored) == value, converted)


def _parse_day_from_path(path: str) -> Column:
    return make_date(*date_parts_from_path(col(path)).values())
