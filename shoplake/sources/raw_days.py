"""A raw dataset with one folder of CSV files per day."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import DateType, StructType

from shoplake.days import DAY_PATTERN
from shoplake.errors import MissingInputError
from shoplake.functions.dates import is_on_days
from shoplake.schemas import extend_schema
from shoplake.sources.catalog import to_ddl_columns, to_sql_literal
from shoplake.sources.csv_files import WRITE_OPTIONS, read_csv, write_csv
from shoplake.sources.csv_records import RECORDS, read_records
from shoplake.sources.storage import SUCCESS_MARKER, Storage, TempFolder
from shoplake.sources.tables import literal_table
from shoplake.tasks import cluster_by, run_concurrently

# Folder in which Spark and Hadoop jobs stage uncommitted output files.
UNCOMMITTED_FOLDER = "_temporary"


class RawDayDataset:
    """CSV files under ``<root>/<YYYY-MM-DD>/``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._storage = Storage(spark)

    def path(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return f"{self.root}/{day.isoformat()}"

    def is_sealed(self, day: date) -> bool:
        """Return whether ``day`` has the success marker written by a completed :meth:`replace`."""
        return self._storage.exists(f"{self.path(day)}/{SUCCESS_MARKER}")

    def days(self) -> list[date]:
        """List the days that have at least one data file, even an empty one."""
        folders = (
            name
            for name in self._storage.names(self.root)
            if re.fullmatch(DAY_PATTERN, name)
        )
        return sorted(filter(self._has_files, map(date.fromisoformat, folders)))

    def is_ready(self, day: date) -> bool:
        """Return whether ``day`` has data files, regardless of producer or naming, and no write in progress."""
        in_progress = self._storage.read_text(self._writing_note(day))
        return (
            not in_progress
            and self._has_files(day)
            and not self._storage.exists(f"{self.path(day)}/{UNCOMMITTED_FOLDER}")
        )

    def require_ready(self, days: Sequence[date]) -> None:
        """Raise :class:`MissingInputError` unless all ``days`` are ready."""
        self._require(self.is_ready, days)

    def replace(self, df: DataFrame, day: Column, days: Sequence[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``, partitioned by the ``day`` expression.

        A day with no rows gets a header-only file. Other days are left untouched.
        """
        df = df.filter(is_on_days(day, days))
        for partition_day in days:
            self._storage.write_text(self._writing_note(partition_day), "writing")
        if len(days) == 1:
            write_csv(df, self.path(days[0]))
        elif days:
            self._write_many(df, day, days)
            run_concurrently(
                self.spark,
                (partial(self._seal, df, partition_day) for partition_day in days),
            )
        for partition_day in days:
            self._storage.write_text(self._writing_note(partition_day))

    def read(self, days: Sequence[date], schema: StructType) -> DataFrame:
        """Read ``days``, which must have success markers, adding ``extract_day`` from the folder name."""
        self._require(self.is_sealed, days)
        if not days:
            return literal_table(
                self.spark, [], extend_schema(schema, extract_day=DateType())
            )
        df = read_csv(self.spark, [self.path(day) for day in days], schema)
        return _with_extract_day(df, "_metadata.file_path")

    def read_records(self, days: Sequence[date], num_fields: int) -> DataFrame:
        """Read unparsed records for ``days``, including malformed ones, adding ``extract_day`` from the folder name."""
        if not days:
            return literal_table(
                self.spark,
                [],
                extend_schema(StructType.fromDDL(RECORDS), extract_day=DateType()),
            )
        return _with_extract_day(
            read_records(self.spark, [self.path(day) for day in days], num_fields),
            "path",
        )

    def _require(
        self, is_complete: Callable[[date], bool], days: Sequence[date]
    ) -> None:
        missing_days = [day.isoformat() for day in days if not is_complete(day)]
        if missing_days:
            raise MissingInputError(
                f"no finished raw extract for {', '.join(missing_days)} under {self.root}"
            )

    def _has_files(self, day: date) -> bool:
        return any(
            not name.startswith(("_", "."))
            for name in self._storage.names(self.path(day))
        )

    def _writing_note(self, day: date) -> str:
        """Return the path of the in-progress marker, which is non-empty until :meth:`replace` finishes ``day``."""
        return f"{self.root}/_writing/{day.isoformat()}"

    def _write_many(self, df: DataFrame, day: Column, days: Sequence[date]) -> None:
        """Write all days in a single Spark job.

        ``partitionBy`` only produces ``column=value`` folders, but table partitions support custom
        locations. Each day is therefore registered as a partition of a table created for this insert.
        """
        table = f"raw_days_{uuid.uuid4().hex}"
        write_options = {**WRITE_OPTIONS, "partitionOverwriteMode": "static"}
        options_sql = ", ".join(
            f"{key} {to_sql_literal(value)}" for key, value in write_options.items()
        )
        root = self._storage.qualify(self.root)
        partitions_sql = " ".join(
            f"PARTITION (folder = '{partition_day}') LOCATION {to_sql_literal(f'{root}/{partition_day}')}"
            for partition_day in days
        )
        with TempFolder(self._storage, f"{root}/_writing") as location:
            self.spark.sql(
                f"CREATE TABLE {table} ({to_ddl_columns(df.schema)}, folder DATE) USING csv "
                f"OPTIONS ({options_sql}) PARTITIONED BY (folder) LOCATION {to_sql_literal(location)}"
            )
            try:
                self.spark.sql(f"ALTER TABLE {table} ADD {partitions_sql}")
                clustered_df = cluster_by(
                    df.withColumn("folder", day.cast("date")), "folder"
                )
                clustered_df.write.insertInto(table, overwrite=True)
            finally:
                self.spark.sql(f"DROP TABLE {table}")

    def _seal(self, df: DataFrame, day: date) -> None:
        if self._storage.is_empty(self.path(day)):
            write_csv(df.limit(0), self.path(day))
        else:
            self._storage.write_text(f"{self.path(day)}/{SUCCESS_MARKER}")


def _with_extract_day(df: DataFrame, path_col: str) -> DataFrame:
    folder_name = substring_index(substring_index(path_col, "/", -2), "/", 1)
    return df.withColumn("extract_day", folder_name.cast("date"))
