"""Partitioned Parquet datasets with partition-level overwrites."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year
from pyspark.sql.types import IntegerType, StructType

from shoplake.errors import LakeError
from shoplake.functions.columns import column
from shoplake.functions.dates import (
    DATE_PART_COLUMNS,
    date_from_parts,
    is_on_days,
    padded_date_parts,
)
from shoplake.schemas import extend_schema
from shoplake.sources.journal import TableJournal
from shoplake.sources.storage import Storage
from shoplake.sources.tables import conform_to_schema, literal_table
from shoplake.tasks import cluster_by, is_clustered, run_concurrently

# Metadata log in which Spark's streaming file sink records committed files.
STREAM_LOG = "_spark_metadata"

# Optional column holding the zero-based ID of the write task, and therefore the output file, for each row.
WRITE_TASK_COLUMN = "_write_task"

MONTH_COLUMN = "year_month"


class PartitionedDataset:
    """A plain Parquet dataset at ``path`` with the given ``schema`` and integer partition columns.

    ``annotations`` defines additional stored columns, which are null unless the writer supplies them
    and are only read on request.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: tuple[str, ...],
        annotations: StructType | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.annotations = annotations or StructType()
        self._storage = Storage(spark)
        self._journal = TableJournal(spark, f"{path}/_journal", self._publish)

    def read(self, annotated: bool = False) -> DataFrame:
        """Read all rows, including partition columns. The result is empty if nothing has been written."""
        return self._read([self.path], lit(True), annotated)

    def rewrite(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``df``.

        Use this when ``df`` is derived from the partitions it replaces and there is no other copy.
        Spark's overwrite deletes the old partition before moving the new one into place. A failure
        between those steps would lose data, so the rows are first staged in a journal.
        """
        self._require_batch_dataset()
        self._journal.commit(df)

    def has_staged_rows(self) -> bool:
        """Return whether an interrupted rewrite left staged rows, which the next rewrite will replace."""
        return self._journal.has_staged_rows()

    def recover(self) -> None:
        """Complete a rewrite interrupted during publishing. Call this before a read-modify-write."""
        self._journal.recover()

    def has_batch_rows(self) -> bool:
        """Return whether the dataset folder is non-empty and was written by batch jobs rather than a stream."""
        return not self._storage.is_empty(self.path) and not self._is_streamed()

    def _read(
        self, paths: list[str], partition_filter: Column, annotated: bool = False
    ) -> DataFrame:
        """Read the partitions under ``paths`` that match ``partition_filter``. Never modifies the dataset."""
        data_schema = (
            StructType([*self.schema, *self.annotations]) if annotated else self.schema
        )
        schema = extend_schema(
            data_schema, **dict.fromkeys(self.partition_by, IntegerType())
        )
        # Spark only uses the streaming metadata log to skip uncommitted files when reading from the root.
        existing_paths = (
            [self.path]
            if self._is_streamed()
            else list(filter(self._storage.exists, paths))
        )
        if existing_paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*existing_paths)
            )
        else:
            df = literal_table(self.spark, [], schema)

        pending_df = self._journal.unpublished()
        if pending_df is not None:
            staged_df = conform_to_schema(pending_df, schema)
            staged_partitions_df = staged_df.select(*self.partition_by).distinct()
            df = staged_df.unionByName(
                df.join(staged_partitions_df, list(self.partition_by), "left_anti")
            )
        return df.filter(partition_filter)

    def _write(
        self, df: DataFrame, overwrite_mode: str, clustered: bool = False
    ) -> None:
        if WRITE_TASK_COLUMN in df.columns:
            max_task_id = df.agg(F.max(WRITE_TASK_COLUMN)).first()[0] or 0
            df = df.repartitionById(max_task_id + 1, col(WRITE_TASK_COLUMN)).drop(
                WRITE_TASK_COLUMN
            )
        elif not clustered:
            df = cluster_by(df, *self.partition_by)
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def _publish(self, staged_df: DataFrame) -> None:
        self._write(
            staged_df,
            "dynamic",
            WRITE_TASK_COLUMN not in staged_df.columns
            and is_clustered(staged_df, *self.partition_by),
        )

    def _is_streamed(self) -> bool:
        return self._storage.exists(f"{self.path}/{STREAM_LOG}")

    def _require_batch_dataset(self) -> None:
        if self._is_streamed():
            raise LakeError(
                f"a stream writes {self.path}; readers would not see a batch job's partitions"
            )


class DayDataset(PartitionedDataset):
    """A dataset partitioned by date into zero-padded ``year=YYYY/month=MM/day=DD`` folders.

    Pass ``clustered=True`` when writing to avoid a shuffle if each task already covers only a few days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        annotations: StructType | None = None,
    ) -> None:
        data_schema = StructType(
            [field for field in schema if field.name.lower() not in DATE_PART_COLUMNS]
        )
        super().__init__(spark, path, data_schema, DATE_PART_COLUMNS, annotations)

    def day_path(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return (
            f"{self.path}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"
        )

    def read_days(self, days: Collection[date], annotated: bool = False) -> DataFrame:
        """Read the partitions for ``days`` without listing any others."""
        return self._read(
            [self.day_path(day) for day in days],
            is_on_days(date_from_parts(), days),
            annotated,
        )

    def rows_per_day(self, days: Collection[date]) -> Counter[date]:
        """Return the row count for each of ``days``."""
        return Counter(
            dict(self.read_days(days).groupBy(date_from_parts()).count().collect())
            if days
            else {}
        )

    def filed_under(self, df: DataFrame, day: Column) -> DataFrame:
        """Select the dataset's columns from ``df`` and append partition columns derived from ``day``."""
        partition_cols = [
            value.alias(name) for name, value in padded_date_parts(day).items()
        ]
        annotation_cols = [
            (
                column(field.name)
                if field.name in df.columns
                else lit(None).cast(field.dataType)
            ).alias(field.name)
            for field in self.annotations
        ]
        return df.select(
            *map(column, self.schema.names), *annotation_cols, *partition_cols
        )

    def replace_all(self, df: DataFrame, day: Column, clustered: bool = False) -> None:
        """Overwrite the entire dataset. Rows with a null ``day`` share one partition."""
        self._write(self.filed_under(df, day), "static", clustered)

    def replace_days(self, df: DataFrame, day: Column, clustered: bool = False) -> None:
        """Overwrite the day partitions present in ``df``, leaving all others untouched."""
        self._require_batch_dataset()
        self.recover()
        self._write(self.filed_under(df, day), "dynamic", clustered)

    def clear_days(self, days: Collection[date]) -> None:
        """Truncate the partitions for ``days``, which the dynamic overwrite in :meth:`replace_days` cannot do."""
        self._require_batch_dataset()
        self.recover()
        clear_partitions(self.spark, [self.day_path(day) for day in days], self.schema)


class MonthDataset(PartitionedDataset):
    """Distinct values of the ``schema`` columns, partitioned by the month of the date column ``day``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str
    ) -> None:
        super().__init__(spark, path, schema, (MONTH_COLUMN,))
        self._month = (year(day) * 100 + F.month(day)).alias(MONTH_COLUMN)

    def read_months(self, days: Collection[date]) -> DataFrame:
        """Read the month partitions that cover ``days``."""
        return self._read(
            self._folders(days), col(MONTH_COLUMN).isin(*_month_keys(days))
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire dataset."""
        self.recover()
        self._write(self._values(df), "static")

    def replace_months(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the months that cover ``days`` with ``df``, which must not be read from this dataset."""
        self.recover()
        clear_partitions(self.spark, self._folders(days), self.schema)
        self.add(df)

    def add(self, df: DataFrame) -> None:
        """Append the distinct values in ``df`` without deduplicating against existing rows."""
        self.recover()
        cluster_by(self._values(df), MONTH_COLUMN).write.mode("append").partitionBy(
            MONTH_COLUMN
        ).parquet(self.path)

    def _values(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self._month).distinct()

    def _folders(self, days: Collection[date]) -> list[str]:
        return [f"{self.path}/{MONTH_COLUMN}={month}" for month in _month_keys(days)]


def _month_keys(days: Collection[date]) -> set[int]:
    return {day.year * 100 + day.month for day in days}


def clear_partitions(
    spark: SparkSession, partition_paths: Collection[str], schema: StructType
) -> None:
    """Overwrite each existing partition in ``partition_paths`` with an empty table."""
    storage = Storage(spark)

    def clear_partition(path: str) -> None:
        literal_table(spark, [], schema).write.mode("overwrite").parquet(path)

    run_concurrently(
        spark,
        (
            partial(clear_partition, path)
            for path in partition_paths
            if storage.exists(path)
        ),
    )
