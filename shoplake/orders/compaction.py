"""Compact partitions with many small files into fewer, larger files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod
from pyspark.sql.types import DateType, IntegerType

from shoplake.functions.dates import date_from_parts, padded_date_parts
from shoplake.schemas import build_schema
from shoplake.sources.partitioned import WRITE_TASK_COLUMN, DayDataset
from shoplake.sources.tables import literal_table
from shoplake.sources.trees import list_parquet_files, date_parts_from_path

TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class PartitionSize:
    """The number and total size of a partition's data files."""

    files: int
    bytes: int

    def files_wanted(self, target_bytes: int) -> int:
        """Return the target file count for files of about ``target_bytes`` each."""
        return max(1, self.bytes // target_bytes)

    def is_fragmented(self, target_bytes: int) -> bool:
        """Return whether the file count exceeds a target of one, or is over twice a larger target."""
        target_files = self.files_wanted(target_bytes)
        return self.files > (1 if target_files == 1 else 2 * target_files)


@dataclass(frozen=True)
class CompactionResult:
    """A partition's file counts before and after compaction."""

    day: date
    files_before: int
    files_after: int


def get_partition_sizes(dataset: DayDataset) -> dict[date, PartitionSize]:
    """Return the file count and total size of each daily partition."""
    dataset.recover()
    files = list_parquet_files(dataset.spark, dataset.path).withColumns(
        date_parts_from_path(col("path"))
    )
    partition_stats = (
        files.groupBy(date_from_parts()).agg(F.count("*"), F.sum("bytes")).dropna()
    )
    return {
        day: PartitionSize(count, size)
        for day, count, size in partition_stats.collect()
    }


def compact(
    dataset: DayDataset, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Rewrite only the fragmented partitions, leaving their rows unchanged.

    An interrupted job neither loses nor duplicates rows; see :meth:`PartitionedDataset.rewrite`.
    Rewritten data compresses better and may fit in even fewer files, so compaction repeats until
    another pass would change nothing.
    """
    initial_sizes = sizes = get_partition_sizes(dataset)
    previous_sizes = None
    while sizes != previous_sizes:
        fragmented = {
            day: size for day, size in sizes.items() if size.is_fragmented(target_bytes)
        }
        if not fragmented:
            break
        _rewrite_partitions(dataset, fragmented, target_bytes)
        previous_sizes, sizes = sizes, get_partition_sizes(dataset)
    return [
        CompactionResult(day, initial_sizes[day].files, sizes[day].files)
        for day in sorted(initial_sizes)
    ]


def _rewrite_partitions(
    dataset: DayDataset, sizes: dict[date, PartitionSize], target_bytes: int
) -> None:
    """Hash each day's rows into output files by source path and row index, and spread the files across tasks."""
    target_file_counts = {
        day: size.files_wanted(target_bytes) for day, size in sizes.items()
    }
    total_bytes = sum(size.bytes for size in sizes.values())
    num_tasks = max(
        dataset.spark.sparkContext.defaultParallelism, total_bytes // target_bytes
    )
    file_layout = literal_table(
        dataset.spark,
        zip(
            target_file_counts,
            target_file_counts.values(),
            accumulate(target_file_counts.values(), initial=0),
        ),
        build_schema(_day=DateType(), _files=IntegerType(), _first_file=IntegerType()),
    )
    df = dataset.read_days(target_file_counts, annotated=True).withColumns(
        {
            "_day": date_from_parts(),
            "_place": F.hash("_metadata.file_path", "_metadata.row_index"),
        }
    )
    with_task_ids = df.join(broadcast(file_layout), "_day").withColumns(
        {
            WRITE_TASK_COLUMN: (col("_first_file") + pmod("_place", "_files"))
            % num_tasks,
            **padded_date_parts(col("_day")),
        }
    )
    dataset.rewrite(with_task_ids.drop("_place", *file_layout.columns))
