"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoplake.errors import LakeError
from shoplake.lake import Lake
from shoplake.session import temporary_settings
from shoplake.sources.keyed import KeyedTable
from shoplake.sources.partitioned import DayDataset
from shoplake.sources.tables import require_path, literal_table


class StreamJob(ABC):
    """Keeps a table in ``lake`` up to date from an input stream that matches ``schema``."""

    name: ClassVar[str]
    schema: ClassVar[StructType]

    def __init__(self, lake: Lake) -> None:
        self.lake = lake

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Build the job's stream writers for ``stream_df``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed micro-batch."""

    def settings(self) -> Mapping[str, str]:
        """Return the session settings to apply when starting the job's queries."""
        return {}

    def open_inbox(self, path: str) -> DataFrame:
        """Read Parquet files under ``path`` and its subdirectories as a stream."""
        spark = self.lake.spark
        return (
            spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(require_path(spark, path))
        )

    def start(
        self, stream_df: DataFrame, once: bool = False, every: timedelta = timedelta()
    ) -> list[StreamingQuery]:
        """Start the job's queries from their checkpoints, using ``every`` as the trigger interval.

        If ``once`` is true, process the currently available data and stop.
        """
        trigger = (
            {"availableNow": True}
            if once
            else {"processingTime": f"{every.total_seconds()} seconds"}
        )
        queries = []
        # Queries copy the session settings at startup, so the originals can be restored afterwards.
        with temporary_settings(self.lake.spark, self.settings()):
            for index, writer in enumerate(self.writers(stream_df)):
                queries.append(
                    writer.trigger(**trigger)
                    .option("checkpointLocation", self._checkpoint(index))
                    .start()
                )
        return queries

    def run(
        self, inbox_dir: str, once: bool = False, every: timedelta = timedelta()
    ) -> None:
        """Process ``inbox_dir`` until a query fails or, if ``once`` is true, all available data is consumed."""
        queries = self.start(self.open_inbox(inbox_dir), once, every)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def batch_label(self, batch_id: int) -> str:
        """Return a micro-batch's idempotency key, which is stable across replays and unique across streams."""
        metadata = self.lake.storage.read_text(f"{self._checkpoint(0)}/metadata")
        return f"{self.name}-{json.loads(metadata)['id']}-{batch_id:08d}"

    def _checkpoint(self, index: int) -> str:
        return self.lake.path(f"runs/streams/{self.name}/{index}")


class MergeJob(StreamJob):
    """Merges each micro-batch into a keyed table exactly once.

    These tables accept arbitrarily late data, so no watermark could bound Spark's state store and
    it would only duplicate them. The table itself serves as the state.
    """

    key: ClassVar[tuple[str, ...]]

    @abstractmethod
    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` into the target table's schema as if it were the entire input."""

    @abstractmethod
    def combine(self, summaries_df: DataFrame) -> DataFrame:
        """Merge a union of partial aggregates into a single result."""

    @cached_property
    def table(self) -> KeyedTable:
        """The target table."""
        spark = self.lake.spark
        table_schema = self.summarise(literal_table(spark, [], self.schema)).schema
        return KeyedTable(
            spark,
            self.lake.path(f"live/{self.name}"),
            table_schema,
            self.key,
            self.combine,
        )

    def merge_batch(self, batch_df: DataFrame, label: str) -> None:
        """Merge one micro-batch. Replaying the most recent batch is a no-op."""
        self.table.merge(self.summarise(batch_df), label)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        return [
            stream_df.writeStream.foreachBatch(
                lambda df, batch_id: self.merge_batch(df, self.batch_label(batch_id))
            )
        ]

    def read(self) -> DataFrame:
        return self.table.read()


def append_to(
    dataset: DayDataset, stream_df: DataFrame, partition_date: Column
) -> DataStreamWriter:
    """Build a writer that appends to ``dataset`` exactly once using Spark's file sink and its metadata log.

    Readers then see only files listed in that log, so the dataset must not contain rows from batch jobs.
    """
    if dataset.has_batch_rows():
        raise LakeError(
            f"batch jobs wrote {dataset.path}; a stream's log would hide their rows"
        )
    writer = dataset.filed_under(stream_df, partition_date).writeStream.format(
        "parquet"
    )
    return writer.partitionBy(*dataset.partition_by).option("path", dataset.path)
