"""Streaming jobs for file ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when
from pyspark.sql.streaming import DataStreamWriter

from shoplake.ingest.audit import compute_file_checksums
from shoplake.ingest.landing import FAILED, Ingestion
from shoplake.schemas import MANIFEST, REQUESTS
from shoplake.sources.manifest import FETCHED, SKIPPED
from shoplake.streaming.job import MergeJob, StreamJob


class FileIngest(StreamJob):
    """Ingests files as requests arrive. Each micro-batch is one ingestion run; replaying it is a no-op."""

    name = "file_ingest"
    schema = REQUESTS

    def __init__(self, ingestion: Ingestion) -> None:
        super().__init__(ingestion.lake)
        self.ingestion = ingestion

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        return [stream_df.writeStream.foreachBatch(self._land)]

    def read(self) -> DataFrame:
        """Return request counts by outcome for each target path, with its file's ``bytes`` and ``checksum``."""
        outcomes = {"fetched": FETCHED, "skipped": SKIPPED, "failed": FAILED}
        targets_df = (
            self.ingestion.outcomes()
            .dropna(subset="out_path")
            .groupBy("out_path")
            .agg(
                *(
                    count_if(col("status") == status).alias(name)
                    for name, status in outcomes.items()
                )
            )
        )
        checksums_df = compute_file_checksums(self.lake.raw_zone.read(targets_df)).drop(
            "modified_at"
        )
        return targets_df.join(checksums_df, "out_path", "left")

    def _land(self, requests_df: DataFrame, batch_id: int) -> None:
        self.ingestion.run(requests_df, self.batch_label(batch_id))


class FileCatalog(MergeJob):
    """Streams the manifest to maintain request counts and the latest fetched file's metadata per path."""

    name = "file_catalogue"
    schema = MANIFEST
    key = ("out_path",)

    def summarise(self, df: DataFrame) -> DataFrame:
        status = col("status")
        summary_columns = {
            "fetches": (status == FETCHED).cast("int"),
            "skips": (status == SKIPPED).cast("int"),
            "last_call": col("run_ts"),
            "fetched_at": when(status == FETCHED, col("run_ts")),
        }
        return self.combine(df.withColumns(summary_columns))

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        fetch_info = when(
            col("fetched_at").isNotNull(),
            struct("fetched_at", "checksum", "input_url", "bytes"),
        )
        return summaries_df.groupBy("out_path").agg(
            F.sum("fetches").alias("fetches"),
            F.sum("skips").alias("skips"),
            F.max("last_call").alias("last_call"),
            *(
                F.max(fetch_info)[name].alias(name)
                for name in ("fetched_at", "input_url", "bytes", "checksum")
            ),
        )
