"""Idempotent, audited ingestion of a table of URLs into the raw zone.

The result is equivalent to running the requests sequentially in ``request_id`` order. Requests are
deduplicated by target path, not by URL or content: an existing target is skipped unless the
request is forced, and a failed fetch changes nothing.

A run has two phases. It first stages the required downloads and every request's outcome in a
journal, then publishes the files and manifest rows. If publishing is interrupted, the next run
completes it, so no ingested file is left without a manifest row.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when
from pyspark.sql.types import LongType

from shoplake.days import Day, parse_day_or_today
from shoplake.errors import IngestionError
from shoplake.functions.dates import iso_second
from shoplake.ingest.targets import with_target_paths
from shoplake.lake import Lake
from shoplake.operators.ordering import sort_rows
from shoplake.schemas import MANIFEST, REQUESTS, extend_schema
from shoplake.scratch import disposable_scratch, materialize
from shoplake.sources.journal import Journal
from shoplake.sources.manifest import FETCHED, SKIP_NOTE, SKIPPED, SOURCE_TYPE
from shoplake.sources.tables import literal_table
from shoplake.sources.web import (
    FETCH_RESULTS,
    OK,
    LiveFetcher,
    Fetcher,
    take_through_first_success,
)

FAILED = "FAILED"
UNSAFE_TARGET = "unsafe_target"

OUTCOME_SCHEMA = extend_schema(MANIFEST, request_id=LongType())

MAX_REPORTED_FAILURES = 5

# By default Parquet buffers at least 100 rows before checking the page size, too many when each holds a whole file.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "10",
}


class Ingestion:
    """Ingests files into the raw zone of ``lake`` using ``fetcher``. Concurrent runs on a lake are not supported."""

    def __init__(self, lake: Lake, fetcher: Fetcher = LiveFetcher()) -> None:
        self.lake = lake
        self.web = fetcher
        self._journal = Journal(
            lake.storage, lake.path("runs/ingest/journal"), self._publish
        )

    def ingest_url(
        self, url: str, source_id: str, day: Day | None = None, force: bool = False
    ) -> str:
        """Ingest one URL for ``day`` (default: today) and return its path in the raw zone."""
        request = (1, datetime.now(), url, source_id, parse_day_or_today(day), force)
        run_id = self.ingest(literal_table(self.lake.spark, [request], REQUESTS))
        return self.outcomes(run_id).first().out_path

    def ingest(self, requests: DataFrame) -> str:
        """Like :meth:`run`, but raise :class:`IngestionError` afterwards if any request failed."""
        run_id = self.run(requests)
        failures = self.outcomes(run_id).filter(col("status") == FAILED)
        examples = (
            failures.orderBy("request_id")
            .select("input_url", "note")
            .take(MAX_REPORTED_FAILURES)
        )
        if examples:
            details = "; ".join(f"{url} ({reason})" for url, reason in examples)
            raise IngestionError(
                f"{failures.count()} request(s) of run {run_id} failed, starting with {details}"
            )
        return run_id

    def run(self, requests: DataFrame, run_id: str | None = None) -> str:
        """Process ``requests`` and return the run ID. Reusing a ``run_id`` is a no-op."""
        return self.run_targets(with_target_paths(requests), run_id)

    def run_targets(self, requests: DataFrame, run_id: str | None = None) -> str:
        """Like :meth:`run`, but for requests that already have an ``out_path``."""
        run_id = run_id or f"{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.recover()
        if not self.lake.manifest.has_run(run_id):
            self._journal.commit(
                lambda staging_dir: self._decide(requests, staging_dir), run_id
            )
        return run_id

    def recover(self) -> None:
        """Complete a run that was interrupted while writing its files or manifest rows."""
        self._journal.recover()

    def outcomes(self, run_id: str = "") -> DataFrame:
        """Return one row per request for the given run, or for all runs by default.

        The result contains the manifest rows with their ``request_id``, plus the ``FAILED`` requests
        that the manifest omits, with the failure reason in ``note``.
        """
        spark = self.lake.spark
        path = self._outcomes_path(run_id)
        if not self.lake.storage.exists(path):
            return literal_table(spark, [], OUTCOME_SCHEMA)
        return (
            spark.read.schema(OUTCOME_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def _outcomes_path(self, run_id: str) -> str:
        return self.lake.path(f"runs/ingest/outcomes/{run_id}")

    def _decide(self, requests: DataFrame, staging_dir: str) -> None:
        requests = requests.select(
            "request_id", "requested_at", "url", "source_id", "force", "out_path"
        )
        targets = self.lake.raw_zone.inspect(requests.select("out_path").distinct())
        requests = requests.join(
            targets.withColumnRenamed("bytes", "landed_bytes"), "out_path", "left"
        )
        with disposable_scratch(self.lake.spark):
            requests = materialize(requests.fillna({"usable": False}))
            responses = download_required_urls(
                requests, self.web, f"{staging_dir}/answers"
            )
            resolve_request_outcomes(
                requests.join(responses, "url", "left")
            ).write.parquet(f"{staging_dir}/outcomes")

    def _publish(self, staging_dir: str, run_id: str) -> None:
        storage = self.lake.storage
        if storage.exists(f"{staging_dir}/outcomes"):
            storage.make_folder(self._outcomes_path(""))
            storage.move(f"{staging_dir}/outcomes", self._outcomes_path(run_id))
        outcomes = self.outcomes(run_id)
        payloads = _read_responses(self.lake.spark, f"{staging_dir}/answers").filter(
            col("outcome") == OK
        )
        latest_fetches = (
            outcomes.filter(col("status") == FETCHED)
            .groupBy("out_path")
            .agg(max_by("checksum", "request_id").alias("checksum"))
        )
        self.lake.raw_zone.write_copies(
            payloads.withColumnRenamed("body", "content"), latest_fetches
        )
        self.lake.manifest.append(run_id, outcomes.filter(col("status") != FAILED))


def download_required_urls(
    requests: DataFrame, fetcher: Fetcher, path: str
) -> DataFrame:
    """Fetch the required URLs, write the responses to ``path``, and return one per URL without its body.

    Forced requests are always fetched. Otherwise, the URLs of a missing target are tried in order until
    one succeeds, and the rest are skipped. The first pass fetches each URL known to be required once.
    The second tries the fallback URLs of targets that are still missing, however many of them fail.
    """
    spark = requests.sparkSession
    is_missing = col("landed_bytes").isNull()
    queues = requests.filter(col("usable") & is_missing).select(
        col("out_path").alias("queue"), col("request_id").alias("turn"), "url"
    )
    initial = (
        queues.groupBy("queue").agg(min_by("url", "turn").alias("url")).select("url")
    )
    forced = requests.filter(col("usable") & col("force")).select("url")
    fetcher.fetch(initial.union(forced).distinct()).write.options(
        **_LARGE_ROW_WRITE_OPTIONS
    ).parquet(f"{path}/first")

    with_outcomes = queues.join(
        _read_responses(spark, path).select("url", "outcome"), "url", "left"
    )
    pending = materialize(
        take_through_first_success(with_outcomes)
        .filter(col("outcome").isNull())
        .drop("outcome")
    )
    if pending.isEmpty():
        return _read_responses(spark, path).drop("body")
    fetcher.fetch_in_turn(pending).write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
        f"{path}/later"
    )
    best = F.max(
        struct((col("outcome") == OK).alias("is_ok"), "outcome", "bytes", "checksum")
    ).alias("best")
    return _read_responses(spark, path).groupBy("url").agg(best).select("url", "best.*")


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(FETCH_RESULTS)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def resolve_request_outcomes(requests_with_responses: DataFrame) -> DataFrame:
    """Determine each request's outcome from its URL's response and the size of any existing target file.

    A request depends on earlier requests for its target only through the first success and the latest
    forced success. Both are running aggregates, so a hot key is not processed in a single task.
    """
    force = col("force")
    request_id = col("request_id")
    is_success = col("usable") & (col("outcome") == OK)
    fetch_info = struct(request_id, "bytes")
    running_state = sort_rows(
        requests_with_responses, ["request_id"], by=["out_path"]
    ).running(
        first=(F.min, when(is_success, fetch_info)),
        forced=(F.max, when(is_success & force, fetch_info)),
    )
    creates_target = col("landed_bytes").isNull() & (
        col("first.request_id") == request_id
    )
    current_bytes = coalesce("forced.bytes", "landed_bytes", "first.bytes")
    status = (
        when(is_success & (force | creates_target), FETCHED)
        .when(~force & current_bytes.isNotNull(), SKIPPED)
        .otherwise(FAILED)
    )
    failure_reason = when(col("usable"), col("outcome")).otherwise(UNSAFE_TARGET)
    return running_state.rows.withColumn("status", status).select(
        "request_id",
        iso_second(col("requested_at")).alias("run_ts"),
        lit(SOURCE_TYPE).alias("source_type"),
        "source_id",
        col("url").alias("input_url"),
        "out_path",
        lit(None).cast("bigint").alias("rows"),
        when(_has_status(FETCHED), col("bytes"))
        .when(_has_status(SKIPPED), current_bytes)
        .alias("bytes"),
        when(_has_status(FETCHED), col("checksum")).alias("checksum"),
        "status",
        when(_has_status(SKIPPED), SKIP_NOTE)
        .when(_has_status(FAILED), failure_reason)
        .alias("note"),
    )


def _has_status(status: str) -> Column:
    return col("status") == status
