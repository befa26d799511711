"""Reconciliation of the raw zone against its manifest, and pre-ingestion URL checks.

Payloads are reduced to their size and checksum on read and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from shoplake.functions.files import fingerprint
from shoplake.operators.joins import with_group_totals
from shoplake.operators.ranking import max_row_per_key
from shoplake.scratch import materialize
from shoplake.sources.manifest import FETCHED
from shoplake.sources.web import Fetcher


def compute_file_checksums(files: DataFrame) -> DataFrame:
    """Replace the ``content`` column of ``files`` with ``bytes`` and ``checksum``."""
    return files.select("*", *fingerprint("content")).drop("content")


def build_file_inventory(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """List each file's ``bytes``, ``checksum`` and latest source URL in ``outcomes`` (``fetched_from``)."""
    source_urls = (
        outcomes.filter(col("status") == FETCHED)
        .groupBy("out_path", "checksum")
        .agg(max_by("input_url", "request_id").alias("fetched_from"))
    )
    inventory = compute_file_checksums(files).join(
        source_urls, ["out_path", "checksum"], "left"
    )
    return inventory.select("out_path", "bytes", "checksum", "fetched_from")


def get_latest_fetches(manifest: DataFrame, tiebreaker: str) -> DataFrame:
    """Return the latest ``OK`` row per path, breaking same-second ties by highest checksum, then ``tiebreaker``."""
    fetches = manifest.filter(col("status") == FETCHED)
    return max_row_per_key(fetches, ["out_path"], ["run_ts", "checksum", tiebreaker])


def verify_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile files with the manifest, returning a ``verdict`` for each stored or logged-as-fetched path.

    The verdict is ``missing``, ``unlogged``, ``size_mismatch``, ``checksum_mismatch`` or ``ok``.
    """
    expected = get_latest_fetches(manifest, "bytes").select(
        "out_path",
        col("bytes").alias("logged_bytes"),
        col("checksum").alias("logged_checksum"),
    )
    actual = compute_file_checksums(files).withColumnRenamed("bytes", "actual_bytes")
    verdict = (
        when(col("actual_bytes").isNull(), "missing")
        .when(col("logged_bytes").isNull(), "unlogged")
        .when(col("logged_bytes") != col("actual_bytes"), "size_mismatch")
        .when(col("logged_checksum") == col("checksum"), "ok")
        .otherwise("checksum_mismatch")
    )
    return expected.join(actual, "out_path", "full").select(
        "out_path", "logged_bytes", "actual_bytes", verdict.alias("verdict")
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file's content, with the ``original_path`` and number of ``copies``."""
    grouped = with_group_totals(
        materialize(compute_file_checksums(files)),
        ["bytes", "checksum"],
        "out_path",
        original=(F.min, struct("modified_at", "out_path")),
        copies=(F.sum, lit(1)),
    )
    return grouped.select(
        "out_path", col("original.out_path").alias("original_path"), "bytes", "copies"
    ).filter(col("out_path") != col("original_path"))


def probe(requests: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch each distinct URL once and report its fingerprint or failure reason, without writing to the raw zone."""
    request_counts = requests.groupBy("url").agg(count("*").alias("requests"))
    return request_counts.join(
        materialize(fetcher.fetch(request_counts).drop("body", "encoding")), "url"
    )
