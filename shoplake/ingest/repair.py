"""Refetch manifest entries whose files are missing or corrupted. A normal rerun would skip corrupted files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp, when

from shoplake.ingest.audit import compute_file_checksums, get_latest_fetches
from shoplake.ingest.landing import Ingestion
from shoplake.scratch import materialize
from shoplake.sources.manifest import FETCHED


def repair(ingestion: Ingestion, manifest: DataFrame | None = None) -> DataFrame:
    """Force a refetch of each ``missing`` or ``damaged`` file from its logged URL.

    Files are validated against ``manifest``, which defaults to the lake's own. Returns one row per
    affected path with its ``problem``, ``input_url``, ``repaired`` flag, and the new file's
    ``bytes`` and ``checksum``. Paths that escape the raw zone are never repaired.
    """
    ingestion.recover()
    lake = ingestion.lake
    entries = get_latest_fetches(
        lake.manifest.read() if manifest is None else manifest, "input_url"
    )
    stored = compute_file_checksums(lake.raw_zone.read(entries)).select(
        "out_path", col("checksum").alias("actual")
    )
    actual = col("actual")
    problem = when(actual.isNull(), "missing").when(
        ~actual.eqNullSafe(col("checksum")), "damaged"
    )
    invalid_files = materialize(
        entries.join(stored, "out_path", "left")
        .select("out_path", "source_id", "input_url", problem.alias("problem"))
        .dropna(subset="problem")
    )

    # There is only one request per path, so order does not matter and they can share a request_id.
    requests = invalid_files.select(
        lit(1).cast("bigint").alias("request_id"),
        localtimestamp().alias("requested_at"),
        col("input_url").alias("url"),
        "source_id",
        lit(True).alias("force"),
        "out_path",
    )
    fetched = ingestion.outcomes(ingestion.run_targets(requests)).filter(
        col("status") == FETCHED
    )
    return invalid_files.join(
        fetched.select("out_path", "bytes", "checksum"), "out_path", "left"
    ).select(
        "out_path",
        "problem",
        "input_url",
        col("checksum").isNotNull().alias("repaired"),
        "bytes",
        "checksum",
    )
