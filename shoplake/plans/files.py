"""File ingestion jobs and audits of the raw zone and its manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.ingest import audit, reports
from shoplake.ingest.repair import repair
from shoplake.ingest.targets import dry_run
from shoplake.plans.inputs import create_ingestion_with_files, open_table, open_web
from shoplake.plans.sql_parts import (
    GOOD_URLS_CTE,
    INGEST_OUTCOMES_CTE,
    TARGETS_CTE,
    iso_date,
)


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files for pending requests into the raw zone; return the new manifest rows."""
    ingestion = create_ingestion_with_files(spark, data_dir)
    return ingestion.lake.manifest.read(
        ingestion.run(open_table(spark, data_dir, "ingest_requests"))
    )


INGEST_FILES_SQL = f"""
WITH {INGEST_OUTCOMES_CTE}
SELECT strftime(requested_at, '%Y-%m-%dT%H:%M:%S') AS run_ts, 'http-file' AS source_type, source_id,
       url AS input_url, out_path, NULL::BIGINT AS "rows",
       coalesce(
           last_value(if(status = 'OK', bytes, NULL) IGNORE NULLS) OVER (PARTITION BY out_path ORDER BY request_id),
           landed_bytes
       ) AS bytes,
       if(status = 'OK', checksum, NULL) AS checksum, status, if(status = 'SKIP', 'already exists', NULL) AS note
FROM played WHERE status IS NOT NULL
"""


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pending request would be fetched, skipped or rejected."""
    return dry_run(
        open_table(spark, data_dir, "ingest_requests"),
        open_table(spark, data_dir, "landed_files"),
    )


INGEST_DRY_RUN_SQL = f"""
WITH {TARGETS_CTE}
SELECT request_id, filename, out_path,
       CASE WHEN out_path IS NULL THEN 'reject' WHEN force THEN 'fetch'
            WHEN out_path IN (SELECT out_path FROM landed_files) THEN 'skip'
            WHEN request_id = min(request_id) OVER (PARTITION BY out_path) THEN 'fetch' ELSE 'skip' END AS action
FROM targets
"""


def ingest_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch missing and corrupt files; report whether each was repaired."""
    return repair(
        create_ingestion_with_files(spark, data_dir),
        open_table(spark, data_dir, "ingest_log"),
    )


INGEST_REPAIR_SQL = f"""
WITH {GOOD_URLS_CTE},
entries AS (
    FROM ingest_log WHERE status = 'OK'
    QUALIFY row_number() OVER (PARTITION BY out_path ORDER BY run_ts DESC, checksum DESC NULLS LAST, input_url DESC) = 1
)
SELECT e.out_path, if(l.out_path IS NULL, 'missing', 'damaged') AS problem, e.input_url,
       g.url IS NOT NULL AS repaired, g.bytes, g.checksum
FROM entries e LEFT JOIN landed_files l ON l.out_path = e.out_path LEFT JOIN good_urls g ON g.url = e.input_url
WHERE NOT coalesce(e.checksum = sha256(l.content), false)
"""


def probe_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each requested URL once; report its size and checksum, or the failure reason."""
    return audit.probe(
        open_table(spark, data_dir, "ingest_requests"), open_web(spark, data_dir)
    )


PROBE_URLS_SQL = """
SELECT url, requests, http_status,
       CASE WHEN http_status IS NULL OR wait_ms IS NULL OR body IS NULL THEN 'unreachable'
            WHEN wait_ms > 30000 THEN 'timeout' WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
       if(outcome = 'ok', octet_length(body), NULL) AS bytes, if(outcome = 'ok', sha256(body), NULL) AS checksum
FROM (SELECT url, count(*) AS requests FROM ingest_requests GROUP BY url) LEFT JOIN http_responses USING (url)
"""


def manifest_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw zone against the manifest for missing or unlogged files and size or checksum mismatches."""
    return audit.verify_files(
        open_table(spark, data_dir, "ingest_log"),
        open_table(spark, data_dir, "landed_files"),
    )


MANIFEST_VERIFY_SQL = """
WITH entries AS (
    FROM ingest_log WHERE status = 'OK'
    QUALIFY row_number() OVER (PARTITION BY out_path ORDER BY run_ts DESC, checksum DESC NULLS LAST, bytes DESC) = 1
)
SELECT out_path, bytes AS logged_bytes, octet_length(content) AS actual_bytes,
       CASE WHEN content IS NULL THEN 'missing' WHEN status IS NULL THEN 'unlogged'
            WHEN bytes <> actual_bytes THEN 'size_mismatch'
            WHEN checksum IS DISTINCT FROM sha256(content) THEN 'checksum_mismatch' ELSE 'ok' END AS verdict
FROM entries FULL JOIN landed_files USING (out_path)
"""


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that duplicate the content of an earlier file at another path."""
    return audit.duplicate_files(open_table(spark, data_dir, "landed_files"))


DUPLICATE_PAYLOADS_SQL = """
SELECT out_path, first_value(out_path) OVER (PARTITION BY content ORDER BY modified_at, out_path) AS original_path,
       octet_length(content) AS bytes, count(*) OVER (PARTITION BY content) AS copies
FROM landed_files QUALIFY out_path <> original_path
"""


def manifest_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the files and bytes fetched and skipped per source and day."""
    return reports.daily_summary(open_table(spark, data_dir, "ingest_log"))


MANIFEST_DAILY_SUMMARY_SQL = """
SELECT source_id, left(run_ts, 10) AS run_day, count(*) AS calls,
       count(*) FILTER (status = 'OK') AS fetched, count(*) FILTER (status = 'SKIP') AS skipped,
       sum(if(status = 'OK', bytes, 0))::BIGINT AS fetched_bytes,
       sum(if(status = 'SKIP', bytes, 0))::BIGINT AS skipped_bytes,
       count(DISTINCT out_path) AS paths, fetched - count(DISTINCT out_path) FILTER (status = 'OK') AS refetched
FROM ingest_log GROUP BY source_id, run_day
"""


def url_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each URL's content versions with their first-seen and last-seen timestamps."""
    return reports.content_versions(open_table(spark, data_dir, "ingest_log"))


URL_CONTENT_CHANGES_SQL = """
WITH fetches AS (
    SELECT *, checksum IS DISTINCT FROM lag(checksum) OVER (PARTITION BY input_url ORDER BY run_ts, checksum) AS changed
    FROM (SELECT DISTINCT input_url, run_ts, checksum FROM ingest_log WHERE status = 'OK' AND checksum IS NOT NULL)
),
numbered AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY input_url ORDER BY run_ts, checksum)::INTEGER AS version
    FROM fetches
)
SELECT input_url, version, checksum, min(run_ts) AS first_seen, max(run_ts) AS last_seen, count(*) AS fetches
FROM numbered GROUP BY ALL
"""


def filename_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find output paths shared by multiple URLs, where a download was overwritten or skipped as a result."""
    return reports.shared_targets(open_table(spark, data_dir, "ingest_log"))


FILENAME_COLLISIONS_SQL = """
SELECT out_path, count(DISTINCT input_url) AS urls,
       first(input_url ORDER BY run_ts DESC, input_url DESC) FILTER (status = 'OK') AS holder_url,
       greatest(count(DISTINCT input_url) FILTER (status = 'OK') - 1, 0) AS overwritten_urls,
       urls - count(DISTINCT input_url) FILTER (status = 'OK') AS never_fetched_urls
FROM ingest_log GROUP BY out_path HAVING urls > 1
"""


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's latest delivery date, marking sources with no delivery for a week as ``FAIL``."""
    return reports.freshness(open_table(spark, data_dir, "ingest_log"))


SOURCE_FRESHNESS_SQL = f"""
WITH dated AS (SELECT source_id, status, {iso_date("left(run_ts, 10)")} AS d FROM ingest_log WHERE d IS NOT NULL),
deliveries AS (
    SELECT *, d - lag(d) OVER (PARTITION BY source_id ORDER BY d) AS gap
    FROM (SELECT DISTINCT source_id, d FROM dated WHERE status = 'OK')
),
sources AS (
    SELECT source_id, count(d) AS delivery_days, max(d) AS last_day,
           ((SELECT max(d) FROM dated) - max(d))::INTEGER AS days_silent, max(gap)::INTEGER AS longest_gap
    FROM (SELECT DISTINCT source_id FROM dated) LEFT JOIN deliveries USING (source_id) GROUP BY source_id
)
SELECT *, if(days_silent < 7, 'OK', 'FAIL') AS status FROM sources
"""
