"""Tests for file ingestion: request ordering, failure handling, crash recovery and repair."""

import hashlib
import random
from dataclasses import dataclass, field
from datetime import date, datetime
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import count, spark_partition_id

from shoplake.errors import IngestionError
from shoplake.ingest.audit import verify_files
from shoplake.ingest.landing import Ingestion
from shoplake.ingest.repair import repair
from shoplake.schemas import MANIFEST, REQUESTS
from shoplake.sources.manifest import Manifest
from shoplake.sources.raw_zone import distribute_payloads
from shoplake.sources.web import LiveFetcher, RecordedFetcher
from shoplake.streaming.files import FileIngest
from tests.support import SimulatedCrash, to_multiset, list_data_files, local, table

DAY = date(2025, 8, 25)
FOLDER = f"files/feed/{DAY}"


@dataclass
class CountingFetcher:
    """Replay recorded responses and track each fetch. Like the live fetcher, it exposes nothing without a fetch."""

    recording: RecordedFetcher
    fetched: list = field(default_factory=list)
    passes: int = 0

    def fetch(self, urls):
        return self._noted(self.recording.fetch(urls))

    def fetch_in_turn(self, requests):
        return self._noted(self.recording.fetch_in_turn(requests))

    def _noted(self, responses):
        self.passes += 1
        self.fetched += [row.url for row in responses.select("url").collect()]
        return responses


def make_fetcher(spark, bodies):
    schema = "url string, http_status int, wait_ms int, body binary"
    return CountingFetcher(
        RecordedFetcher(
            table(spark, schema, [(url, 200, 5, body) for url, body in bodies.items()])
        )
    )


def make_requests(spark, calls):
    """Build a requests DataFrame from ``(url, force)`` pairs, preserving their order."""
    rows = [
        (n, datetime(2025, 8, 25, 13, 45), url, "feed", None, force)
        for n, (url, force) in enumerate(calls)
    ]
    return table(spark, REQUESTS, rows)


def stored(lake):
    root = local(lake.raw_zone.root)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_ingest_url_skips_existing_file_unless_forced(lake, tmp_path):
    source = tmp_path / "rates.csv"
    ingestion = Ingestion(lake, LiveFetcher(schemes=("file",)))
    source.write_bytes(b"old")
    assert ingestion.ingest_url(source.as_uri(), "feed", DAY) == f"{FOLDER}/rates.csv"
    source.write_bytes(b"newer")
    ingestion.ingest_url(source.as_uri(), "feed", DAY)
    assert stored(lake) == {f"{FOLDER}/rates.csv": b"old"}
    ingestion.ingest_url(source.as_uri(), "feed", DAY, force=True)

    assert stored(lake) == {f"{FOLDER}/rates.csv": b"newer"}
    assert to_multiset(
        lake.manifest.read().select(
            "source_type", "rows", "bytes", "checksum", "status", "note"
        )
    ) == to_multiset(
        [
            ("http-file", None, 3, hashlib.sha256(b"old").hexdigest(), "OK", None),
            ("http-file", None, 3, None, "SKIP", "already exists"),
            ("http-file", None, 5, hashlib.sha256(b"newer").hexdigest(), "OK", None),
        ]
    )
    assert {
        file.read_text().splitlines()[0] for file in list_data_files(lake.manifest.root)
    } == {",".join(MANIFEST.names)}


@pytest.mark.parametrize("seed", range(3))
def test_batch_ingestion_matches_sequential_calls_without_extra_fetches(
    spark, lake, seed
):
    rng = random.Random(seed)
    urls = [f"https://{host}.example/{name}" for host in range(8) for name in "abcdef"]
    bodies = {url: b"x" * i for i, url in enumerate(urls) if rng.random() < 0.4}
    calls = [(rng.choice(urls), rng.random() < 0.1) for _ in range(90)]
    expected_files = {f"{FOLDER}/a": b"there before"}
    lake.raw_zone.write(
        table(spark, "out_path string, content binary", expected_files.items())
    )

    expected_outcomes, expected_urls = [], set()
    for request_id, (url, force) in enumerate(calls):
        path = f"{FOLDER}/{url[-1]}"
        if path in expected_files and not force:
            expected_outcomes.append((request_id, "SKIP", len(expected_files[path])))
            continue
        expected_urls.add(url)
        if url in bodies:
            expected_files[path] = bodies[url]
        expected_outcomes.append(
            (request_id, "OK", len(bodies[url]))
            if url in bodies
            else (request_id, "FAILED", None)
        )

    ingestion = Ingestion(lake, make_fetcher(spark, bodies))
    outcomes = ingestion.outcomes(ingestion.run(make_requests(spark, calls)))
    assert to_multiset(outcomes.select("request_id", "status", "bytes")) == to_multiset(
        expected_outcomes
    )
    assert stored(lake) == expected_files
    assert sorted(ingestion.web.fetched) == sorted(expected_urls)


def test_many_unreachable_urls_take_only_two_fetch_passes(spark, lake):
    unreachable_urls = [f"dead{i}/a" for i in range(200)]
    ingestion = Ingestion(lake, make_fetcher(spark, {"live/a": b"1", "spare/a": b"2"}))
    ingestion.run(
        make_requests(
            spark, [(url, False) for url in [*unreachable_urls, "live/a", "spare/a"]]
        )
    )
    assert ingestion.web.passes == 2 and sorted(ingestion.web.fetched) == sorted(
        [*unreachable_urls, "live/a"]
    )
    assert stored(lake) == {f"{FOLDER}/a": b"1"}


def test_sequential_fetch_stops_at_first_success_per_queue(spark, tmp_path):
    for name in "bc":
        (tmp_path / name).write_text(name)
    queues = {"first": "xybc", "hopeless": "zz"}
    requests = [
        (queue, position, (tmp_path / name).as_uri())
        for queue in queues
        for position, name in enumerate(queues[queue])
    ]
    responses = LiveFetcher(schemes=("file",)).fetch_in_turn(
        table(spark, "queue string, turn int, url string", requests[::-1])
    )
    assert sorted((row.url[-1], row.body) for row in responses.collect()) == [
        ("b", b"b"),
        *zip("xyz", [None] * 3),
    ]


def test_hot_payload_targets_are_split_across_tasks_before_join(spark, lake):
    payloads = table(
        spark,
        "checksum string, content binary",
        [("hot", b"1"), ("cold", b""), ("unused", b"3")],
    )
    target_rows = [("cold", "cold"), *(("hot", f"hot/{i}") for i in range(600))]
    targets = table(spark, "checksum string, out_path string", target_rows)

    distributed_df = (
        distribute_payloads(payloads, targets)
        .withColumn("task", spark_partition_id())
        .filter("checksum = 'hot'")
    )
    copies_per_task = distributed_df.groupBy("task").agg(count("content")).collect()
    assert len(copies_per_task) == min(10, spark.sparkContext.defaultParallelism) and {
        copies for _, copies in copies_per_task
    } == {1}
    lake.raw_zone.write_copies(payloads, targets)
    assert stored(lake) == {
        path: b"1" if checksum == "hot" else b"" for checksum, path in target_rows
    }


def test_failed_requests_raise_after_successes_are_recorded(spark, lake):
    ingestion = Ingestion(lake, make_fetcher(spark, {"x/good": b"", "x/..": b"escape"}))
    with pytest.raises(
        IngestionError,
        match=r"2 request.*x/dead \(unreachable\); x/\.\. \(unsafe_target\)",
    ):
        ingestion.ingest(
            make_requests(spark, [("x/dead", False), ("x/good", False), ("x/..", True)])
        )
    assert stored(lake) == {f"{FOLDER}/good": b""}
    assert to_multiset(
        lake.manifest.read().select("input_url", "status")
    ) == to_multiset([("x/good", "OK")])


def test_target_path_conflict_fails_only_that_request(spark, lake):
    conflicting_files = {f"{FOLDER}/taken/inner": b"", "files/flat": b""}
    lake.raw_zone.write(
        table(spark, "out_path string, content binary", conflicting_files.items())
    )
    ingestion = Ingestion(lake, make_fetcher(spark, {"x/taken": b"1"}))
    for source in ("feed", "flat"):
        with pytest.raises(IngestionError, match="unsafe_target"):
            ingestion.ingest_url("x/taken", source, DAY)
    assert stored(lake) == conflicting_files and not ingestion.web.fetched
    expected = [
        (f"files/{source}/{DAY}/taken", 0, 0, 1, None, None)
        for source in ("feed", "flat")
    ]
    assert to_multiset(FileIngest(ingestion).read()) == to_multiset(expected)


def test_rerun_after_crash_backfills_manifest_without_refetching(
    spark, lake, monkeypatch
):
    ingestion = Ingestion(lake, make_fetcher(spark, {"x/a": b"1", "x/b": b"22"}))
    requests = make_requests(spark, [("x/a", False), ("x/b", False)])
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Manifest, "append", MagicMock(side_effect=SimulatedCrash))
        ingestion.run(requests)
    assert len(stored(lake)) == 2 and lake.manifest.read().isEmpty()

    ingestion.run(requests)

    assert sorted(ingestion.web.fetched) == ["x/a", "x/b"]
    assert to_multiset(lake.manifest.read().select("status")) == {
        ("OK",): 2,
        ("SKIP",): 2,
    }
    assert to_multiset(
        verify_files(lake.manifest.read(), lake.raw_zone.read()).select("verdict")
    ) == {("ok",): 2}


def test_run_is_idempotent_for_same_run_id(spark, lake):
    ingestion = Ingestion(lake, make_fetcher(spark, {"x/a": b"1"}))
    for _ in range(2):
        ingestion.run(make_requests(spark, [("x/a", True)]), "nightly")
    assert lake.manifest.read().count() == len(ingestion.web.fetched) == 1


def test_repair_restores_only_missing_and_corrupt_files(spark, lake):
    bodies = {f"x/{name}": name.encode() for name in ("sound", "lost", "damaged")}
    ingestion = Ingestion(lake, make_fetcher(spark, bodies))
    ingestion.run(make_requests(spark, [(url, False) for url in bodies]))
    original_files = stored(lake)
    folder = local(lake.raw_zone.root) / FOLDER
    (folder / "lost").unlink()
    (folder / "damaged").write_bytes(b"DAMAGED")
    original_mtime = (folder / "sound").stat().st_mtime_ns

    report = repair(ingestion).select("input_url", "problem", "repaired")

    assert to_multiset(report) == to_multiset(
        [("x/lost", "missing", True), ("x/damaged", "damaged", True)]
    )
    assert (
        stored(lake) == original_files
        and (folder / "sound").stat().st_mtime_ns == original_mtime
    )
    assert lake.manifest.read().count() == 5 and repair(ingestion).isEmpty()


def test_repair_rejects_path_traversal_in_manifest(spark, lake, tmp_path):
    manifest_df = table(
        spark,
        MANIFEST,
        [("2025", "http-file", "s", "x/a", "../../escaped", None, 1, None, "OK", None)],
    )
    assert (
        not repair(Ingestion(lake, make_fetcher(spark, {"x/a": b"1"})), manifest_df)
        .first()
        .repaired
    )
    assert not list(tmp_path.rglob("escaped"))
