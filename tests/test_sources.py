"""Tests for readers, writers and the journal."""

import base64
import gzip
import itertools
import urllib.error
import urllib.request
import zlib
from datetime import date
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StructType

from shoplake.errors import LakeError, MissingInputError
from shoplake.scratch import (
    CHECKPOINT_SETTING,
    disposable_scratch,
    materialize,
    get_shared_folder,
)
from shoplake.sources.catalog import Database
from shoplake.sources.csv_files import read_csv, write_csv
from shoplake.sources.journal import Journal
from shoplake.sources.keyed import KeyedTable
from shoplake.sources.storage import Storage
from shoplake.sources.tables import JdbcDatabase
from shoplake.sources.trees import read_dated_tree
from shoplake.sources.web import LiveFetcher, Response
from tests.support import SimulatedCrash, to_multiset, list_data_files, local, table

DAYS = [date(2025, 8, day) for day in (1, 2, 3)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    strings = [
        "".join(chars)
        for length in range(1, 4)
        for chars in itertools.product('",\n\r\0 \\#é', repeat=length)
    ]
    df = table(spark, "first string, last string", zip(strings, strings))
    write_csv(df, str(tmp_path))
    assert to_multiset(read_csv(spark, str(tmp_path), df.schema)) == to_multiset(df)


def test_read_csv_rejects_header_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


def test_read_csv_rejects_unclosed_quote(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\n"cut,1\nlost,2\n"whole",3\n')
    with pytest.raises(Exception, match="Unescaped quote"):
        read_csv(spark, str(tmp_path)).collect()


def test_raw_replace_overwrites_requested_days_including_empty_ones(spark, lake):
    raw = lake.raw_orders
    schema = StructType.fromDDL("id int, day date")
    raw.replace(table(spark, schema, enumerate(DAYS)), col("day"), DAYS)
    files_before = list_data_files(raw.path(DAYS[2]))

    raw.replace(
        table(spark, schema, [(7, DAYS[0]), (8, DAYS[2])]), col("day"), DAYS[:2]
    )

    assert to_multiset(
        raw.read(DAYS, schema).select("id", "extract_day")
    ) == to_multiset([(7, DAYS[0]), (2, DAYS[2])])
    assert [file.read_text() for file in list_data_files(raw.path(DAYS[1]))] == [
        "id,day\n"
    ]
    assert list_data_files(raw.path(DAYS[2])) == files_before
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("raw_days")
    ]


def test_raw_read_fails_without_success_marker(spark, lake):
    df = table(spark, "day date", [(DAYS[0],)])
    lake.raw_orders.replace(df, col("day"), DAYS[:1])
    (local(lake.raw_orders.path(DAYS[0])) / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="2025-08-01"):
        lake.raw_orders.read(DAYS[:1], df.schema)


def test_raw_day_is_not_ready_after_interrupted_extract(spark, lake, monkeypatch):
    raw = lake.raw_orders
    monkeypatch.setattr(raw, "_seal", MagicMock(side_effect=SimulatedCrash))
    with pytest.raises(SimulatedCrash):
        raw.replace(table(spark, "day date", zip(DAYS)), col("day"), DAYS)
    assert raw.days() == DAYS
    with pytest.raises(MissingInputError, match="2025-08-01"):
        raw.require_ready(DAYS)


def test_journal_retries_publishing_staged_change_until_first_success(spark, tmp_path):
    publish = MagicMock(side_effect=[SimulatedCrash, None])
    journal = Journal(Storage(spark), str(tmp_path), publish)
    with pytest.raises(SimulatedCrash):
        journal.commit(MagicMock(side_effect=SimulatedCrash), "lost while staging")
    assert not publish.called and not list(tmp_path.iterdir())

    with pytest.raises(SimulatedCrash):
        journal.commit(lambda folder: None, "batch 1")
    restage = MagicMock()
    journal.commit(restage, "batch 1")
    journal.recover()
    first_call, second_call = publish.call_args_list
    assert first_call == second_call and not restage.called


@pytest.fixture
def keyed(spark, tmp_path):
    schema = StructType.fromDDL("id bigint, note string")
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    keyed_table.replace_all(
        table(spark, keyed_table.schema, [(1, "old"), (2, "old"), (11, "old")])
    )
    return keyed_table


def test_merge_upserts_by_key(spark, keyed):
    files_before = list_data_files(keyed.path)
    keyed.merge(table(spark, keyed.schema, [(2, None), (25, "new")]))
    assert to_multiset(keyed.read()) == to_multiset(
        [(1, "old"), (2, None), (11, "old"), (25, "new")]
    )
    assert files_before < list_data_files(keyed.path)


def test_merge_writes_scale_with_batch_size_not_table_size(spark, keyed):
    keyed.replace_all(spark.range(200_000).withColumn("note", lit("old")))
    expected, seen_files, rows_written = {}, list_data_files(keyed.path), 0
    for batch in range(12):
        changes = {key: f"batch {batch}" for key in range(batch % 3, 200_000, 20_000)}
        keyed.merge(table(spark, keyed.schema, changes.items()))
        rows_written += sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(keyed.path) - seen_files
        )
        expected, seen_files = expected | changes, seen_files | list_data_files(
            keyed.path
        )
    assert rows_written < 3 * 120 and len(list(local(keyed.path).iterdir())) < 8
    assert keyed.read().count() == 200_000 and to_multiset(
        keyed.read().filter("note <> 'old'")
    ) == to_multiset(expected.items())


def test_keyed_table_rejects_unknown_directory_layout(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "bucket=0"))
    with pytest.raises(LakeError, match="not a run"):
        KeyedTable(spark, str(tmp_path), spark.range(1).schema, ["id"]).read()


def test_failed_merge_leaves_table_unchanged(spark, keyed):
    before = to_multiset(keyed.read())
    error_expr = raise_error("made to fail").cast("string")
    with pytest.raises(Exception, match="made to fail"):
        keyed.merge(keyed.read().withColumn("note", error_expr))
    assert to_multiset(keyed.read()) == before


def test_table_is_fully_overwritten_and_readable_without_catalog_entry(spark, lake):
    warehouse = lake.warehouse
    warehouse.replace_table(
        "numbers", table(spark, "n int, part int", [(1, 1), (2, 2)]), ["part"]
    )
    warehouse.replace_table(
        "numbers", table(spark, "n int, part int", [(3, 2)]), ["part"]
    )
    assert to_multiset(
        spark.sql(f"SELECT * FROM {lake.database}.numbers")
    ) == to_multiset([(3, 2)])
    assert to_multiset(
        Database(spark, "never_registered", warehouse.location).table("numbers")
    ) == to_multiset([(3, 2)])
    with pytest.raises(MissingInputError):
        warehouse.table("absent")
    with pytest.raises(ValueError):
        warehouse.table("../numbers")


def test_read_dated_tree_handles_mixed_layouts_and_non_parquet_files(spark, tmp_path):
    for i, folder in enumerate(["2024/12/3", "year=2025/month=01/day=09", "loose"]):
        table(spark, "n int", [(i,)]).write.parquet(str(tmp_path / folder))
    (tmp_path / "2024/12/3/notes.txt").write_text("not Parquet")
    expected = [(0, 2024, 12, 3), (1, 2025, 1, 9), (2, None, None, None)]
    assert to_multiset(read_dated_tree(spark, str(tmp_path))) == to_multiset(expected)
    with pytest.raises(MissingInputError):
        read_dated_tree(spark, str(tmp_path / "absent"))


def test_raw_zone_rejects_path_traversal(spark, lake, tmp_path):
    with pytest.raises(PySparkException, match="not a path inside the raw zone"):
        lake.raw_zone.write(
            table(
                spark,
                "out_path string, content binary",
                [("files/../../escaped", b"x")],
            )
        )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_urls_are_fetched_on_executors(spark, tmp_path):
    (tmp_path / "süd a.bin").write_bytes(b"\x00\xff")
    urls = table(
        spark,
        "url string",
        [(f"file://{tmp_path}/{name}",) for name in ("süd a.bin", "absent")] + [("[",)],
    )
    responses = (
        LiveFetcher(schemes=("file",)).fetch(urls).select("outcome", "body", "bytes")
    )
    assert to_multiset(responses) == to_multiset(
        [("ok", b"\x00\xff", 2), *[("unreachable", None, None)] * 2]
    )
    assert to_multiset(LiveFetcher().fetch(urls).select("outcome")) == to_multiset(
        [("unreachable",)] * 3
    )


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (urllib.error.HTTPError("", 404, "", {}, None), (404, "http_error", None)),
        (urllib.error.URLError(TimeoutError()), (None, "timeout", None)),
        (TimeoutError(), (None, "timeout", None)),
        (ConnectionResetError(), (None, "unreachable", None)),
    ],
)
def test_network_errors_map_to_outcomes(monkeypatch, error, expected):
    mock_urlopen = MagicMock(side_effect=error)
    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert LiveFetcher().get("https://feeds.example/a b") == Response(*expected)
    (((request,), kwargs),) = mock_urlopen.call_args_list
    assert (request.full_url, kwargs) == (
        "https://feeds.example/a%20b",
        {"timeout": 30},
    )


def mock_response(monkeypatch, encoding, body):
    mock_urlopen = MagicMock()
    response = mock_urlopen.return_value.__enter__.return_value
    response.status, response.headers, response.read.return_value = (
        200,
        {"Content-Encoding": encoding},
        body,
    )
    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    return mock_urlopen


def test_credentials_do_not_leak_across_requests(monkeypatch):
    mock_urlopen = mock_response(monkeypatch, None, b"")
    fetcher = LiveFetcher()
    # These are dummy credentials.
    fetcher.get("https://me:p%40ss@feeds.example/a@b")
    fetcher.get("https://feeds.example/a@b")
    auth_request, anonymous_request = (
        call.args[0] for call in mock_urlopen.call_args_list
    )
    assert (
        auth_request.full_url
        == anonymous_request.full_url
        == "https://feeds.example/a@b"
    )
    assert (
        auth_request.unredirected_hdrs["Authorization"]
        == f"Basic {base64.b64encode(b'me:p@ss').decode()}"
    )
    assert not auth_request.headers and not anonymous_request.has_header(
        "Authorization"
    )


GZIPPED_BODY = gzip.compress(b"body", mtime=0)


@pytest.mark.parametrize(
    ("encoding", "sent", "landed"),
    [
        ("GZIP", GZIPPED_BODY, b"body"),
        ("deflate", zlib.compress(b"body")[2:-4], b"body"),
        ("gzip, deflate", zlib.compress(GZIPPED_BODY), b"body"),
        (None, GZIPPED_BODY, GZIPPED_BODY),
        ("gzip", GZIPPED_BODY[:-9], None),
        ("br", b"body", None),
    ],
)
def test_only_declared_content_encodings_are_decoded(
    monkeypatch, encoding, sent, landed
):
    mock_response(monkeypatch, encoding, sent)
    response = LiveFetcher().get("https://feeds.example/a.gz")
    assert (response.outcome, response.body) == (
        "ok" if landed else "undecodable",
        landed,
    )


def test_jdbc_read_is_partitioned_by_key_range():
    session = MagicMock()
    session.read.jdbc.return_value.first.return_value = (5, 900)
    JdbcDatabase(session, "jdbc:example", {"orders": "order_id"}, connections=4).table(
        "orders"
    )
    assert session.read.jdbc.call_args.args == (
        "jdbc:example",
        "orders",
        "order_id",
        5,
        901,
        4,
    )


def test_materialize_writes_to_shared_folder(spark):
    folder = Storage(spark).qualify(get_shared_folder(spark))
    assert all(
        local(file).is_relative_to(local(folder))
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_disposable_scratch_deletes_only_its_own_tables(spark):
    with disposable_scratch(spark):
        files = materialize(spark.range(3)).inputFiles()
    assert files and not any(local(file).exists() for file in files)
    assert materialize(spark.range(3)).count() == 3


def test_shared_folder_must_be_configured_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(LakeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session)
