"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from shoplake.llm.archives.arc import read_arc
from shoplake.llm.archives.convert import convert_arc
from shoplake.llm.archives.warc import (
    format_record,
    extract_http_header,
    list_captures,
    read_records,
    read_warc,
)
from tests.support import to_multiset

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\n\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 5\nWARC/1.1\r\n\r\n\xff\0"


def record(version, url, content, date="19991231235958", content_type="text/html"):
    v2_fields = " 200 abc123 - 77 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n".encode(
            "latin-1"
        )
        + content
        + b"\n"
    )


def filedesc_record(version):
    return record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Test\nURL ...\n".encode(),
        content_type="text/plain",
    )


@pytest.fixture
def crawl(tmp_path):
    """Create a directory with an uncompressed ARC v1 file and a gzipped ARC v2 file that share a base name."""
    (tmp_path / "in/later").mkdir(parents=True)
    v1_records = [
        record(1, "http://a.example/s p\xe9", HTTP_HEADER + HEADER_LIKE_PAYLOAD),
        record(1, "http://empty.example/", HTTP_HEADER),
        record(1, "http://empty.example/", HTTP_HEADER),
        record(1, "dns:a.example", HEADER_LIKE_PAYLOAD, content_type="text/dns"),
    ]
    v2_records = [
        record(
            2,
            "http://b.example/",
            HTTP_HEADER.replace(b"\r", b"") + HEADER_LIKE_PAYLOAD,
            date="199701020304",
        ),
        record(2, "http://long.example/", HTTP_HEADER + b"x" * 20_000_000),
    ]
    (tmp_path / "in/old.arc").write_bytes(b"".join([filedesc_record(1), *v1_records]))
    (tmp_path / "in/later/old.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [filedesc_record(2), *v2_records]))
    )
    return str(tmp_path / "in")


def test_parses_headers_using_preceding_filedesc_version():
    parts = [
        filedesc_record(1),
        record(1, "http://a/ b", HEADER_LIKE_PAYLOAD, content_type="text/x; a=1"),
        filedesc_record(2),
    ]
    _, v1, _, v2 = read_arc(io.BytesIO(b"".join(parts) + record(2, "http://c/", b"")))
    assert (v1.fields["url"], v1.fields["content_type"], v1.content) == (
        "http://a/ b",
        "text/x; a=1",
        HEADER_LIKE_PAYLOAD,
    )
    assert "checksum" not in v1.fields
    assert (v2.fields["checksum"], v2.fields["content_type"]) == ("abc123", "text/html")
    assert (v2.position, v2.captured_at) == (3, datetime(1999, 12, 31, 23, 59, 58))


def test_conversion_deduplicates_payloads_and_is_deterministic(spark, crawl, tmp_path):
    report_df = convert_arc(spark, crawl, str(tmp_path / "out"))
    assert to_multiset(report_df.drop("warc_file")) == to_multiset(
        [("old.arc", None, 1, 1, 2, 1), ("later/old.arc.gz", None, 1, 2, 0, 0)]
    )

    records_df = read_warc(spark, str(tmp_path / "out"))
    assert to_multiset(
        list_captures(records_df).select(
            "url", "record_type", "original.url", "original.payload_bytes"
        )
    ) == to_multiset(
        [
            (
                "http://a.example/s%20p%E9",
                "revisit",
                "http://b.example/",
                len(HEADER_LIKE_PAYLOAD),
            ),
            (
                "http://b.example/",
                "response",
                "http://b.example/",
                len(HEADER_LIKE_PAYLOAD),
            ),
            ("http://empty.example/", "response", "http://empty.example/", 0),
            ("http://empty.example/", "revisit", "http://empty.example/", 0),
            ("http://long.example/", "response", "http://long.example/", 20_000_000),
        ]
    )
    digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(HEADER_LIKE_PAYLOAD).digest()).decode()
    )
    same_digest_df = records_df.filter(col("payload_digest") == digest)
    assert to_multiset(
        same_digest_df.select(
            "record_type",
            "date",
            extract_http_header(col("http_head"), "server"),
            "payload",
        )
    ) == to_multiset(
        [
            ("response", "1997-01-02T03:04:00Z", "old", HEADER_LIKE_PAYLOAD),
            ("revisit", "1999-12-31T23:59:58Z", "old", b""),
            ("resource", "1999-12-31T23:59:58Z", None, HEADER_LIKE_PAYLOAD),
        ]
    )
    assert records_df.select("record_id").distinct().count() == 8

    convert_arc(spark, crawl, str(tmp_path / "again"))
    output_dirs = (tmp_path / "out", tmp_path / "again")
    first_run, second_run = (
        {file.name: file.read_bytes() for file in output_dir.iterdir()}
        for output_dir in output_dirs
    )
    assert first_run == second_run and all(
        gzip.decompress(file).startswith(b"WARC/1.1\r\n") for file in first_run.values()
    )


def test_conversion_respects_precedence_and_min_revisit_bytes(spark, crawl, tmp_path):
    convert_arc(
        spark, crawl, str(tmp_path / "out"), precedence=col("url"), min_revisit_bytes=1
    )
    revisits_df = read_warc(spark, str(tmp_path / "out")).filter(
        "record_type = 'revisit'"
    )
    assert [row.url for row in revisits_df.collect()] == ["http://b.example/"]


def test_corrupt_files_are_partially_converted_and_reported(spark, tmp_path):
    valid_arc = filedesc_record(1) + record(1, "ftp://a.example/", b"whole")
    files = {
        "short.arc": valid_arc + record(1, "http://b.example/", HTTP_HEADER)[:-9],
        "header.arc": valid_arc + b"no header here\n",
        "date.arc": valid_arc
        + record(1, "http://b.example/", HTTP_HEADER, date="19991399000000"),
        "torn.arc.gz": gzip.compress(valid_arc) + gzip.compress(valid_arc)[:12],
        "version.arc": filedesc_record(3),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    report = convert_arc(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {
        row.arc_file: row.resource for row in report if row.damage
    } == dict.fromkeys(files, 1) | {"version.arc": 0}


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert convert_arc(spark, str(tmp_path), str(tmp_path / "out")).collect() == []
    assert list_captures(read_warc(spark, str(tmp_path / "out"))).collect() == []


def test_warc_reader_unfolds_headers_and_validates_digest():
    serialized = format_record(
        {"WARC-Type": "resource", "Note": "two\r\n  lines", "Absent": None}, b"block"
    )
    ((fields, block),) = read_records(io.BytesIO(serialized))
    assert (fields["note"], block) == ("two lines", b"block") and "absent" not in fields
    with pytest.raises(ValueError, match="digest"):
        list(read_records(io.BytesIO(serialized.replace(b"block", b"black"))))
