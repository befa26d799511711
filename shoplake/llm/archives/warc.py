"""Parse and serialize WARC 1.1 (ISO 28500) records, and read WARC files into a DataFrame."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake.llm.archives.arc import MAX_HEADER_BYTES, read_exactly
from shoplake.llm.frames import alias_columns, store
from shoplake.llm.task_files import list_files, open_file
from shoplake.operators.joins import with_group_totals
from shoplake.tasks import Batches, map_batches, iter_rows

GZIP_MAGIC = b"\x1f\x8b"
MAX_BATCH_ROWS = 2_000
MAX_BATCH_BYTES = 8 << 20

WARC_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
# Maps output columns to the WARC header fields they are read from.
_COLUMN_TO_WARC_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the WARC files under ``folder`` into one ``WARC_RECORD_SCHEMA`` row per record.

    Each task streams whole files. ``http_head`` holds the status line and headers of an HTTP
    response, and ``payload`` holds the raw body as sent. A truncated record or a SHA-1 digest
    mismatch raises an error.
    """

    def parse_files(batches: Batches) -> Iterator[dict]:
        for path in (file["path"] for file in iter_rows(batches)):
            with open_archive(path) as stream:
                for fields, block in read_records(stream):
                    is_http = fields.get("content-type", "").startswith(
                        "application/http"
                    )
                    http_head, payload = (
                        split_http_response(block) if is_http else (b"", block)
                    )
                    row = {
                        column: fields.get(field)
                        for column, field in _COLUMN_TO_WARC_HEADER.items()
                    }
                    yield row | {
                        "path": path,
                        "http_head": http_head.decode("latin-1"),
                        "payload": payload,
                    }

    files_df = list_files(spark, folder, "*.{warc,warc.gz}")
    return map_batches(
        files_df,
        lambda batches: iter_record_batches(parse_files(batches), WARC_RECORD_SCHEMA),
        from_arrow_schema(WARC_RECORD_SCHEMA),
    )


def list_captures(records_df: DataFrame) -> DataFrame:
    """Return response and revisit records without payloads, each linked to its ``original`` response.

    ``original`` is a struct of that response's ``url``, ``http_head`` and ``payload_bytes``. A response
    is its own original. ``original`` is null for a revisit whose target is not in ``records_df``.
    """
    metadata = struct(
        "url", "http_head", length("payload").cast("long").alias("payload_bytes")
    )
    lookup_columns = alias_columns(
        holder=coalesce("refers_to", "record_id"),
        own=when(col("record_type") == "response", metadata),
    )
    is_capture = col("record_type").isin("response", "revisit")
    captures_df = store(
        records_df.where(is_capture).select("*", *lookup_columns).drop("payload")
    )
    return with_group_totals(
        captures_df, ["holder"], "record_id", original=(F.max, col("own"))
    ).drop("holder", "own")


def extract_http_header(http_head: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if missing or empty."""
    return nullif(
        regexp_extract(http_head, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in the WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head (including the blank line) and payload. Non-HTTP blocks get an empty head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = re.search(rb"\n\r?\n", block)
    head_end = blank_line.end() if blank_line else len(block)
    return block[:head_end], block[head_end:]


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block digest and content length."""
    fields = fields | {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value
    )
    return b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and block of each record in an uncompressed stream."""
    while version_line := stream.readline(MAX_HEADER_BYTES):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version line")
        fields = _read_fields(stream)
        block = read_exactly(stream, int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        if re.fullmatch(
            "sha1:[A-Z2-7]{32}", expected_digest
        ) and expected_digest != format_sha1_digest(block):
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a plain or multi-member gzip file as an uncompressed binary stream."""
    with open_file(path) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(GZIP_MAGIC)
            else stream
        )


def iter_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Group rows into Arrow record batches, flushing at the row count or payload size limit."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row.get("payload", b""))
        if len(buffered_rows) >= MAX_BATCH_ROWS or buffered_bytes >= MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    lines: list[str] = []
    while (
        line := stream.readline(MAX_HEADER_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        lines.append(
            f"{lines.pop()} {line.lstrip()}" if lines and line[0] in " \t" else line
        )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
