"""Convert a collection of ARC files to WARC with payload deduplication.

The first pass indexes every capture by payload digest, and Spark selects one original per digest.
The second pass streams each ARC file into one WARC file, writing duplicate captures as revisit
records. Only the index is shuffled, never the payloads.

ARC has no record IDs, types or digests, so they are derived deterministically from the records.
Converting the same files again, for example on a task retry, produces byte-identical output.
"""

from __future__ import annotations

import gzip
import string
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake.llm.archives.arc import FILE_DESCRIPTION_PREFIX, ArcRecord, read_arc
from shoplake.llm.archives.warc import (
    format_record,
    iter_record_batches,
    open_archive,
    format_sha1_digest,
    split_http_response,
)
from shoplake.llm.frames import nulls_last_sort_key, store
from shoplake.llm.task_files import list_files, create_output_folder, publish_file
from shoplake.operators.joins import with_group_totals
from shoplake.sources.storage import Storage
from shoplake.tasks import Batches, map_batches, iter_rows

# Constants defined by the WARC 1.1 standard.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
# Placeholders that ARC writers use for missing values.
MISSING_VALUE_MARKERS = ("", "-", "0.0.0.0", "no-type")

CAPTURE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
RECORD_TYPES = ("warcinfo", "response", "revisit", "resource")
REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("arc_file", "warc_file", "damage"), pa.string())
    | dict.fromkeys(RECORD_TYPES, pa.int64())
)


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> DataFrame:
    """Convert the ``.arc`` and ``.arc.gz`` files under ``source`` to WARC in ``target``, a new or empty folder.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    first remains a response and the rest become revisit records. Empty payloads are treated like
    any other. ``precedence`` is a sort expression over the ``CAPTURE_SCHEMA`` columns and defaults
    to the capture date. Nulls sort last, and ties, including duplicate records, are broken by file
    and position. Non-HTTP content becomes a resource record, and a file description becomes a
    warcinfo record.

    Returns one row per file with record counts by type. A corrupt file is converted up to the
    first error, which is reported in ``damage``. A folder with no archives returns no rows.
    """
    root, target = Storage(spark).qualify(source), create_output_folder(spark, target)
    files_df = list_files(spark, source, "*.{arc,arc.gz}")

    def index_captures(batches: Batches) -> Batches:
        paths = (file["path"] for file in iter_rows(batches))
        return iter_record_batches(
            (capture for path in paths for capture in ArcFile(root, path).captures()),
            CAPTURE_SCHEMA,
        )

    def convert_files(batches: Batches) -> Batches:
        rows_by_path = groupby(iter_rows(batches), key=itemgetter("path"))
        return iter_record_batches(
            (
                ArcFile(root, path).write_warc(target, rows, compression_level)
                for path, rows in rows_by_path
            ),
            REPORT_SCHEMA,
        )

    captures_df = map_batches(
        files_df, index_captures, from_arrow_schema(CAPTURE_SCHEMA)
    )
    eligible_df = captures_df.where(col("payload_bytes") >= min_revisit_bytes)
    revisits_df = _find_revisits(
        eligible_df, col("date") if precedence is None else precedence
    )
    # Add a sentinel row per file (null position, sorted last) so files with no revisits are still converted.
    partitioned_df = revisits_df.unionByName(
        files_df, allowMissingColumns=True
    ).repartition(max(files_df.count(), 1), "path")
    sorted_df = partitioned_df.sortWithinPartitions("path", asc_nulls_last("position"))
    return store(
        map_batches(sorted_df, convert_files, from_arrow_schema(REPORT_SCHEMA))
    )


def _find_revisits(captures_df: DataFrame, precedence: Column) -> DataFrame:
    """Return the ``path``, ``position`` and ``original`` of each capture that duplicates an earlier payload."""
    candidate = struct(
        nulls_last_sort_key(precedence).alias("rank"),
        "path",
        "position",
        "record_id",
        "url",
        "date",
    )
    candidates_df = store(
        captures_df.select("payload_digest", "record_id", candidate.alias("claim"))
    )
    with_original_df = with_group_totals(
        candidates_df, ["payload_digest"], "record_id", original=(F.min, col("claim"))
    )
    duplicates_df = with_original_df.where(
        col("record_id") != col("original.record_id")
    )
    return duplicates_df.select("claim.path", "claim.position", "original")


class ArcFile:
    """Streams a single ARC file as WARC records within a Spark task."""

    def __init__(self, root: str, path: str) -> None:
        self.path = path
        self.name = path.removeprefix(f"{root.rstrip('/')}/")
        self.damage: str | None = None

    def captures(self) -> Iterator[dict]:
        """Yield a ``CAPTURE_SCHEMA`` row for each HTTP response."""
        for position, fields, http_head, payload in self._records():
            if http_head:
                yield {
                    "path": self.path,
                    "position": position,
                    "record_id": fields["WARC-Record-ID"],
                    "url": fields["WARC-Target-URI"],
                    "date": fields["WARC-Date"],
                    "http_head": http_head.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": fields["WARC-Payload-Digest"],
                }

    def write_warc(
        self, folder: str, revisits: Iterator[dict], compression_level: int
    ) -> dict:
        """Write the WARC file, one gzip member per record, and return a ``REPORT_SCHEMA`` row.

        ``revisits`` must be sorted by position and end with a sentinel row whose position is null.
        """
        stem = self.name.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
        warc_name = (
            f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, self.name).hex[:16]}.warc.gz"
        )
        record_counts = Counter(dict.fromkeys(RECORD_TYPES, 0))
        revisit = next(revisits)
        with publish_file(folder, warc_name) as stream:
            for position, fields, http_head, payload in self._records():
                if position == revisit["position"]:
                    fields, payload = (
                        fields | _build_revisit_fields(revisit["original"]),
                        b"",
                    )
                    revisit = next(revisits)
                stream.write(
                    gzip.compress(
                        format_record(fields, http_head + payload),
                        compression_level,
                        mtime=0,
                    )
                )
                record_counts[fields["WARC-Type"]] += 1
        return {
            "arc_file": self.name,
            "warc_file": warc_name,
            "damage": self.damage,
            **record_counts,
        }

    def _records(self) -> Iterator[tuple[int, dict, bytes, bytes]]:
        """Yield each record's position, WARC fields, HTTP head and payload, stopping at the first corrupt record."""
        with open_archive(self.path) as stream:
            try:
                for record in read_arc(stream):
                    http_head, payload = split_http_response(record.content)
                    yield record.position, self._fields(
                        record, http_head, payload
                    ), http_head, payload
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                self.damage = str(error)

    def _fields(
        self, record: ArcRecord, http_head: bytes, payload: bytes
    ) -> dict[str, str | None]:
        present_fields = {
            name: value
            for name, value in record.fields.items()
            if value not in MISSING_VALUE_MARKERS
        }
        url = _percent_encode_url(record.fields["url"])
        date = f"{record.captured_at.isoformat()}Z"
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{self.name} {record.position} {date} {url}"
        )
        common_fields = {"WARC-Record-ID": f"<{record_id.urn}>", "WARC-Date": date}
        if url.startswith(FILE_DESCRIPTION_PREFIX):
            return {
                "WARC-Type": "warcinfo",
                **common_fields,
                "Content-Type": "text/plain",
            }
        return {
            "WARC-Type": "response" if http_head else "resource",
            **common_fields,
            "WARC-Target-URI": url,
            "WARC-IP-Address": present_fields.get("ip"),
            "WARC-Payload-Digest": format_sha1_digest(payload),
            "Content-Type": (
                HTTP_RESPONSE_CONTENT_TYPE
                if http_head
                else " ".join(present_fields.get("content_type", "").split())
            ),
            **{
                f"ARC-{name.title()}": present_fields.get(name)
                for name in ("status", "checksum", "location")
            },
        }


def _build_revisit_fields(original: dict) -> dict[str, str]:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }


def _percent_encode_url(url: str) -> str:
    """Percent-encode bytes that are not allowed in a URI."""
    return quote(url, safe=string.punctuation, encoding="latin-1")
