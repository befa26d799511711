"""Reader for the ARC format, versions 1 and 2.

Each record is a header line ending in the content length, followed by that many bytes of content.
The content of a ``filedesc:`` record starts with the format version used by subsequent headers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

FILE_DESCRIPTION_PREFIX = "filedesc:"
MAX_HEADER_BYTES = 1 << 24

# Header line fields. Older crawlers left spaces in URLs and content types, and omitted seconds from dates.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<content_type>.*)"
)
_V2_FIELDS_PATTERN = r"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<filename>\S+)"
HEADER_PATTERNS = {
    b"1": rf"{_COMMON_FIELDS_PATTERN} (?P<length>\d+)",
    b"2": rf"{_COMMON_FIELDS_PATTERN} {_V2_FIELDS_PATTERN} (?P<length>\d+)",
}


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record with its zero-based ``position``, Latin-1 decoded header ``fields`` and raw ``content``."""

    position: int
    fields: dict[str, str]
    captured_at: datetime
    content: bytes


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from an uncompressed stream of one or more ARC files. Raise ``ValueError`` on corrupt input."""
    version, position = None, 0
    while header := stream.readline(MAX_HEADER_BYTES):
        line = header.rstrip(b"\r\n").decode("latin-1")
        if not line:
            continue
        # A file description's version is unknown until its content is read, so get its length with the v1 pattern.
        is_file_description = line.startswith(FILE_DESCRIPTION_PREFIX)
        fields = _parse_header(line, b"1" if is_file_description else version, position)
        content = read_exactly(stream, int(fields["length"]))
        if is_file_description:
            version = content.partition(b" ")[0]
            fields = _parse_header(line, version, position)
        digits = fields["date"].ljust(14, "0")
        captured_at = datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
        yield ArcRecord(position, fields, captured_at, content)
        position += 1


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length cannot cause an oversized allocation."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, 1 << 24))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError(
            f"the file ends {remaining} bytes short of a record's declared length"
        )
    return b"".join(chunks)


def _parse_header(line: str, version: bytes | None, position: int) -> dict[str, str]:
    if version not in HEADER_PATTERNS:
        raise ValueError("no description of an ARC file of version 1 or 2")
    parsed = re.fullmatch(HEADER_PATTERNS[version], line, re.ASCII)
    if not parsed:
        raise ValueError(
            f"record {position} has no version {version.decode()} header line"
        )
    return parsed.groupdict()
