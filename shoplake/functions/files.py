"""Column expressions for URLs, raw zone paths and file contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    forall,
    get,
    octet_length,
    sha2,
    size,
    split,
    substring_index,
    when,
)

# Fallback filename for URLs that end in a slash.
DEFAULT_FILENAME = "download.bin"

# Maximum length of a file or directory name on common file systems.
MAX_NAME_BYTES = 255


def url_filename(url: Column) -> Column:
    """Extract everything after the last slash, including the query and fragment, without URL-decoding."""
    name = substring_index(url, "/", -1)
    return when(name == "", DEFAULT_FILENAME).otherwise(name)


def is_safe_name(name: Column) -> Column:
    """Check whether ``name`` is a single valid path segment that cannot escape its parent directory."""
    return ~(
        name.isin("", ".", "..")
        | (octet_length(name) > MAX_NAME_BYTES)
        | name.contains("/")
        | name.contains("\0")
    )


def is_safe_path(path: Column) -> Column:
    """Check whether ``path`` is relative and every segment passes :func:`is_safe_name`."""
    return forall(split(path, "/"), is_safe_name)


def extract_source_from_path(out_path: Column) -> Column:
    """Extract the source from ``files/<source>/...``, or return null if the path has fewer than two slashes."""
    segments = split(out_path, "/")
    return when(size(segments) > 2, get(segments, 1))


def byte_size(content: Column | str) -> Column:
    """Return the size of a payload in bytes."""
    return octet_length(content).cast("bigint")


def checksum(content: Column | str) -> Column:
    """Compute the SHA-256 of a payload as 64 lowercase hex digits."""
    return sha2(content, 256)


def fingerprint(content: Column | str) -> list[Column]:
    """Return the ``bytes`` and ``checksum`` columns that identify a payload in joins and audits."""
    return [byte_size(content).alias("bytes"), checksum(content).alias("checksum")]
