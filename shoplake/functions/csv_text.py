"""Expressions for validating and parsing RFC 4180 CSV in string columns.

``from_csv`` requires a schema up front and silently repairs bad quoting, so it can neither read
files with an unknown schema nor flag malformed lines. These expressions do both. All quantifiers
are possessive, so matching takes linear time and constant stack space for any input length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

from shoplake.functions.columns import matches

FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
# Some tools write unquoted fields that contain a quote, e.g. 5" disk
_LENIENT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
_DOCUMENT_PATTERN = rf"{_RECORD_PATTERN}(?:\r?\n{_RECORD_PATTERN})*+"
_LOGICAL_LINE_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'

BYTE_ORDER_MARK = "\ufeff"


def is_record(text: Column) -> Column:
    """Check whether ``text`` is exactly one record, with no stray or unclosed quotes or unquoted line breaks."""
    return matches(text, _RECORD_PATTERN)


def is_lenient_record(text: Column) -> Column:
    """Like :func:`is_record`, but allow quotes inside unquoted fields."""
    return matches(text, rf"{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+")


def is_document(text: Column) -> Column:
    """Check whether ``text`` consists of records separated by LF or CRLF, with an optional trailing newline."""
    return matches(text, _DOCUMENT_PATTERN)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte order mark from ``text``, if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def extract_first_record(document: Column) -> Column:
    """Return the first record of a valid document, or null if it has only empty lines."""
    return regexp_substr(document, lit(_LOGICAL_LINE_PATTERN))


def split_records(document: Column) -> Column:
    """Split a valid document into records, skipping empty lines and preserving quoted line breaks."""
    return regexp_extract_all(document, lit(_LOGICAL_LINE_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a strict or lenient record into fields and unquote them."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_LENIENT_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
