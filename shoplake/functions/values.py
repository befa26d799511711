"""Strict parsing of strings into typed values.

Spark's casts are too permissive for data validation: they accept ``3d`` and ``NaN`` as doubles and
``2025`` as a date. These parsers return null unless the text exactly matches the expected format.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, get, lit, nullif, raise_error, when
from pyspark.sql.types import DataType

from shoplake.days import DAY_PATTERN
from shoplake.functions.columns import matches

INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# For manually entered numbers: allows surrounding spaces, a plus sign, and a leading or trailing decimal point.
LENIENT_NUMBER_PATTERN = (
    r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
)

# Field values treated as missing in external CSV files.
MISSING_MARKERS = ("", "NA")

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")


def as_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def as_number(text: Column, pattern: str = NUMBER_PATTERN) -> Column:
    """Parse a decimal number with an optional exponent as a finite double."""
    value = when(matches(text, pattern), text).try_cast("double")
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def parse_lenient_number(text: Column, strict: bool = False) -> Column:
    """Parse a manually entered number. With ``strict``, invalid text fails the job instead of returning null."""
    value = as_number(text, LENIENT_NUMBER_PATTERN)
    parse_error = when(text.isNotNull(), raise_error(concat(lit("no number: "), text)))
    return coalesce(value, parse_error) if strict else value


def as_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date in the years 0001 to 9999."""
    return when(matches(text, f"(?!0000){DAY_PATTERN}"), text.try_cast("date"))


def cast_to_type(text: Column, type_name: str) -> Column:
    """Convert to ``bigint``, ``double`` or ``date``; ``string`` returns the text unchanged."""
    parsers = {
        "bigint": as_integer,
        "double": as_number,
        "date": as_date,
        "string": lambda x: x,
    }
    if type_name not in parsers:
        raise ValueError(
            f"text can be read as {', '.join(parsers)}, but not as {type_name}"
        )
    return parsers[type_name](text)


def is_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Check whether a field is a missing-value marker."""
    return text.isin(*markers)


def nullify_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null."""
    return when(~is_missing(text, markers), text)


def type_rank(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits a field, or null if it is missing.

    A column's type is determined by its highest rank, so inference is a simple ``max`` aggregation.
    """
    rank = (
        when(as_integer(text).isNotNull(), 0)
        .when(as_number(text).isNotNull(), 1)
        .otherwise(2)
    )
    return when(~is_missing(text, markers), rank)


def inferred_type(rank: int | None) -> DataType:
    """Return the type for a column's highest :func:`type_rank`, defaulting to double if it has no values."""
    return DataType.fromDDL("double" if rank is None else INFERRED_TYPES[rank])


def type_name_from_rank(rank: Column) -> Column:
    """Map a :func:`type_rank` result to its type name."""
    return get(lit(list(INFERRED_TYPES)), rank)
