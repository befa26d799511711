"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    datediff,
    dayofmonth,
    explode,
    greatest,
    length,
    lit,
    lpad,
    make_date,
    month,
    sequence,
    substring_index,
    translate,
    trunc,
    year,
)

# Partition columns of a date-partitioned dataset, and the zero-padded width of each value.
DATE_PART_WIDTHS = {"year": 4, "month": 2, "day": 2}
DATE_PART_COLUMNS = tuple(DATE_PART_WIDTHS)


def day_literal(day: date | None) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000, which occur in mistyped dates."""
    return lit(day and day.isoformat()).cast("date")


def date_parts(moment: Column) -> dict[str, Column]:
    """Return integer ``year``, ``month`` and ``day`` columns for use with ``withColumns``."""
    return {"year": year(moment), "month": month(moment), "day": dayofmonth(moment)}


def padded_date_parts(moment: Column) -> dict[str, Column]:
    """Return zero-padded date parts. Mixing ``month=8`` with ``month=08`` would create duplicate partitions."""
    unpadded_parts = {
        part: value.cast("string") for part, value in date_parts(moment).items()
    }
    return {
        part: lpad(text, greatest(length(text), lit(DATE_PART_WIDTHS[part])), "0")
        for part, text in unpadded_parts.items()
    }


def partition_path(moment: Column) -> Column:
    """Build the ``year=YYYY/month=MM/day=DD`` partition path for a date."""
    parts = padded_date_parts(moment)
    return concat(
        lit("year="),
        parts["year"],
        lit("/month="),
        parts["month"],
        lit("/day="),
        parts["day"],
    )


def date_from_parts() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` columns."""
    return make_date(*DATE_PART_COLUMNS)


def is_on_days(moment: Column, days: Collection[date]) -> Column:
    """Check whether a date or timestamp falls on one of ``days``.

    The predicate includes the enclosing date range because, for timestamps, only a range is pushed down to the scan.
    """
    if not days:
        return lit(False)
    date_col = moment.cast("date")
    start, end = min(days), max(days)
    in_range = date_col.between(day_literal(start), day_literal(end))
    offsets = {(day - start).days for day in days}
    has_gaps = len(offsets) <= max(offsets)
    return (
        in_range & datediff(date_col, day_literal(start)).isin(*offsets)
        if has_gaps
        else in_range
    )


def explode_date_range(day: Column | str) -> Column:
    """Aggregate ``day`` into one row per date from its minimum to its maximum, inclusive."""
    return explode(sequence(F.min(day), F.max(day)))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def iso_day(moment: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM-DD``."""
    return moment.cast("date").cast("string")


def iso_second(moment: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, dropping fractional seconds."""
    return translate(substring_index(moment.cast("string"), ".", 1), " ", "T")
