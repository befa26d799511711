"""Date parsing and range helpers. Dates are used in paths and filters, so validation is centralised here."""

from __future__ import annotations

import re
from calendar import monthrange
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from shoplake.errors import InvalidDayError

Day = str | date

DAY_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_day(day: Day) -> date:
    """Return ``day`` as a date. Strings must be valid dates in exactly ``YYYY-MM-DD`` format."""
    if isinstance(day, datetime):
        return day.date()
    if isinstance(day, date):
        return day
    if not isinstance(day, str) or not re.fullmatch(DAY_PATTERN, day):
        raise InvalidDayError(f"expected a day as YYYY-MM-DD, got {day!r}")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise InvalidDayError(f"{day} is not a day of the calendar") from error


def parse_day_or_today(day: Day | None) -> date:
    """Parse ``day`` with :func:`parse_day`, defaulting to today if it is ``None``."""
    return date.today() if day is None else parse_day(day)


def get_date_range(start_day: Day, end_day: Day) -> list[date]:
    """Return all dates from ``start_day`` to ``end_day``, inclusive."""
    start = parse_day(start_day)
    end = parse_day(end_day)
    if start > end:
        raise InvalidDayError(f"the range starts on {start}, after its end on {end}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def get_trailing_days(end_day: Day, num_days: int) -> list[date]:
    """Return ``num_days`` consecutive dates ending on ``end_day``."""
    end = parse_day(end_day)
    return [end - timedelta(days=offset) for offset in reversed(range(num_days))]


def expand_to_full_months(days: Iterable[date]) -> list[date]:
    """Return all dates in the months that ``days`` fall in."""
    months = sorted({(day.year, day.month) for day in days})
    return [
        date(*month, day_index + 1)
        for month in months
        for day_index in range(monthrange(*month)[1])
    ]


def days_in(rows: DataFrame, moment: str) -> list[date]:
    """Collect the sorted distinct dates of a date or timestamp column. Collects at most one row per day."""
    return sorted(
        day
        for (day,) in rows.select(rows[moment].cast("date"))
        .dropna()
        .distinct()
        .collect()
    )
