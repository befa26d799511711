"""Arithmetic on monetary amounts.

Amounts are stored as doubles rounded to the cent. Floating-point sums vary slightly with
partitioning, so amounts are summed as whole numbers of cents. The cents remain doubles: sums
are exact up to 2^53 cents, and an extreme outlier cannot overflow and fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, rint

from shoplake.functions.columns import sum_or_zero


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to the nearest whole number of cents."""
    return rint(_as_column(amount) * 100)


def from_cents(cents: Column | str) -> Column:
    """Convert whole cents to an amount."""
    return _as_column(cents) / 100


def sum_cents(amount: Column | str) -> Column:
    """Return the exact sum of ``amount`` in cents, treating nulls as 0."""
    return sum_or_zero(to_cents(amount))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, treating nulls as 0."""
    return from_cents(sum_cents(amount))


def line_total(price: Column | str, qty: Column | str) -> Column:
    """Multiply price by quantity and round to the nearest cent."""
    # Adding 0.0 normalizes the -0.0 produced by a zero price and a negative quantity.
    return from_cents(to_cents(_as_column(price) * _as_column(qty))) + 0.0


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
