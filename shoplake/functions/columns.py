"""General-purpose column expressions."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    rint,
    translate,
    xxhash64,
)


def column(name: str) -> Column:
    """Reference a top-level column by its exact ``name``, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Make ``names`` unique, ignoring case: empty names become ``_c<index>`` and duplicates get an index suffix."""
    used = {name.lower() for name in taken}
    result = []
    for index, name in enumerate(names):
        name = name or f"_c{index}"
        while name.lower() in used:
            name = f"{name}_{index}"
        used.add(name.lower())
        result.append(name)
    return result


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division with full 64-bit precision."""
    return call_function("div", dividend, lit(divisor))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def precise_sum(value: Column) -> Column:
    """Sum finite doubles in a way that is numerically stable regardless of row count or order.

    Each value is split into an integer part, a multiple of 2^-20 and a remainder. The first two sum
    exactly, and the remainders are small enough that their rounding error is negligible.
    """
    step = 2.0**-20
    steps = (value - rint(value)) / step
    return F.sum(rint(value)) + (F.sum(rint(steps)) + F.sum(steps - rint(steps))) * step


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate ``value``.

    Spark pushes a filter below a projection by inlining the projected expression at every reference,
    regardless of cost. It never pushes a filter below a generator whose output the filter references.
    """
    return explode(array(value))


def deterministic_randint(
    upper_bound: int, seed: int, salt: str, key: Column
) -> Column:
    """Hash ``seed``, ``salt`` and ``key`` to an integer in ``[0, upper_bound)``, independent of partitioning."""
    return pmod(xxhash64(lit(seed), lit(salt), key), lit(upper_bound))
