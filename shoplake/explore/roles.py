"""Detect a table's key, metric and order columns by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, when

# Lowercase candidate column names for each role, in priority order.
KEY_COLUMN_CANDIDATES = ("day", "date", "dt")
METRIC_COLUMN_CANDIDATES = ("sales", "amount", "value", "revenue", "example_metric")
ORDER_COLUMN_CANDIDATES = ("date", "day", "dt")


@dataclass(frozen=True)
class ColumnRoles:
    """The names of the columns to group by, sum and order by, in their original case."""

    key: str
    metric: str
    order: str


def detect_column_roles(columns: Sequence[str]) -> ColumnRoles | None:
    """Detect roles by name, ignoring case, order and type. Return ``None`` if the key or metric is missing."""
    original_names = {name.lower(): name for name in reversed(columns)}
    matches_per_role = [
        [original_names[name] for name in candidates if name in original_names]
        for candidates in (
            KEY_COLUMN_CANDIDATES,
            METRIC_COLUMN_CANDIDATES,
            ORDER_COLUMN_CANDIDATES,
        )
    ]
    return (
        ColumnRoles(*(matches[0] for matches in matches_per_role))
        if all(matches_per_role)
        else None
    )


def find_first_matching_column(
    column_names: Column, candidates: Sequence[str]
) -> Column:
    """Return the first of ``candidates`` found in the ``column_names`` array, for per-row role detection."""
    return coalesce(
        *(when(array_contains(column_names, name), name) for name in candidates)
    )
