"""Reconcile the raw, bronze and silver layers, rewriting only the days that differ."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Row

from shoplake.errors import MalformedDataError
from shoplake.lake import Lake
from shoplake.orders.bronze import load_raw_days
from shoplake.orders.silver import mark_days_pending, realign_star
from shoplake.quality.layers import (
    audit_layers,
    days_with_stale_facts,
    dimensions_are_current,
)

log = logging.getLogger(__name__)

KEPT, HELD, RELOADED = "kept", "held", "reloaded"


@dataclass(frozen=True)
class DayRepairResult:
    """The action taken on one day's bronze partition, and whether its facts were replaced."""

    extract_day: date
    bronze_action: str
    silver_replaced: bool


def repair_layers(lake: Lake) -> list[DayRepairResult]:
    """Reconcile bronze with the raw extracts and silver with bronze, and return a result for each day.

    A day is ``kept`` if it has no raw file or its raw rows match bronze. Otherwise it is ``reloaded``,
    unless its extract has a malformed record: bronze may then be the better copy, so the day is
    ``held`` for manual review. Each step works from persisted state, so the repair is idempotent:
    a rerun completes an interrupted repair and writes nothing after a finished one.
    """
    audit_rows = sorted(audit_layers(lake).collect())
    actions = {row.extract_day: _choose_bronze_action(row) for row in audit_rows}
    reload_days = [day for day, action in actions.items() if action == RELOADED]
    mark_days_pending(lake, reload_days)
    load_raw_days(lake, reload_days)

    stale_days = days_with_stale_facts(
        lake, [row.extract_day for row in audit_rows if row.stale_layer]
    )
    if stale_days or not dimensions_are_current(lake):
        realign_star(lake, stale_days)
    log.info(
        "reloaded %d bronze partitions and replaced the facts of %d days",
        len(reload_days),
        len(stale_days),
    )
    return [
        DayRepairResult(day, action, day in stale_days)
        for day, action in actions.items()
    ]


def require_repaired(repairs: Sequence[DayRepairResult]) -> None:
    """Raise :class:`MalformedDataError` listing the days held for manual review, if there are any."""
    held = [
        repair.extract_day.isoformat()
        for repair in repairs
        if repair.bronze_action == HELD
    ]
    if held:
        raise MalformedDataError(
            f"held because their extracts differ from bronze but are damaged: {', '.join(held)}"
        )


def _choose_bronze_action(audit_row: Row) -> str:
    if audit_row.stale_layer != "bronze":
        return KEPT
    return HELD if audit_row.bad_lines else RELOADED
