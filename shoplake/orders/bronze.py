"""Load raw extracts into the bronze layer.

Each daily extract overwrites the bronze partition for its extract day, regardless of the order
dates it contains, so loads are idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count_if, when

from shoplake.days import Day, parse_day
from shoplake.errors import MalformedDataError, MissingInputError
from shoplake.functions.dates import DATE_PART_COLUMNS, date_from_parts, is_on_days
from shoplake.lake import Lake
from shoplake.orders.lines import (
    validate_files,
    validate_lines,
    is_malformed,
    is_well_formed,
    get_valid_rows,
    get_rejected_lines,
)
from shoplake.schemas import EXTRACT
from shoplake.scratch import cached
from shoplake.sources.partitioned import DayDataset
from shoplake.tasks import is_clustered, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayLoadResult:
    """The result of loading one day of raw data. Header lines are excluded from both counts."""

    day: date
    good_lines: int
    bad_lines: int
    loaded: bool

    @property
    def status(self) -> str:
        """``LOADED``, or ``FAILED`` if the day was rejected in strict mode."""
        return "LOADED" if self.loaded else "FAILED"

    def __str__(self) -> str:
        return f"{self.status} {self.day}: {self.good_lines} good lines, {self.bad_lines} set aside"


def read_bronze(lake: Lake, days: Collection[date] | None = None) -> DataFrame:
    """Read bronze, optionally limited to ``days``, with each row's partition date as ``extract_day``."""
    return with_extract_day(
        lake.bronze.read() if days is None else lake.bronze.read_days(days)
    )


def with_extract_day(df: DataFrame) -> DataFrame:
    """Replace the ``year``, ``month`` and ``day`` partition columns with ``extract_day``."""
    return df.withColumn("extract_day", date_from_parts()).drop(*DATE_PART_COLUMNS)


def import_history(lake: Lake, history: DataFrame) -> None:
    """Overwrite all of bronze with a stored table of typed rows that has an ``extract_day`` column."""
    lake.bronze.replace_all(
        history, col("extract_day"), is_clustered(history, "extract_day")
    )


def load_day(lake: Lake, day: Day, lines: DataFrame | None = None) -> DayLoadResult:
    """Overwrite one day's partition from its raw CSV and quarantine the malformed lines.

    Reads the lake's raw directory for that day, unless a DataFrame of extract ``lines`` is given.
    """
    day = parse_day(day)
    if lines is None:
        return load_raw_days(lake, [day])[0]
    results = load_lines(lake, lines.filter(col("extract_day") == day))
    if not results:
        raise MissingInputError(f"no raw lines for {day}")
    return results[0]


def load_raw_days(
    lake: Lake, days: Sequence[date], strict: bool = False
) -> list[DayLoadResult]:
    """Load the lake's raw directories for ``days`` in one job; see :func:`load_lines` for ``strict``.

    A non-strict load writes to bronze in a single pass, using observed metrics to track which days
    have valid lines and which have malformed ones. Only days with malformed lines are read again.
    """
    days = sorted(set(days))
    if not days:
        return []
    validated = validate_files(lake.raw_orders, days)
    day_col = col("extract_day")
    if strict:
        return _count_and_load(lake, validated, days, strict)

    observation = Observation()
    conditions = {"filled": is_well_formed(), "dirty": is_malformed()}
    observed = validated.observe(
        observation,
        *(
            collect_set(when(condition, day_col)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    lake.bronze.replace_days(get_valid_rows(observed), day_col, clustered=True)
    days_with_rows = observation.get["filled"]
    days_with_rejects = observation.get["dirty"]
    lake.bronze.clear_days(set(days).difference(days_with_rows))
    if days_with_rejects:
        lake.quarantine.replace_days(
            get_rejected_lines(validate_files(lake.raw_orders, days_with_rejects)),
            day_col,
        )
    lake.quarantine.clear_days(set(days).difference(days_with_rejects))

    valid_counts = lake.bronze.rows_per_day(days_with_rows)
    rejected_counts = lake.quarantine.rows_per_day(days_with_rejects)
    return _log_loads(
        [
            DayLoadResult(day, valid_counts[day], rejected_counts[day], loaded=True)
            for day in days
        ]
    )


def load_lines(
    lake: Lake, lines: DataFrame, strict: bool = False
) -> list[DayLoadResult]:
    """Load every day present in ``lines``, even if that leaves its partition empty.

    With ``strict``, a day with any malformed line is not loaded and keeps its existing partition.
    """
    return _count_and_load(lake, validate_lines(lines), (), strict)


def require_loaded(results: Sequence[DayLoadResult]) -> None:
    """Raise :class:`MalformedDataError` listing the days rejected in strict mode, if there are any."""
    failed_days = [result.day.isoformat() for result in results if not result.loaded]
    if failed_days:
        raise MalformedDataError(
            f"not loaded because of malformed lines: {', '.join(failed_days)}"
        )


def quarantine_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Overwrite and return the quarantine partitions for the days in ``lines``, without loading bronze."""
    with cached(validate_lines(lines).drop(*EXTRACT.names)) as validated:
        results = _count_lines_by_day(validated, (), strict=False)
        _write_quarantine(lake, validated, results)
    return with_extract_day(
        lake.quarantine.read_days([result.day for result in results])
    )


def _count_and_load(
    lake: Lake, validated: DataFrame, days: Sequence[date], strict: bool
) -> list[DayLoadResult]:
    with cached(validated):
        results = _count_lines_by_day(validated, days, strict)
        accepted_counts = {
            result.day: result.good_lines for result in results if result.loaded
        }
        run_concurrently(
            lake.spark,
            [
                lambda: _overwrite_partitions(
                    lake.bronze, get_valid_rows(validated), accepted_counts
                ),
                lambda: _write_quarantine(lake, validated, results),
            ],
        )
    return _log_loads(results)


def _log_loads(results: list[DayLoadResult]) -> list[DayLoadResult]:
    for result in results:
        log.info("%s", result)
    return results


def _count_lines_by_day(
    validated: DataFrame, days: Sequence[date], strict: bool
) -> list[DayLoadResult]:
    """Count valid and malformed lines for each day in ``validated`` or ``days``, including empty days."""
    counts = dict.fromkeys(days, (0, 0))
    daily_counts = validated.groupBy("extract_day").agg(
        count_if(is_well_formed()), count_if(is_malformed())
    )
    counts.update(
        (day, (valid, rejected)) for day, valid, rejected in daily_counts.collect()
    )
    return [
        DayLoadResult(day, valid, rejected, not (strict and rejected))
        for day, (valid, rejected) in sorted(counts.items())
    ]


def _write_quarantine(
    lake: Lake, validated: DataFrame, results: Sequence[DayLoadResult]
) -> None:
    _overwrite_partitions(
        lake.quarantine,
        get_rejected_lines(validated),
        {result.day: result.bad_lines for result in results},
    )


def _overwrite_partitions(
    dataset: DayDataset, df: DataFrame, row_counts: dict[date, int]
) -> None:
    """Overwrite only the partitions listed in ``row_counts``, clearing those that have no rows."""
    day_col = col("extract_day")
    days_with_rows = [day for day, count in row_counts.items() if count]
    if days_with_rows:
        dataset.replace_days(df.filter(is_on_days(day_col, days_with_rows)), day_col)
    dataset.clear_days([day for day, count in row_counts.items() if not count])
