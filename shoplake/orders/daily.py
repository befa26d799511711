"""The daily pipeline: extract, bronze load, silver rebuild and health check, for one or more days."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import TypeVar

from shoplake.days import Day, parse_day
from shoplake.lake import Lake
from shoplake.orders.bronze import load_raw_days
from shoplake.orders.extract import extract_days
from shoplake.orders.health import DayHealth, check_days, require_healthy
from shoplake.orders.silver import merge_days, replace_star
from shoplake.orders.store import Store

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """The number of retries for a failed stage and the delay between attempts."""

    retries: int = 2
    delay: timedelta = timedelta(minutes=2)

    def run(self, stage: str, action: Callable[[], Result]) -> Result:
        """Run ``action`` with retries and return its result, or raise the last attempt's error."""
        for _ in range(self.retries):
            try:
                return action()
            except Exception:
                log.exception("stage %s failed; trying again in %s", stage, self.delay)
                time.sleep(self.delay.total_seconds())
        return action()


class RunCheckpoint:
    """A checkpoint file in the lake that tracks the stages a run has completed for each day.

    Each entry is a ``<stage> <day>`` line. The checkpoint of a finished run is ignored, so
    rerunning the same days starts from scratch, while an interrupted run resumes.
    """

    FINISHED = "finished"

    def __init__(self, lake: Lake, days: Sequence[date], resume: bool) -> None:
        self._storage = lake.storage
        self._path = lake.path(f"runs/daily/{days[0]}_{days[-1]}")
        lines = self._storage.read_text(self._path).splitlines()
        self._lines = lines if resume and self.FINISHED not in lines else []

    def pending(self, stage: str, days: Sequence[date]) -> list[date]:
        """Return the ``days`` for which ``stage`` has not completed."""
        completed = set(self._lines)
        return [day for day in days if f"{stage} {day}" not in completed]

    def record(self, stage: str, days: Sequence[date]) -> None:
        """Mark ``stage`` as completed for ``days``."""
        self._append([f"{stage} {day}" for day in days])

    def finish(self) -> None:
        """Mark the run as finished."""
        self._append([self.FINISHED])

    def _append(self, lines: list[str]) -> None:
        self._lines += lines
        self._storage.write_text(
            self._path, "".join(f"{line}\n" for line in self._lines)
        )


@dataclass(frozen=True)
class DailyRun:
    """Loads daily orders from ``store`` into the star schema in ``lake``.

    Every stage overwrites its own output and is idempotent. A stage that exhausts its retries fails
    the run, and restarting the same run resumes from that stage, unless ``resume`` is disabled.

    Each stage processes all days in one Spark job, unless ``days_per_step`` batches them to limit
    the work lost to an interruption. With ``incremental``, the days are merged into the existing
    star schema instead of rebuilding it from the full history.
    """

    lake: Lake
    store: Store
    retry: RetryPolicy = RetryPolicy()
    days_per_step: int | None = None
    incremental: bool = False
    resume: bool = True

    def run_day(self, day: Day) -> DayHealth:
        """Run the pipeline for one day; raise :class:`HealthCheckError` if it ends up with no fact rows."""
        results = self.run([day])
        require_healthy(results)
        return results[0]

    def backfill(
        self, first: Day | None = None, last: Day | None = None
    ) -> list[DayHealth]:
        """Run the pipeline for every day with orders in the store, optionally within a date range."""
        bounds = [None if day is None else parse_day(day) for day in (first, last)]
        return self.run(self.store.order_days(*bounds))

    def run(self, days: Sequence[Day]) -> list[DayHealth]:
        """Run the pipeline for ``days`` and return each day's health check result."""
        days = sorted({parse_day(day) for day in days})
        if not days:
            return []
        checkpoint = RunCheckpoint(self.lake, days, self.resume)
        batch_size = self.days_per_step or len(days)
        for start in range(0, len(days), batch_size):
            self._advance(
                checkpoint, "extract", self.extract, days[start : start + batch_size]
            )
            self._advance(
                checkpoint, "bronze", self.load_bronze, days[start : start + batch_size]
            )
        self._advance(checkpoint, "silver", self.update_silver, days)
        results = self.retry.run("health", lambda: check_days(self.lake, days))
        checkpoint.finish()
        return results

    def extract(self, days: Sequence[date]) -> None:
        """First stage: overwrite the raw CSV for ``days``."""
        extract_days(self.lake, self.store, days)

    def load_bronze(self, days: Sequence[date]) -> None:
        """Second stage: overwrite the bronze partitions for ``days``."""
        load_raw_days(self.lake, days)

    def update_silver(self, days: Sequence[date]) -> None:
        """Third stage: sync the star schema with bronze."""
        if self.incremental:
            merge_days(self.lake, days)
        else:
            replace_star(self.lake)

    def _advance(
        self,
        checkpoint: RunCheckpoint,
        stage: str,
        action: Callable[[Sequence[date]], None],
        days: Sequence[date],
    ) -> None:
        pending_days = checkpoint.pending(stage, days)
        if pending_days:
            self.retry.run(stage, lambda: action(pending_days))
            checkpoint.record(stage, pending_days)
