"""End-to-end tests for the daily run: reruns, retries, crash recovery and backfills."""

import time
from datetime import date
from unittest.mock import MagicMock

import pytest

from shoplake.errors import HealthCheckError
from shoplake.orders import daily
from shoplake.orders.daily import DailyRun, RetryPolicy
from shoplake.orders.silver import read_facts
from tests.support import SimulatedCrash, small_store

ONE, TWO, THREE = DAYS = [date(2025, 8, day) for day in (1, 2, 3)]
ORDERS_PER_DAY = {ONE: 1, TWO: 2, THREE: 3}
NO_RETRY = RetryPolicy(retries=0)


def facts_per_day(lake):
    return dict(read_facts(lake).groupBy("order_date").count().collect())


def spy_on_stage(monkeypatch, stage):
    """Patch a stage function with a spy that records calls and delegates to the original."""
    spy = MagicMock(wraps=getattr(daily, stage))
    monkeypatch.setattr(daily, stage, spy)
    return spy


@pytest.mark.parametrize("incremental", [False, True])
def test_rerun_overwrites_existing_day(spark, lake, incremental):
    def run_day(day, orders_per_day):
        return DailyRun(
            lake, small_store(spark, orders_per_day), NO_RETRY, incremental=incremental
        ).run_day(day)

    run_day(ONE, ORDERS_PER_DAY)
    run_day(TWO, ORDERS_PER_DAY)
    assert run_day("2025-08-02", {TWO: 5}).message == "OK: 5 rows for 2025-08-02"
    assert facts_per_day(lake) == {ONE: 1, TWO: 5}


def test_day_without_orders_fails_health_check(spark, lake):
    with pytest.raises(HealthCheckError, match="FAIL: no rows for 2025-08-02"):
        DailyRun(lake, small_store(spark, {ONE: 1}), NO_RETRY).run_day(TWO)


@pytest.mark.parametrize(
    ("resume", "extracted", "loaded"),
    [(True, [THREE], [TWO, THREE]), (False, DAYS, DAYS)],
)
def test_restart_skips_completed_stages_only_when_resuming(
    spark, lake, monkeypatch, resume, extracted, loaded
):
    class CrashingDailyRun(DailyRun):
        def load_bronze(self, days):
            if TWO in days:
                raise SimulatedCrash
            super().load_bronze(days)

    store = small_store(spark, ORDERS_PER_DAY)
    with pytest.raises(SimulatedCrash):
        CrashingDailyRun(lake, store, NO_RETRY, days_per_step=1).run(DAYS)
    extract_spy = spy_on_stage(monkeypatch, "extract_days")
    bronze_spy = spy_on_stage(monkeypatch, "load_raw_days")

    health_results = DailyRun(lake, store, NO_RETRY, resume=resume).run(DAYS)

    extract_spy.assert_called_once_with(lake, store, extracted)
    bronze_spy.assert_called_once_with(lake, loaded)
    assert (
        {result.check_day: result.row_count for result in health_results}
        == facts_per_day(lake)
        == ORDERS_PER_DAY
    )


def test_backfill_accepts_date_range_and_is_idempotent(spark, lake):
    daily_run = DailyRun(lake, small_store(spark, ORDERS_PER_DAY), NO_RETRY)
    daily_run.backfill(first="2025-08-02")
    assert facts_per_day(lake) == {TWO: 2, THREE: 3}
    daily_run.backfill()
    assert facts_per_day(lake) == ORDERS_PER_DAY
