"""Crash recovery tests: rerunning a job that crashed between any two writes must match an uninterrupted run."""

import threading
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from shoplake.ingest.landing import Ingestion
from shoplake.lake import Lake
from shoplake.orders.bronze import import_history, read_bronze
from shoplake.orders.daily import DailyRun, RetryPolicy
from shoplake.orders.erasure import erase_deleted_customers
from shoplake.orders.silver import read_star, replace_star, count_star_rows
from shoplake.schemas import BRONZE_ROWS, RECORDED_RESPONSES, REQUESTS
from shoplake.sources.storage import Storage
from shoplake.sources.web import RecordedFetcher
from shoplake.streaming.orders import CustomerDimension
from tests.support import SimulatedCrash, to_multiset, bronze_row, small_store, table

ONE, TWO = date(2025, 8, 1), date(2025, 8, 2)
HISTORY = [bronze_row(1, ONE, customer_id=9), bronze_row(2, date(2025, 7, 1))]
WRITE_METHODS = {
    DataFrameWriter: ["parquet", "csv", "save", "saveAsTable", "insertInto"],
    Storage: ["write_text", "move"],
}


def daily_run(lake):
    import_history(lake, table(lake.spark, BRONZE_ROWS, HISTORY))
    replace_star(lake)
    job = DailyRun(
        lake,
        small_store(lake.spark, {ONE: 2, TWO: 1}),
        RetryPolicy(retries=0),
        incremental=True,
    )
    return lambda: job.run([ONE, TWO]), lambda: (
        to_multiset(read_star(lake)),
        count_star_rows(lake),
    )


def erasure(lake):
    import_history(lake, table(lake.spark, BRONZE_ROWS, HISTORY))
    replace_star(lake)
    customers = small_store(lake.spark, {}).customers
    return lambda: erase_deleted_customers(lake, customers), lambda: (
        to_multiset(read_bronze(lake)),
        to_multiset(read_star(lake)),
    )


def stream_batch(lake):
    job = CustomerDimension(lake)
    batch_df = table(lake.spark, BRONZE_ROWS, HISTORY)
    for label in ("first", "second", "third"):
        job.merge_batch(batch_df, label)
    return lambda: job.merge_batch(
        batch_df, "fourth, which also folds the runs"
    ), lambda: to_multiset(job.read())


def ingestion(lake):
    job = Ingestion(
        lake,
        RecordedFetcher(
            table(lake.spark, RECORDED_RESPONSES, [("x/a", 200, 1, b"body")])
        ),
    )
    requests = table(
        lake.spark,
        REQUESTS,
        [(n, datetime(2025, 8, 1), "x/a", "feed", None, False) for n in (1, 2)],
    )
    return lambda: job.run(requests, "nightly"), lambda: (
        to_multiset(lake.manifest.read()),
        to_multiset(job.outcomes()),
    )


def crash_after(max_writes, patch):
    """Patch the write methods to raise ``SimulatedCrash`` on every call after the first ``max_writes``."""
    remaining_writes = threading.Semaphore(max_writes)

    def inject_crash(write_method):
        def wrapper(*args, **kwargs):
            if not remaining_writes.acquire(blocking=False):
                raise SimulatedCrash
            return write_method(*args, **kwargs)

        return wrapper

    for cls, method_names in WRITE_METHODS.items():
        for name in method_names:
            patch.setattr(cls, name, inject_crash(getattr(cls, name)))


@pytest.mark.parametrize("prepare", [daily_run, erasure, stream_batch, ingestion])
def test_job_recovers_from_crash_between_any_two_writes(
    spark, tmp_path, monkeypatch, prepare
):
    recovered_states = []
    for max_writes in count(1):
        run_job, read_state = prepare(Lake(spark, str(tmp_path / str(max_writes))))
        try:
            with monkeypatch.context() as patch:
                crash_after(max_writes, patch)
                run_job()
            break
        except SimulatedCrash:
            run_job()
            recovered_states.append(read_state())
    assert len(recovered_states) >= 3 and recovered_states == [read_state()] * len(
        recovered_states
    )
