"""Tests for streaming jobs under batch replays, failures and out-of-order data."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoplake.errors import LakeError
from shoplake.ingest.landing import Ingestion
from shoplake.orders.bronze import import_history, load_lines
from shoplake.orders.lines import HEADER_LINE
from shoplake.plans import streams
from shoplake.plans.inputs import open_web
from shoplake.schemas import BRONZE_ROWS, ORDER_VERSIONS
from shoplake.sources.tables import read_table
from shoplake.streaming.files import FileCatalog, FileIngest
from shoplake.streaming.orders import (
    BronzeLoad,
    CurrentOrders,
    CustomerDimension,
    CustomerVisits,
    DailyTotals,
)
from shoplake.streaming.replay import inbox_path, replay
from tests.awkward import EdgeCaseGenerator, write_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    bronze_row,
    lines_table,
    local,
    order_line,
    table,
)

DAY = date(2025, 8, 1)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseGenerator(seed=2).tables()
    )


def run_batch(job, batch_df):
    batch_df.write.mode("append").parquet(inbox_path(job))
    job.run(inbox_path(job), once=True)


def delete_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in local(job.lake.path(f"runs/streams/{job.name}")).glob(
        "*/commits"
    ):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        assert last_batch_id >= 2
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.mark.parametrize(
    ("kind", "source", "sql"),
    [
        (BronzeLoad, "raw_order_lines", streams.STREAM_BRONZE_LOAD_SQL),
        (DailyTotals, "ops_orders", streams.STREAM_DAILY_TOTALS_SQL),
        (CurrentOrders, "ops_orders", streams.STREAM_ORDER_UPSERT_SQL),
        (CustomerDimension, "bronze_orders", streams.STREAM_DIM_CUSTOMER_SQL),
        (CustomerVisits, "ops_orders", streams.STREAM_CUSTOMER_VISITS_SQL),
        (FileCatalog, "ingest_log", streams.STREAM_MANIFEST_CATALOG_SQL),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_output_is_unaffected_by_out_of_order_data_and_batch_replay(
    spark, lake, awkward, kind, source, sql
):
    job = kind(lake)
    source_df = read_table(spark, awkward, source).withColumn(
        "arrival", F.hash("_metadata.row_index")
    )
    replay(job, source_df, col("arrival"))
    delete_last_commit(job)
    job.run(inbox_path(job), once=True)
    assert_matches_sql(job.read(), sql, awkward)


def test_replayed_request_batch_is_not_logged_twice(spark, lake, awkward):
    lake.raw_zone.write(read_table(spark, awkward, "landed_files"))
    job = FileIngest(Ingestion(lake, open_web(spark, awkward)))
    replay(
        job,
        read_table(spark, awkward, "ingest_requests"),
        col("request_id"),
        deliveries=4,
    )
    delete_last_commit(job)
    job.run(inbox_path(job), once=True)
    assert_matches_sql(job.read(), streams.STREAM_FILE_INGEST_SQL, awkward)
    assert (
        lake.manifest.read().count()
        == job.read().agg(F.sum(col("fetched") + col("skipped"))).first()[0]
    )


def test_redelivered_orders_are_deduplicated_after_batch_replay(spark, lake):
    job = DailyTotals(lake)
    event_time = datetime(2025, 8, 1, 12)

    def make_versions(*order_ids):
        return table(
            spark,
            ORDER_VERSIONS,
            [
                (order_id, event_time, 7, 1, 1, 0.1, 0.1, "paid", event_time)
                for order_id in order_ids
            ],
        )

    for order_ids in ([1, 1], [1], [2]):
        run_batch(job, make_versions(*order_ids))
    delete_last_commit(job)
    run_batch(job, make_versions(1, 2, 3))
    assert to_multiset(job.read()) == to_multiset([(DAY, 3, 0.3, 0, event_time)])


def test_late_order_merges_two_visits_across_midnight(spark, lake):
    start = datetime(2025, 8, 1, 23, 20)
    job = CustomerVisits(lake)

    def make_orders(*minute_offsets):
        event_times = [start + timedelta(minutes=offset) for offset in minute_offsets]
        return table(
            spark,
            ORDER_VERSIONS,
            [(1, ts, 7, 1, 1, 0.1, 0.1, "paid", ts) for ts in event_times],
        )

    run_batch(job, make_orders(0, 60))
    assert job.read().count() == 2
    run_batch(job, make_orders(30))
    assert to_multiset(job.read()) == to_multiset(
        [(7, start, start + timedelta(hours=1), 3, 0.3)]
    )


def test_running_job_updates_table_after_each_batch(spark, lake):
    job = CustomerDimension(lake)
    lake.storage.make_folder(inbox_path(job))
    (query,) = job.start(
        job.open_inbox(inbox_path(job)), every=timedelta(milliseconds=100)
    )
    try:
        for count, (name, age_days, expected_name) in enumerate(
            [("Ada", 1, "Ada"), ("Bo", 0, "Bo"), ("Cy", 2, "Bo")], start=1
        ):
            row = bronze_row(count, DAY - timedelta(days=age_days), customer_name=name)
            table(spark, BRONZE_ROWS, [row]).write.mode("append").parquet(
                inbox_path(job)
            )
            query.processAllAvailable()
            assert to_multiset(
                job.read().select("customer_name", "fact_rows")
            ) == to_multiset([(expected_name, count)])
    finally:
        query.stop()


def test_stream_quarantines_rejects_once_and_blocks_batch_loads(spark, lake):
    job = BronzeLoad(lake)
    run_batch(
        job,
        lines_table(
            spark, [(DAY, HEADER_LINE), (DAY, '1,"cut'), (DAY, order_line(1, DAY))]
        ),
    )
    job.run(inbox_path(job), once=True)
    assert to_multiset(
        lake.quarantine.read_days([DAY]).select("line", "reason")
    ) == to_multiset([('1,"cut', "quoting")])
    with pytest.raises(LakeError, match="a stream writes"):
        load_lines(lake, lines_table(spark, [(DAY, order_line(2, DAY))]))
    with pytest.raises(LakeError, match="a stream writes"):
        lake.bronze.rewrite(job.read().withColumn("order_id", lit(2)))
    assert job.read().first().order_id == 1


def test_stream_rejects_table_written_by_batch_jobs(spark, lake):
    import_history(lake, table(spark, BRONZE_ROWS, [bronze_row(1, DAY)]))
    with pytest.raises(LakeError, match="batch jobs wrote"):
        run_batch(BronzeLoad(lake), lines_table(spark, [(DAY, order_line(2, DAY))]))
