"""Tests for lake maintenance jobs: catch-up, upsert, compaction, erasure, repair and migration."""

import shutil
from dataclasses import replace
from datetime import date
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from shoplake.errors import MalformedDataError
from shoplake.orders import migration, repair
from shoplake.orders.bronze import (
    import_history,
    load_raw_days,
    quarantine_lines,
    read_bronze,
)
from shoplake.orders.catchup import catch_up, catch_up_silver
from shoplake.orders.compaction import CompactionResult, compact, get_partition_sizes
from shoplake.orders.current import current_facts, rebuild_from_history, upsert_lines
from shoplake.orders.daily import DailyRun, RetryPolicy
from shoplake.orders.erasure import (
    RawErasureResult,
    erase_deleted_customers,
    erase_from_extracts,
)
from shoplake.orders.extract import extract_days, read_extracts
from shoplake.orders.lines import HEADER_LINE
from shoplake.orders.migration import (
    migrate_bronze,
    read_mixed_schemas,
    discover_file_schemas,
)
from shoplake.orders.silver import (
    DIMENSIONS,
    build_silver,
    read_facts,
    read_facts_by_order_date,
    read_star,
)
from shoplake.quality.layers import audit_layers
from shoplake.schemas import BRONZE_ROWS, EXTRACT
from shoplake.session import temporary_settings
from shoplake.sources.catalog import Database
from shoplake.sources.partitioned import MonthDataset, PartitionedDataset
from tests.support import (
    SimulatedCrash,
    to_multiset,
    bronze_row,
    list_data_files,
    write_raw_file,
    lines_table,
    local,
    order_line,
    get_physical_plan,
    small_store,
    table,
)

ONE, TWO, THREE = (date(2025, 8, day) for day in (1, 2, 3))
ERASED_CUSTOMER = {
    "customer_id": 2,
    "customer_name": "Gone",
    "customer_email": "gone@example.com",
}


def find_files_containing(lake, text):
    """Return all lake files, including hidden and staged ones, whose lowercased content contains ``text``."""

    def read_content(file):
        return (
            pq.ParquetFile(file).read().to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )

    return [
        file
        for file in local(lake.root).rglob("*")
        if file.is_file() and text in str(read_content(file)).lower()
    ]


def append(spark, lake, rows):
    bronze_df = lake.bronze.filed_under(
        table(spark, BRONZE_ROWS, rows), col("extract_day")
    )
    bronze_df.coalesce(1).write.mode("append").partitionBy(
        *lake.bronze.partition_by
    ).parquet(lake.bronze.path)


def test_catch_up_reloads_only_stale_days(spark, lake):
    extract_days(lake, small_store(spark, {ONE: 2, TWO: 1}), [ONE, TWO])
    load_raw_days(lake, [ONE, TWO])
    up_to_date_files = list_data_files(lake.raw_orders.path(ONE)) | list_data_files(
        lake.bronze.day_path(ONE)
    )
    store = small_store(spark, {ONE: 2, TWO: 4})

    assert to_multiset(catch_up(lake, store)) == to_multiset(
        [(ONE, 2, 2, False, 0.0), (TWO, 1, 4, True, 30.0)]
    )
    assert read_extracts(lake, [TWO]).count() == 4
    files = list_data_files(lake.root)
    assert up_to_date_files < files
    assert (
        catch_up(lake, store).filter("reloaded").isEmpty()
        and list_data_files(lake.root) == files
    )


def test_audit_reports_first_stale_layer(spark, lake):
    def get_stale_layers():
        return dict(
            audit_layers(lake, [ONE, TWO])
            .select("extract_day", "stale_layer")
            .collect()
        )

    store = small_store(spark, {ONE: 2, TWO: 2})
    DailyRun(lake, store, RetryPolicy(retries=0)).run([ONE, TWO])
    extract_days(
        lake,
        replace(store, orders=store.orders.withColumn("status", lit("refunded"))),
        [TWO],
    )
    assert get_stale_layers() == {ONE: None, TWO: "bronze"}
    load_raw_days(lake, [TWO])
    assert get_stale_layers() == {ONE: None, TWO: "silver"}


def test_silver_syncs_with_bronze_after_interrupted_catch_up(spark, lake):
    DailyRun(lake, small_store(spark, {ONE: 1}), RetryPolicy(retries=0)).run([ONE])
    store = small_store(spark, {ONE: 3})
    catch_up(lake, store)
    assert catch_up(lake, store).filter("reloaded").isEmpty()
    catch_up_silver(lake, store)
    assert read_facts(lake).count() == 3


@pytest.fixture
def drifted(spark, lake):
    """Return a three-day lake: one extract has a changed customer and quantity, one is malformed, one is missing."""
    import_history(
        lake,
        table(spark, BRONZE_ROWS, [bronze_row(1, day) for day in (ONE, TWO, THREE)]),
    )
    build_silver(lake)
    write_raw_file(lake, ONE, order_line(1, ONE, customer_id=5, qty=9))
    write_raw_file(lake, TWO, f"{order_line(1, TWO, customer_name='Other')}\ncut off")
    return lake


def test_audit_detects_name_changes_and_handles_missing_extracts(drifted):
    expected = [
        (ONE, 1, 0, 1, 1, "bronze"),
        (TWO, 1, 1, 1, 1, "bronze"),
        (THREE, None, None, 1, 1, None),
    ]
    assert (
        to_multiset(audit_layers(drifted))
        == to_multiset(audit_layers(drifted, [ONE, TWO, THREE]))
        == to_multiset(expected)
    )


def test_repair_resumes_after_crash_before_silver_and_is_idempotent(
    drifted, monkeypatch
):
    unaffected_files = {
        file
        for file in list_data_files(drifted.root)
        if file.parent.name.endswith(("02", "03"))
    }
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(repair, "realign_star", MagicMock(side_effect=SimulatedCrash))
        repair.repair_layers(drifted)

    repairs = repair.repair_layers(drifted)

    assert repairs == [
        repair.DayRepairResult(day, "held" if day == TWO else "kept", day == ONE)
        for day in (ONE, TWO, THREE)
    ]
    assert to_multiset(read_star(drifted).select("customer_id", "qty")) == to_multiset(
        [(5, 9), (1, 2), (1, 2)]
    )
    files = list_data_files(drifted.root)
    with pytest.raises(MalformedDataError, match="2025-08-02$"):
        repair.require_repaired(repair.repair_layers(drifted))
    assert len(unaffected_files) == 4 and unaffected_files < files == list_data_files(
        drifted.root
    )


def write_with_inferred_schema(lake, day, name="orders.parquet", **overrides):
    """Write one bronze row with inferred types, simulating a loader without an explicit schema."""
    folder = local(lake.bronze.day_path(day))
    folder.mkdir(parents=True, exist_ok=True)
    row = (
        dict(zip(EXTRACT.names, bronze_row(1, day, order_date=day.isoformat())))
        | overrides
    )
    pq.write_table(pa.Table.from_pylist([row]), folder / name)
    return folder / name


def test_migration_rewrites_only_partitions_with_mismatched_types(spark, lake):
    import_history(
        lake, table(spark, BRONZE_ROWS, [bronze_row(2, TWO), bronze_row(3, THREE)])
    )
    write_with_inferred_schema(lake, ONE, qty=2.0, status=float("nan"), category=None)
    write_with_inferred_schema(lake, TWO, unit_price=5)
    conforming_files = list_data_files(lake.bronze.day_path(THREE))

    assert migrate_bronze(lake) == [ONE, TWO]

    expected = [bronze_row(1, ONE, status=None, category=None), bronze_row(1, TWO)]
    expected += [bronze_row(2, TWO), bronze_row(3, THREE)]
    assert to_multiset(read_bronze(lake)) == to_multiset(expected)
    assert to_multiset(
        read_facts(lake).select("order_id", "order_date")
    ) == to_multiset(row[:2] for row in expected)
    files = list_data_files(lake.bronze.path)
    assert migrate_bronze(lake) == [] and conforming_files < files == list_data_files(
        lake.bronze.path
    )


def test_migration_leaves_partitions_with_unconvertible_values_unchanged(lake):
    invalid_files = [
        write_with_inferred_schema(lake, ONE, qty=2.5),
        write_with_inferred_schema(lake, TWO, order_date="2025-8-2"),
    ]
    write_with_inferred_schema(lake, THREE)
    with pytest.raises(MalformedDataError, match="2025-08-01, 2025-08-02$"):
        migrate_bronze(lake)
    assert all(file.exists() for file in invalid_files) and to_multiset(
        read_bronze(lake, [THREE])
    ) == to_multiset([bronze_row(1, THREE)])


def test_cast_validation_reads_only_converted_columns_and_skips_path_parsing(lake):
    write_with_inferred_schema(lake, ONE, qty=2.0)
    plan = get_physical_plan(
        read_mixed_schemas(lake, discover_file_schemas(lake)).select(
            "extract_day", "misfit"
        )
    )
    assert (
        "ReadSchema: struct<order_date:string,qty:double>" in plan
        and "file_path" not in plan
    )


def test_migration_lists_days_and_late_facts_without_rescanning_bronze(
    lake, monkeypatch
):
    def track_bronze_scans(func, arg_index):
        def wrapper(*args):
            bronze_scans.append(
                any("/bronze/" in file for file in args[arg_index].inputFiles())
            )
            return func(*args)

        return wrapper

    bronze_scans = []
    write_with_inferred_schema(lake, TWO, order_date=ONE.isoformat())
    monkeypatch.setattr(migration, "days_in", track_bronze_scans(migration.days_in, 0))
    monkeypatch.setattr(
        MonthDataset, "replace_all", track_bronze_scans(MonthDataset.replace_all, 1)
    )

    migrate_bronze(lake)

    assert sum(bronze_scans) == len(DIMENSIONS)
    assert to_multiset(
        read_facts_by_order_date(lake, [ONE]).select("order_date", "extract_day")
    ) == to_multiset([(ONE, TWO)])


def test_migration_preserves_duplicates_and_nulls_and_converts_empty_partition(lake):
    duplicates_file = write_with_inferred_schema(
        lake, ONE, customer_id=None, order_date=None, customer_name="", year="unrelated"
    )
    pq.write_table(pq.ParquetFile(duplicates_file).read().take([0, 0]), duplicates_file)
    empty_file = write_with_inferred_schema(lake, TWO)
    pq.write_table(pq.ParquetFile(empty_file).read().slice(0, 0), empty_file)

    assert migrate_bronze(lake) == [ONE, TWO]

    assert to_multiset(read_bronze(lake)) == to_multiset(
        [bronze_row(1, ONE, customer_id=None, order_date=None, customer_name="")] * 2
    )
    assert to_multiset(
        read_facts(lake).select("customer_id", "extract_day")
    ) == to_multiset([(None, ONE)] * 2)
    assert not any(files.is_legacy for files in discover_file_schemas(lake))


@pytest.mark.parametrize(
    ("folder", "days"),
    [("2025/8/2", [ONE, TWO]), ("year=2025/month=08/day=01/old", [ONE])],
)
def test_schema_discovery_includes_non_hive_partitions_but_not_subfolders(
    lake, folder, days
):
    extra_folder = local(lake.bronze.path) / folder
    extra_folder.mkdir(parents=True)
    shutil.copy(write_with_inferred_schema(lake, ONE), extra_folder)
    assert to_multiset(
        read_mixed_schemas(lake, discover_file_schemas(lake)).select("extract_day")
    ) == to_multiset(zip(days))


def test_repeated_upsert_writes_nothing(spark, lake):
    facts = current_facts(lake)
    rebuild_from_history(
        facts,
        table(
            spark,
            BRONZE_ROWS,
            [bronze_row(1, ONE), bronze_row(1, ONE), bronze_row(2, ONE)],
        ),
    )
    lines = lines_table(
        spark,
        [
            (TWO, order_line(order_id, ONE, qty=qty))
            for order_id, qty in [(1, 2), (2, None), (3, 1)]
        ],
    )

    assert to_multiset(upsert_lines(facts, lines)) == to_multiset(
        [(2, "updated"), (3, "inserted")]
    )
    files = list_data_files(facts.path)
    assert upsert_lines(facts, lines).isEmpty() and list_data_files(facts.path) == files
    assert to_multiset(facts.read().select("order_id", "qty")) == to_multiset(
        [(1, 2), (2, None), (3, 1)]
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, lake):
    append(spark, lake, [bronze_row(1, ONE), bronze_row(2, TWO)])
    for _ in range(3):
        append(spark, lake, [bronze_row(3, TWO)])
    rows = to_multiset(read_bronze(lake))
    unaffected_files = list_data_files(lake.bronze.day_path(ONE))

    assert compact(lake.bronze) == [
        CompactionResult(ONE, 1, 1),
        CompactionResult(TWO, 4, 1),
    ]

    files = list_data_files(lake.bronze.path)
    assert (
        to_multiset(read_bronze(lake)) == rows
        and unaffected_files < files
        and len(files) == 2
    )
    compact(lake.bronze)
    assert list_data_files(lake.bronze.path) == files


def test_large_partition_is_compacted_into_multiple_files(spark, lake):
    history = (
        spark.range(0, 60_000, 1, 30)
        .withColumn("row", lit(1))
        .join(
            table(spark, BRONZE_ROWS, [bronze_row(1, ONE)]).withColumnRenamed(
                "order_id", "row"
            ),
            "row",
        )
    )
    bronze_df = lake.bronze.filed_under(
        history.withColumn("order_id", xxhash64("id")), col("extract_day")
    )
    bronze_df.write.partitionBy(*lake.bronze.partition_by).parquet(lake.bronze.path)
    target_bytes = get_partition_sizes(lake.bronze)[ONE].bytes // 5

    (result,) = compact(lake.bronze, target_bytes)

    assert result.files_before == 30 and 1 < result.files_after <= 5
    assert (
        read_bronze(lake).select("order_id").distinct().count()
        == read_bronze(lake).count()
        == 60_000
    )


def test_compaction_crash_between_partition_drop_and_move_loses_no_data(
    spark, lake, monkeypatch
):
    for order_id in range(2):
        append(spark, lake, [bronze_row(order_id, ONE), bronze_row(order_id, TWO)])
    rows = to_multiset(read_bronze(lake))

    def drop_and_crash(*_):
        shutil.rmtree(local(lake.bronze.day_path(ONE)))
        raise SimulatedCrash

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(PartitionedDataset, "_write", drop_and_crash)
        compact(lake.bronze)

    files_after_crash = list_data_files(lake.bronze.path)
    assert (
        to_multiset(read_bronze(lake)) == rows and read_bronze(lake, [ONE]).count() == 2
    )
    assert list_data_files(lake.bronze.path) == files_after_crash
    assert compact(lake.bronze) == [
        CompactionResult(ONE, 1, 1),
        CompactionResult(TWO, 1, 1),
    ]
    assert to_multiset(read_bronze(lake)) == rows


def test_erasure_removes_all_copies_of_pii_and_preserves_other_data(spark, lake):
    history = [
        bronze_row(1, ONE),
        bronze_row(2, TWO),
        bronze_row(3, TWO, **ERASED_CUSTOMER),
    ]
    import_history(lake, table(spark, BRONZE_ROWS, history))
    build_silver(lake)
    customers = table(spark, "customer_id bigint", [(1,), (1,)])
    unaffected_files = list_data_files(lake.bronze.day_path(ONE))

    assert erase_deleted_customers(lake, customers) == [TWO]

    erased_row = bronze_row(
        3, TWO, customer_id=2, customer_name=None, customer_email=None
    )
    assert to_multiset(read_bronze(lake)) == to_multiset(
        [bronze_row(1, ONE), bronze_row(2, TWO), erased_row]
    )
    assert to_multiset(lake.warehouse.table("dim_customer")) == to_multiset(
        [(1, "Ada", "ada@example.com"), (2, None, None)]
    )
    files = list_data_files(lake.root)
    assert unaffected_files < files
    assert not find_files_containing(lake, "gone")
    assert (
        erase_deleted_customers(lake, customers) == []
        and list_data_files(lake.root) == files
    )


@pytest.mark.parametrize("stopped", ["compaction", "bronze", "dimension"])
def test_erasure_completes_after_crash_during_publish(
    spark, lake, monkeypatch, stopped
):
    for row in (bronze_row(1, ONE), bronze_row(2, ONE, **ERASED_CUSTOMER)):
        append(spark, lake, [row])
    build_silver(lake)
    customers = table(spark, "customer_id bigint", [(1,)])
    writer_cls, folder = (PartitionedDataset, lake.bronze.day_path(ONE))
    if stopped == "dimension":
        writer_cls, folder = Database, lake.warehouse.path("dim_customer")

    def drop_and_crash(*_):
        shutil.rmtree(local(folder))
        raise SimulatedCrash

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(writer_cls, "_write", drop_and_crash)
        (
            compact(lake.bronze)
            if stopped == "compaction"
            else erase_deleted_customers(lake, customers)
        )
    assert lake.warehouse.table("dim_customer").count() == 2
    compact(lake.bronze)

    erase_deleted_customers(lake, customers)

    assert to_multiset(
        read_star(lake).select("order_id", "customer_name")
    ) == to_multiset([(1, "Ada"), (2, None)])
    assert read_bronze(lake).count() == 2 and not find_files_containing(lake, "gone")


def test_raw_erasure_preserves_all_other_bytes(spark, lake):
    def build_csv(name, email, truncated_field):
        # The malformed lines are synthetic test data.
        retained_line = order_line(1, ONE, status="é")
        deleted_customer_line = order_line(
            2, ONE, customer_id='"2"', customer_name=name, customer_email=email
        )
        return f"\ufeff{HEADER_LINE}\r\n{retained_line}\n{deleted_customer_line}\r\n\n3,x,2,{truncated_field}\r\nno,customer"

    file = write_raw_file(
        lake, ONE, build_csv('"Gone,\r\n""É"""', "gone@example.com", '"Gone')
    )
    unaffected_file = write_raw_file(lake, TWO, order_line(4, TWO))
    original_mtime = unaffected_file.stat().st_mtime_ns
    customers = table(spark, "customer_id bigint", [(1,)])
    load_raw_days(lake, [ONE])

    assert erase_from_extracts(lake, customers) == RawErasureResult(
        1, [ONE], unattributed_records=4
    )

    erase_deleted_customers(lake, customers)
    assert (
        file.read_bytes() == build_csv("", "", "").encode()
        and unaffected_file.stat().st_mtime_ns == original_mtime
    )
    assert to_multiset(lake.quarantine.read().select("line")) == to_multiset(
        [("",), ("3,x,2,",), ("no,customer",)]
    )
    assert to_multiset(
        lake.bronze.read(annotated=True).select("source_file", "line_no")
    ) == to_multiset(zip([file.name] * 2, [2, 3]))
    assert not find_files_containing(lake, "gone") and erase_from_extracts(
        lake, customers
    ) == RawErasureResult(0, [], 4)


def test_erasure_of_many_small_files_preserves_duplicate_empty_and_null_records(
    spark, lake
):
    def build_csv(**customer):
        # The malformed lines are synthetic test data.
        order = order_line(2, ONE, **customer)
        return f"{order}\n\n{order}\n{order_line(3, ONE, customer_id=None)}\n"

    names = [f"{i}.csv" for i in range(spark.sparkContext.defaultParallelism)]
    files = [
        write_raw_file(lake, day, build_csv(**ERASED_CUSTOMER), name)
        for day in (ONE, TWO)
        for name in names
    ]
    empty_file = write_raw_file(lake, THREE, "")
    quarantine_lines(
        lake,
        lines_table(
            spark,
            [(ONE, line) for line in (None, "", "3,x,2,Gone", "3,x,2,Gone", ",,,")],
        ),
    )

    result = erase_from_extracts(
        lake, table(spark, "customer_id bigint", [(1,), (1,), (None,)])
    )

    assert result == RawErasureResult(
        len(files), [ONE], unattributed_records=2 * len(files) + 3
    )
    assert {file.read_text() for file in files} == {
        build_csv(customer_id=2, customer_name=None, customer_email=None)
    }
    assert empty_file.read_bytes() == b""
    assert to_multiset(lake.quarantine.read().select("line")) == to_multiset(
        zip([None, "", "3,x,2,", "3,x,2,", ",,,"])
    )


def test_erasure_uses_broadcast_join_for_few_deleted_customers(
    spark, lake, monkeypatch
):
    write_raw_file(
        lake,
        ONE,
        f"{order_line(1, ONE, customer_id=3)}\n{order_line(2, ONE, **ERASED_CUSTOMER)}",
    )
    plans = []
    monkeypatch.setattr(
        "shoplake.orders.erasure.cut_from_files",
        lambda redactions: plans.append(get_physical_plan(redactions)),
    )

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        erase_from_extracts(lake, spark.range(3, 50_000).toDF("customer_id"))

    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_spark_written_extract_is_readable_after_erasure(spark, lake):
    extract_days(lake, small_store(spark, {ONE: 2}), [ONE])
    erase_from_extracts(lake, table(spark, "customer_id bigint", [(1,)]))
    assert to_multiset(
        read_extracts(lake, [ONE]).select("customer_name")
    ) == to_multiset([("Ada",), (None,)])
