"""Tests for each stage of the daily orders pipeline."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from shoplake.errors import (
    HealthCheckError,
    InvalidDayError,
    MalformedDataError,
    MissingInputError,
)
from shoplake.orders import seed
from shoplake.orders.bronze import (
    DayLoadResult,
    import_history,
    load_day,
    load_lines,
    load_raw_days,
    read_bronze,
    require_loaded,
)
from shoplake.orders.extract import extract_day, extract_days
from shoplake.orders.health import require_healthy_day
from shoplake.orders.lines import HEADER_LINE, validate_lines
from shoplake.orders.silver import (
    DIMENSIONS,
    FACT_TABLE,
    build_silver,
    merge_days,
    read_facts_by_order_date,
)
from shoplake.orders.store import with_list_prices
from shoplake.orders.versions import count_status_changes
from shoplake.plans.orders import seed_retail_tables
from shoplake.schemas import BRONZE_ROWS, PRODUCTS
from shoplake.session import temporary_settings
from tests.support import (
    to_multiset,
    bronze_row,
    list_data_files,
    write_raw_file,
    lines_table,
    local,
    order_line,
    run_sql,
    small_store,
    table,
)

ONE, TWO, THREE = (date(2025, 8, day) for day in (1, 2, 3))


def order_ids(lake):
    return to_multiset(read_bronze(lake).select("extract_day", "order_id"))


def test_seed_store_generates_expected_demo_data(lake):
    store = seed.seed_store(lake.seeded_store, end_day="2025-08-30")
    orders = store.orders.orderBy("order_id").toPandas()
    prices = {product[0]: product[3] for product in seed.DEMO_PRODUCTS}

    assert store.customers.count() == 200
    assert tuple(store.customers.where("customer_id = 7").first()) == (
        7,
        "Customer 7",
        "user7@example.com",
    )
    assert (
        list(orders.order_id) == list(range(1, len(orders) + 1))
        and orders.order_date.is_monotonic_increasing
    )
    assert list(orders.order_date.unique()) == [
        datetime(2025, 8, day) for day in range(1, 31)
    ]
    assert orders.groupby("order_date").size().between(20, 59).all()
    assert (
        set(orders.qty) == {1, 2, 3}
        and set(orders.product_id) == set(prices)
        and set(orders.status) == {"paid"}
    )
    assert orders.customer_id.between(1, 200).all()
    assert (orders.order_total == orders.product_id.map(prices) * orders.qty).all()


def test_generated_orders_are_uniform_independent_and_partition_invariant(spark):
    products = table(spark, PRODUCTS, seed.DEMO_PRODUCTS[:3])

    def generate(num_partitions):
        with temporary_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(num_partitions)}
        ):
            return seed.generate_orders(
                products, 3, {ONE: 27_000, TWO: 0}, 42
            ).collect()

    orders = generate(1)
    assert to_multiset(orders) == to_multiset(generate(7))
    frequencies = to_multiset(
        (order.customer_id, order.product_id, order.qty) for order in orders
    )
    assert len(frequencies) == 27 and all(
        880 < count < 1120 for count in frequencies.values()
    )


def test_seeded_daily_order_counts_match_source(spark, tables):
    counts_sql = "SELECT order_date::DATE::TIMESTAMP, count(*) FROM ops_orders WHERE order_date >= '2025-08-14' GROUP BY 1"
    expected = to_multiset(
        row.values() for row in run_sql(counts_sql, tables).to_pylist()
    )
    assert (
        to_multiset(seed_retail_tables(spark, tables).groupBy("order_date").count())
        == expected
    )


def test_strict_pricing_fails_on_unknown_product(spark):
    store = small_store(spark, {ONE: 1})
    assert (
        with_list_prices(store.orders, store.products, strict=True).first().difference
        == 0
    )
    with pytest.raises(PySparkException, match="order 0 has the unknown product 1"):
        with_list_prices(
            store.orders, table(spark, PRODUCTS, [(2, "Cap", None, 1.0)]), strict=True
        ).count()


def test_count_status_changes_ignores_unchanged_status(spark):
    statuses = ["paid", "PAID ", "refunded", None, None]
    versions = [
        (1, datetime(2025, 8, 1, hour), 2.5, status)
        for hour, status in enumerate(statuses)
    ]
    df = table(
        spark,
        "order_id bigint, recorded_at timestamp_ntz, order_total double, status string",
        versions,
    )
    assert to_multiset(count_status_changes(df)) == to_multiset(
        [("paid", "refunded", 1, 2.5), ("refunded", None, 1, 2.5)]
    )


def test_extract_overwrites_only_target_day(spark, lake):
    other_extract = extract_day(
        lake, small_store(spark, {ONE: 3, TWO: 2}), "2025-08-02"
    )
    files_before = list_data_files(other_extract.path)
    assert extract_day(lake, small_store(spark, {ONE: 3}), ONE).rows == 3

    empty_extract = extract_day(lake, small_store(spark, {}), ONE)

    assert empty_extract.path.endswith("/raw/db/orders/2025-08-01") and (
        empty_extract.rows,
        other_extract.rows,
    ) == (0, 2)
    assert [file.read_text() for file in list_data_files(empty_extract.path)] == [
        f"{HEADER_LINE}\n"
    ]
    assert list_data_files(other_extract.path) == files_before


def test_extract_defaults_to_today_and_rejects_invalid_day_before_writing(spark, lake):
    with pytest.raises(InvalidDayError):
        extract_day(lake, small_store(spark, {}), "2025-8-1")
    assert not local(lake.root).exists()
    assert extract_day(lake, small_store(spark, {})).day == date.today()


def test_validate_lines_reports_first_matching_reject_reason(spark):
    # The malformed lines are synthetic test data.
    expected = {
        order_line(1, ONE, customer_name='"Bo, ""B""\nYard"', qty='""'): (None, None),
        HEADER_LINE: ("header", None),
        None: ("blank", None),
        order_line(1, ONE, customer_name='B"o', qty="x"): ("quoting", None),
        order_line(1, ONE) + ",": ("field_count", None),
        order_line("x", ONE, customer_id=None, product_id=None): (
            "missing",
            "customer_id",
        ),
        order_line(1, ONE, qty="2.0", order_total="n/a"): ("bad_value", "qty"),
    }
    validated_df = validate_lines(
        lines_table(spark, [(ONE, line) for line in expected])
    ).orderBy("line_id")
    assert [(row.reason, row.field_name) for row in validated_df.collect()] == list(
        expected.values()
    )


@pytest.mark.parametrize("sealed", [False, True])
def test_raw_file_loads_into_requested_partition(lake, sealed):
    folder = local(lake.raw_orders.path(TWO))
    folder.mkdir(parents=True)
    if sealed:
        (folder / "_SUCCESS").touch()
    bad_lines = [order_line(2, TWO, qty="two"), "3,cut off"]
    (folder / "sent.csv").write_text(
        "\n".join(
            [HEADER_LINE, order_line(1, ONE, customer_name=" NA "), *bad_lines, ""]
        )
    )

    assert (
        load_day(lake, TWO)
        == load_day(lake, "2025-08-02")
        == DayLoadResult(TWO, 1, 2, loaded=True)
    )

    assert to_multiset(read_bronze(lake)) == to_multiset(
        [bronze_row(1, ONE, customer_name=" NA ", extract_day=TWO)]
    )
    assert list_data_files(lake.path("bronze/orders/year=2025/month=08/day=02"))
    assert to_multiset(lake.quarantine.read().select("line", "reason")) == to_multiset(
        zip(bad_lines, ["bad_value", "field_count"])
    )


def test_small_raw_files_are_compacted_into_one_bronze_file_per_day(spark, lake):
    names = [f"{i}.csv" for i in range(2 * spark.sparkContext.defaultParallelism)]
    valid_line = order_line(1, ONE, customer_name=None, qty=None)
    # The malformed lines are synthetic test data.
    bad_lines = ["", order_line(2, ONE, customer_id=None)]
    for day in (ONE, TWO):
        write_raw_file(lake, day, "", "empty.csv")
        for name in names:
            write_raw_file(
                lake,
                day,
                "\n".join([HEADER_LINE, valid_line, *bad_lines, valid_line]),
                name,
            )

    results = load_raw_days(lake, [ONE, TWO])

    assert results == [
        DayLoadResult(day, 2 * len(names), 2 * len(names), loaded=True)
        for day in (ONE, TWO)
    ]
    bronze_df = lake.bronze.read_days([TWO], annotated=True).select(
        "source_file", "line_no", "customer_name", "qty"
    )
    assert to_multiset(bronze_df) == to_multiset(
        (name, line_no, None, None) for name in names for line_no in (2, 5)
    )
    assert to_multiset(lake.quarantine.read_days([TWO]).select("line")) == to_multiset(
        zip(bad_lines * len(names))
    )
    assert len(list_data_files(lake.bronze.path)) == 2


def test_unclosed_quote_does_not_drop_subsequent_orders(lake):
    # The malformed lines are synthetic test data.
    unclosed_quote = '1,2025-08-01,1,"cut off, mid'
    stray_quote = order_line(4, ONE, customer_name='B"o')
    lines = [
        HEADER_LINE,
        unclosed_quote,
        order_line(2, ONE),
        order_line(3, ONE, customer_name='"Bo\r\nYard"'),
        "",
        stray_quote,
    ]
    folder = local(lake.raw_orders.path(ONE))
    folder.mkdir(parents=True)
    (folder / "sent.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))

    assert load_day(lake, ONE) == DayLoadResult(ONE, 2, 3, loaded=True)

    assert to_multiset(read_bronze(lake)) == to_multiset(
        [bronze_row(2, ONE), bronze_row(3, ONE, customer_name="Bo\r\nYard")]
    )
    rejects = [
        (2, unclosed_quote, "quoting"),
        (6, "", "blank"),
        (7, stray_quote, "quoting"),
    ]
    assert to_multiset(
        lake.quarantine.read().select("line_id", "line", "reason")
    ) == to_multiset(rejects)


@pytest.mark.parametrize(
    "names", [None, ["orders.csv"], ["part-00000.csv", "_SUCCESS"], ["part-00000"]]
)
def test_table_and_file_loads_match_regardless_of_file_name(spark, lake, names):
    # The malformed lines are synthetic test data.
    bad_lines = [
        '2,2025-08-01,1,"open',
        order_line(4, ONE, customer_name='A"da'),
        order_line(5, ONE, status='"pa"id'),
        "",
    ]
    mixed_lines = [
        HEADER_LINE,
        order_line(1, ONE),
        bad_lines[0],
        order_line(3, ONE, status='"a\nb"'),
        *bad_lines[1:],
        HEADER_LINE,
    ]
    lines_by_day = {ONE: mixed_lines, TWO: [order_line(9, TWO)]}

    def load(strict):
        if names is None:
            return load_lines(
                lake,
                lines_table(
                    spark,
                    [(day, line) for day in lines_by_day for line in lines_by_day[day]],
                ),
                strict,
            )
        for day, lines in lines_by_day.items():
            for name, text in zip(names, ["\n".join(lines), ""]):
                write_raw_file(lake, day, text, name)
        return load_raw_days(lake, list(lines_by_day), strict)

    assert load(strict=True) == [
        DayLoadResult(ONE, 2, 4, loaded=False),
        DayLoadResult(TWO, 1, 0, loaded=True),
    ]
    assert order_ids(lake) == to_multiset([(TWO, 9)])
    assert load(strict=False)[0] == DayLoadResult(ONE, 2, 4, loaded=True)
    assert to_multiset(read_bronze(lake)) == to_multiset(
        [bronze_row(1, ONE), bronze_row(3, ONE, status="a\nb"), bronze_row(9, TWO)]
    )
    assert to_multiset(lake.quarantine.read().select("line")) == to_multiset(
        zip(bad_lines)
    )


def test_strict_load_rejects_header_mismatch_and_loads_other_days(lake):
    swapped_header = HEADER_LINE.replace(
        "unit_price,order_total", "order_total,unit_price"
    )
    write_raw_file(lake, ONE, f"{swapped_header}\n{order_line(1, ONE)}\n")
    write_raw_file(lake, TWO, order_line(2, TWO))
    with pytest.raises(MalformedDataError, match="2025-08-01$"):
        require_loaded(load_raw_days(lake, [ONE, TWO], strict=True))
    assert (
        order_ids(lake) == to_multiset([(TWO, 2)])
        and lake.quarantine.read().first().line == swapped_header
    )


def test_empty_file_loads_with_zero_orders(lake):
    write_raw_file(lake, ONE, "")
    assert load_day(lake, ONE) == DayLoadResult(ONE, 0, 0, loaded=True)


def test_loading_empty_extract_clears_partition_and_quarantine(spark, lake):
    load_lines(
        lake,
        lines_table(
            spark,
            [(ONE, "bad"), (ONE, order_line(7, ONE)), (THREE, order_line(8, THREE))],
        ),
    )
    extract_days(lake, small_store(spark, {TWO: 1}), [ONE, TWO])
    assert load_raw_days(lake, [TWO, ONE]) == [
        DayLoadResult(ONE, 0, 0, loaded=True),
        DayLoadResult(TWO, 1, 0, loaded=True),
    ]
    assert (
        order_ids(lake) == to_multiset([(TWO, 0), (THREE, 8)])
        and lake.quarantine.read().isEmpty()
    )


def test_load_day_fails_without_raw_input(spark, lake):
    with pytest.raises(MissingInputError):
        load_day(lake, ONE)
    with pytest.raises(MissingInputError):
        load_day(lake, ONE, lines_table(spark, [(TWO, HEADER_LINE)]))


def test_reload_overwrites_or_clears_target_partitions_and_quarantine(spark, lake):
    load_lines(
        lake,
        lines_table(
            spark,
            [(ONE, "bad"), *((day, order_line(1, day)) for day in (ONE, TWO, THREE))],
        ),
    )
    files_before = list_data_files(lake.bronze.day_path(THREE))

    load_lines(
        lake, lines_table(spark, [(ONE, order_line(9, ONE)), (TWO, HEADER_LINE)])
    )

    assert order_ids(lake) == to_multiset([(ONE, 9), (THREE, 1)])
    assert list_data_files(lake.bronze.day_path(THREE)) == files_before
    assert lake.quarantine.read().isEmpty()


def test_strict_load_reports_malformed_day_and_preserves_its_partition(spark, lake):
    import_history(
        lake, table(spark, BRONZE_ROWS, [bronze_row(1, ONE), bronze_row(2, TWO)])
    )
    lines = lines_table(
        spark, [(ONE, order_line(8, ONE)), (ONE, ""), (TWO, order_line(9, TWO))]
    )
    with pytest.raises(MalformedDataError, match="lines: 2025-08-01$"):
        require_loaded(load_lines(lake, lines, strict=True))
    assert order_ids(lake) == to_multiset([(ONE, 1), (TWO, 9)])


def test_rebuild_keeps_duplicate_facts_and_discovers_new_partitions(spark, lake):
    history = [bronze_row(1, ONE, customer_name=name) for name in (None, "b", "a")]
    import_history(lake, table(spark, BRONZE_ROWS, history))
    assert build_silver(lake) == {"dim_customer": 1, "dim_product": 1, "fact_orders": 3}
    assert lake.warehouse.table("dim_customer").first().customer_name == "a"

    load_lines(lake, lines_table(spark, [(TWO, order_line(2, TWO, customer_id=2))]))
    assert build_silver(lake) == {"dim_customer": 2, "dim_product": 1, "fact_orders": 4}


@pytest.mark.parametrize(
    "lines",
    [
        pytest.param(
            [(THREE, order_line(5, THREE, customer_name="0 first", product_id=7))],
            id="new day",
        ),
        pytest.param([(TWO, order_line(5, TWO, customer_id=3))], id="reloaded day"),
        pytest.param([(ONE, HEADER_LINE), (TWO, HEADER_LINE)], id="emptied days"),
    ],
)
def test_incremental_merge_is_idempotent_and_matches_full_rebuild(spark, lake, lines):
    def snapshot_star_schema():
        return {
            name: to_multiset(lake.warehouse.table(name))
            for name in (*DIMENSIONS, FACT_TABLE)
        }

    history = [
        bronze_row(1, ONE, customer_name="b"),
        bronze_row(2, TWO),
        bronze_row(3, TWO, customer_id=2),
    ]
    import_history(lake, table(spark, BRONZE_ROWS, history))
    build_silver(lake)
    days = [result.day for result in load_lines(lake, lines_table(spark, lines))]

    merge_days(lake, days)
    merged = snapshot_star_schema()
    merge_days(lake, days)
    merged_again = snapshot_star_schema()
    build_silver(lake)

    assert merged == merged_again == snapshot_star_schema()


def test_merge_days_does_not_scan_other_bronze_months(spark, lake):
    july = date(2025, 7, 31)
    history = [
        bronze_row(1, july, customer_name="b"),
        bronze_row(2, ONE, customer_name="a", product_id=2),
    ]
    import_history(lake, table(spark, BRONZE_ROWS, history))
    build_silver(lake)
    for file in list_data_files(lake.bronze.day_path(july)):
        file.write_bytes(b"made unreadable for the test")

    for day in (ONE, TWO):
        load_lines(
            lake, lines_table(spark, [(day, order_line(3, day, customer_name="c"))])
        )
        merge_days(lake, [day])

    assert to_multiset(lake.warehouse.table("dim_customer")) == to_multiset(
        [(1, "b", "ada@example.com")]
    )
    assert to_multiset(
        lake.warehouse.table("dim_product").select("product_id")
    ) == to_multiset([(1,)])


def test_health_check_scans_only_partitions_containing_order_date(spark, lake):
    history = [
        bronze_row(1, ONE),
        bronze_row(2, ONE, extract_day=TWO),
        bronze_row(3, THREE),
    ]
    import_history(lake, table(spark, BRONZE_ROWS, history))
    build_silver(lake)
    late_extract_day = date(2025, 9, 9)
    load_lines(lake, lines_table(spark, [(late_extract_day, order_line(4, ONE))]))
    merge_days(lake, [late_extract_day])

    scanned_partitions = {
        local(file).parent.name
        for file in read_facts_by_order_date(lake, [ONE]).inputFiles()
    }
    assert scanned_partitions == {
        f"extract_day={day}" for day in (ONE, TWO, late_extract_day)
    }
    assert require_healthy_day(lake, ONE).row_count == 3


def test_health_check_filters_by_order_date(spark, lake):
    import_history(
        lake, table(spark, BRONZE_ROWS, [bronze_row(1, ONE, extract_day=TWO)])
    )
    build_silver(lake)
    assert (
        require_healthy_day(lake, "2025-08-01").message == "OK: 1 rows for 2025-08-01"
    )
    with pytest.raises(HealthCheckError, match="^FAIL: no rows for 2025-08-02$"):
        require_healthy_day(lake, "2025-08-02")
    with pytest.raises(InvalidDayError):
        require_healthy_day(lake, "2025")
