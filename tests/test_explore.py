"""Tests for exploring, converting and partitioning tables of unknown schema, and for loading feeds."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from shoplake.errors import LakeError, MissingInputError, UnsafePathError
from shoplake.explore.convert import convert_csv, create_demo_sales
from shoplake.explore.metrics import sum_text_per_key
from shoplake.explore.overview import explore
from shoplake.explore.partition import ensure_date_column, partition_table
from shoplake.explore.profile import profile
from shoplake.explore.roles import ColumnRoles, detect_column_roles
from shoplake.feeds.load import TILLS_FEED, Feed, load_feed
from shoplake.feeds.tables import load_feed_tables, read_cells
from shoplake.functions.values import parse_lenient_number
from shoplake.plans import storage
from shoplake.session import temporary_settings
from tests.support import to_multiset, data_dir, list_data_files, local, run_sql, table


def test_column_roles_follow_candidate_priority_not_column_order():
    assert detect_column_roles(["Revenue", "SALES", "date", "Day"]) == ColumnRoles(
        key="Day", metric="SALES", order="date"
    )
    assert detect_column_roles(["dt", "value"]) == ColumnRoles(
        key="dt", metric="value", order="dt"
    )
    assert detect_column_roles(["day", "tip"]) is detect_column_roles(["sales"]) is None


def test_explore_ranks_aggregates_and_exports_demo_table(spark, tmp_path):
    overview = explore(create_demo_sales(spark), str(tmp_path))
    (export_file,) = list_data_files(str(tmp_path))
    ranking = ["5,30.0", "4,25.0", "7,22.0", "2,20.0", "6,18.0", "3,15.0", "1,10.0"]
    assert export_file.read_text().splitlines() == ["day_key,total_metric", *ranking]
    assert [row.metric_ma3 for row in overview.window.collect()] == [
        10,
        30,
        45,
        60,
        70,
        73,
        70,
    ]
    assert len(overview.head) == 5


def test_explore_without_metric_reports_row_count_and_columns(spark, tmp_path):
    overview = explore(
        table(spark, "Day string, tip double", [("Sun", 1.0)]), str(tmp_path)
    )
    expected = [
        ("count", 1, None, 1.0),
        ("column", 1, "day", None),
        ("column", 2, "tip", None),
    ]
    assert to_multiset(overview.report()) == to_multiset(
        expected
    ) and not list_data_files(str(tmp_path))


def test_strict_sum_rejects_non_numeric_text(spark):
    df = table(spark, "day int, value string", [(1, " +7 "), (1, None), (2, "3d")])
    assert (
        sum_text_per_key(df.filter("day = 1"), "day", "value", strict=True)
        .first()
        .total_metric
        == 7
    )
    with pytest.raises(Exception, match="value is no number: 3d"):
        sum_text_per_key(df, "day", "value", strict=True).collect()


def test_parse_lenient_number_accepts_common_formats(spark):
    expected = {
        "+67": 67.0,
        " 178.2 ": 178.2,
        ".5": 0.5,
        "1e3": 1000.0,
        None: None,
        "3d": None,
        "NaN": None,
    }
    df = table(spark, "text string", zip(expected))
    text_col = col("text")
    assert (
        dict(df.select(text_col, parse_lenient_number(text_col)).collect()) == expected
    )
    assert (
        df.limit(5)
        .select(parse_lenient_number(text_col, strict=True).alias("n"))
        .dropna()
        .count()
        == 4
    )
    with pytest.raises(Exception, match="no number: 3d"):
        df.filter(text_col == "3d").select(
            parse_lenient_number(text_col, strict=True)
        ).collect()


def test_csv_sink_preserves_row_order_across_files(spark):
    tables_dir = data_dir("sf0.001")
    files = sorted(storage.csv_sink(spark, tables_dir).inputFiles())
    keys = [
        line.partition(",")[0]
        for file in files
        for line in local(file).read_text().splitlines()[1:]
    ]
    assert [int(key) if key else None for key in keys] == run_sql(
        storage.CSV_SINK_SQL, tables_dir
    )["day_key"].to_pylist()


def test_dataset_files_are_sorted_by_path(spark):
    tables_dir = data_dir("sf0.001")
    paths = [
        row.path
        for row in storage.dataset_files(spark, tables_dir)
        .filter("bytes > 0")
        .collect()
    ]
    partitions = run_sql(
        "SELECT DISTINCT strftime(extract_day, 'year=%Y/month=%m/day=%d') FROM bronze_orders",
        tables_dir,
    )
    assert paths == sorted(paths) and all(path.endswith(".parquet") for path in paths)
    assert {path.rpartition("/")[0] for path in paths} == set(partitions[0].to_pylist())


def test_profile_supports_maps_and_dotted_column_names(spark):
    rows = [(0.0, {"x": 1, "y": 2}), (-0.0, {"y": 2, "x": 1}), (2.0, None)]
    df = table(spark, "`A.b` double, m map<string,int>", rows)
    assert to_multiset(profile(df)) == to_multiset(
        [("a.b", 1, 3, 0, 2, 0.0, 2.0), ("m", 2, 3, 1, 1, None, None)]
    )


def test_convert_csv_infers_schema_from_all_rows(spark, tmp_path):
    lines = ["id,late.float,when,code"] + ["1,2,2025-01-01,7"] * 5000 + ['NA,2.5,,"3d"']
    (tmp_path / "in.csv").write_text("\r\n".join(lines))
    result = convert_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert [dtype for _, dtype in result.table.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert to_multiset(result.table) == {
        (1, 2.0, "2025-01-01", "7"): 5000,
        (None, 2.5, None, "3d"): 1,
    }
    assert (result.rows, len(result.head)) == (5001, 5)


def test_convert_csv_preserves_quoted_newlines_and_pads_short_records(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'\r\nid,note,none\r\n1,"a\r\nb\rc\n",\r\n\r\n2\r\n3,5" disk\r\n'
    )
    converted_df = convert_csv(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out")
    ).table
    assert converted_df.dtypes == [
        ("id", "bigint"),
        ("note", "string"),
        ("none", "double"),
    ]
    assert to_multiset(converted_df) == to_multiset(
        [(1, "a\r\nb\rc\n", None), (2, None, None), (3, '5" disk', None)]
    )


@pytest.mark.parametrize(
    ("record", "fault"), [("1,2,3", "more fields"), ('1,"open', "broken quoting")]
)
def test_convert_csv_reports_line_number_of_malformed_record(
    spark, tmp_path, record, fault
):
    (tmp_path / "in.csv").write_text(f"a,b\n1,2\n{record}\n4,5\n")
    with pytest.raises(LakeError, match=f"line 3 of .* has {fault}"):
        convert_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))


def test_convert_csv_splits_large_multiline_file_across_tasks(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "id,note\n" + "".join(f'{i},"a\n{i},b"\n' for i in range(20_000))
    )
    with temporary_settings(spark, {"spark.sql.files.openCostInBytes": "1k"}):
        converted_df = convert_csv(
            spark, str(tmp_path / "in.csv"), str(tmp_path / "out")
        ).table
    assert to_multiset(converted_df) == to_multiset(
        (i, f"a\n{i},b") for i in range(20_000)
    )
    assert len(converted_df.inputFiles()) > 1


def test_convert_csv_names_unnamed_columns_and_rejects_mismatched_headers(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(",day,sales\n0,1,2\n")
    assert convert_csv(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).table.columns == ["_c0", "day", "sales"]
    (tmp_path / "in/a.csv").write_text("day,sales\n1,2\n")
    (tmp_path / "in/b.csv").write_text("sales,day\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        convert_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_convert_csv_supports_custom_null_values(spark, tmp_path):
    (tmp_path / "in.csv").write_text("country,n\nNA,n/a\nNO,3\n")
    result = convert_csv(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), missing=["n/a"]
    )
    assert to_multiset(result.table) == to_multiset([("NA", None), ("NO", 3)])


def test_convert_csv_falls_back_to_demo_table_only_for_missing_input(spark, tmp_path):
    assert to_multiset(
        convert_csv(spark, str(tmp_path / "absent.csv"), str(tmp_path / "out")).table
    ) == to_multiset(create_demo_sales(spark))
    (tmp_path / "header.csv").write_text("a,b\n")
    result = convert_csv(spark, str(tmp_path / "header.csv"), str(tmp_path / "out"))
    assert (result.table.columns, result.rows) == (["a", "b"], 0)


def test_ensure_date_column_keeps_existing_dates_and_respects_rows_per_day(spark):
    dated_df = table(spark, "date date", [(None,)])
    assert ensure_date_column(dated_df, ["date"]) is dated_df
    assert ensure_date_column(spark.range(2).toDF("Date"), ["Date"]).columns == [
        "Date_original",
        "row_index",
        "date",
    ]
    three_per_day_df = ensure_date_column(
        spark.range(0, 70, 10), ["id"], rows_per_day=3
    ).orderBy("id")
    assert [row.date.day for row in three_per_day_df.collect()] == [1, 1, 1, 2, 2, 2, 3]


def test_ensure_date_column_assigns_consecutive_dates_and_rejects_overflow(spark):
    dates = dict(
        ensure_date_column(spark.range(40_000), ["id"]).select("id", "date").collect()
    )
    assert dates == {i: date(2024, 1, 1) + timedelta(days=i) for i in range(40_000)}
    with pytest.raises(LakeError, match="at least 3 rows on a day"):
        ensure_date_column(spark.range(5), ["id"], first=date(9999, 12, 30))


def test_partition_table_adds_missing_date_column_and_overwrites_output(
    spark, tmp_path
):
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")
    create_demo_sales(spark).coalesce(1).write.parquet(source)
    spark.range(1).write.parquet(f"{target}/year=1999/month=01/day=01")

    result = partition_table(spark, source, target)

    assert [tuple(row) for row in result.counts.collect()] == [
        (2024, 1, day, 1) for day in range(1, 8)
    ]
    assert [row.path.split("/")[-2] for row in result.files.collect()] == [
        f"day=0{day}" for day in range(1, 8)
    ]
    assert to_multiset(result.dataset.read().select("day", "sales")) == to_multiset(
        create_demo_sales(spark)
    )


def test_partition_table_requires_existing_input_outside_output_path(spark, tmp_path):
    with pytest.raises(MissingInputError):
        partition_table(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    with pytest.raises(UnsafePathError, match="destroy"):
        partition_table(spark, str(tmp_path / "in"), str(tmp_path))


def test_feed_rejects_path_traversal_in_name():
    with pytest.raises(UnsafePathError):
        Feed("..", TILLS_FEED.columns, "date")


def test_load_feed_reads_raw_zone_and_reports_bad_files_and_records(spark, lake):
    # The malformed files are synthetic test data.
    files = {
        "files/tills/d/a.csv": b'\xef\xbb\xbfSALES,extra,Date\r\n1.5,x,2025-08-01\r\n\r\nfooter\r\n"NA",y,soon',
        "files/tills/d/_b.csv": b'note,units\n" two\nlines",3\n',
        "files/tills/d/utf16.csv": "date\n2025-08-01".encode("utf-16"),
        "files/tills/d/cut.csv": b'date\n"2025',
        "files/tills2/d/other.csv": b"date\n2025-08-01",
    }
    lake.raw_zone.write(table(spark, "out_path string, content binary", files.items()))
    result = load_feed(lake, TILLS_FEED)
    assert to_multiset(result.dataset.read().drop("out_path")) == to_multiset(
        [
            (1, date(2025, 8, 1), None, None, 1.5, None, 2025, 8, 1),
            (2, *[None] * 8),
            (1, None, None, 3, None, " two\nlines", None, None, None),
        ]
    )
    assert (result.unreadable_files, result.bad_records, result.problems.count()) == (
        2,
        1,
        3,
    )


def test_load_feed_tables_creates_table_per_source_with_merged_schema(spark, lake):
    # The malformed files are synthetic test data.
    files = {
        "files/shop/d/a.csv": b"N,out_path,n\n1,x,9\n2\n3,y,9,too long\n",
        "files/shop/d/b.csv": b"n,gap\n2.5,NA\n",
        "files/shop/d/header.csv": b"never,used\n",
        "files/shop/d/cut.csv": b'n\n"1',
        "files/Shop/d/a.csv": b"n\n7\n",
    }
    lake.raw_zone.write(table(spark, "out_path string, content binary", files.items()))
    result = load_feed_tables(lake)
    tables = {
        entry.source_id: spark.read.parquet(entry.path).drop("out_path")
        for entry in result.tables
    }
    assert tables["shop"].dtypes[1:] == [
        ("gap", "double"),
        ("n", "double"),
        ("out_path_2", "string"),
    ]
    assert to_multiset(tables["shop"]) == to_multiset(
        [(1, None, 1.0, "x"), (2, None, 2.0, None), (1, None, 2.5, None)]
    )
    assert to_multiset(tables["Shop"]) == to_multiset([(1, 7)]) and (
        result.unreadable_files,
        result.overlong_records,
    ) == (1, 1)


def landed(spark, text_by_path):
    return table(
        spark,
        "out_path string, content binary",
        [(path, text.encode()) for path, text in text_by_path.items()],
    )


def test_job_and_task_counts_do_not_grow_with_source_count(spark, lake):
    sc = spark.sparkContext

    def count_jobs_and_tasks(num_sources, run_name):
        files_df = landed(
            spark, {f"files/s{n}/a.csv": f"own_{n}\n{n}\n" for n in range(num_sources)}
        )
        job_group = lake.path(run_name)
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            cells_df = read_cells(spark, load_feed_tables(lake, files_df).tables)
            actual = to_multiset(cells_df)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        expected = [
            (f"s{n}", f"files/s{n}/a.csv", 1, f"own_{n}", "bigint", n, None, None)
            for n in range(num_sources)
        ]
        assert actual == to_multiset(expected)
        return (
            len(sc.statusTracker().getJobIdsForGroup(job_group)),
            cells_df.rdd.getNumPartitions(),
        )

    baseline_jobs, baseline_tasks = count_jobs_and_tasks(3, "few")
    for run_name in ("many", "many again"):
        num_jobs, num_tasks = count_jobs_and_tasks(60, run_name)
        assert 0 < num_jobs <= baseline_jobs and num_tasks <= baseline_tasks


def test_feed_table_is_split_by_size_and_overwritten_on_reload(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("shoplake.feeds.tables.PART_BYTES", 100_000)
    path = lake.path("bronze/feed_tables/shop")
    spark.range(5).write.parquet(path)
    (unrelated_table,) = load_feed_tables(
        lake, landed(spark, {"files/silent/a.csv": "n\n1\n"})
    ).tables

    def load_and_count_files(num_records):
        text = "n\n" + "".join(f"{num_records + n}\n" for n in range(num_records))
        (shop_table,) = load_feed_tables(
            lake, landed(spark, {"files/shop/a.csv": text})
        ).tables
        expected = to_multiset(
            ("files/shop/a.csv", n + 1, num_records + n) for n in range(num_records)
        )
        assert (
            to_multiset(spark.read.parquet(path)) == expected
            and (local(path) / "_SUCCESS").exists()
        )
        assert (
            to_multiset(
                read_cells(spark, [shop_table]).select(
                    "out_path", "record_no", "bigint_value"
                )
            )
            == expected
        )
        return len(list_data_files(path))

    initial_count, large_count, medium_count, small_count, final_count = map(
        load_and_count_files, (2, 20_000, 6_000, 3, 1)
    )
    assert large_count > medium_count > initial_count == small_count == final_count == 1
    assert to_multiset(unrelated_table.read(spark)) == to_multiset(
        [("files/silent/a.csv", 1, 1)]
    )


def test_spark_reads_feed_table_with_edge_case_column_names(spark, lake):
    text = 'a.b,,"x,\n`y`", n,record_no,É,é\n1,2.5,"two\nlines",NA,9223372036854775808,-7\n'
    (feed_table,) = load_feed_tables(lake, landed(spark, {"top.csv": text})).tables
    values = {
        "": 2.5,
        " n": None,
        "a.b": 1,
        "record_no": 2.0**63,
        "x,\n`y`": "two\nlines",
        "É": -7,
        "é": None,
    }
    assert spark.read.parquet(feed_table.path).dtypes == feed_table.read(spark).dtypes
    assert to_multiset(feed_table.read(spark)) == to_multiset(
        [("top.csv", 1, *values.values())]
    )
    cells_df = read_cells(spark, [feed_table]).drop(
        "out_path", "record_no", "column_type"
    )
    assert to_multiset(cells_df) == to_multiset(
        (
            None,
            name,
            *(
                value if isinstance(value, value_type) else None
                for value_type in (int, float, str)
            ),
        )
        for name, value in values.items()
    )
