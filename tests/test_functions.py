"""Tests for column expressions and date argument parsing."""

import hashlib
import itertools
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shoplake.days import get_date_range, get_trailing_days, parse_day
from shoplake.errors import InvalidDayError
from shoplake.functions import csv_text, dates, files, money, values
from shoplake.functions.columns import ascii_lower, column, precise_sum
from tests.awkward import csv_record
from tests.support import table


def evaluate(spark, column_fn, inputs, dtype="string"):
    """Apply ``column_fn`` to each input and return a dict mapping inputs to results."""
    df = table(spark, f"value {dtype}", [(value,) for value in inputs])
    return dict(
        zip(
            inputs,
            (result for (result,) in df.select(column_fn(col("value"))).collect()),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    "text",
    [
        "2025",
        "2025-8-5",
        "20250805",
        "2025-02-30",
        "2025-08-05\n",
        "2025-08-05'--",
        "",
        None,
    ],
)
def test_parse_day_rejects_invalid_iso_dates(text):
    with pytest.raises(InvalidDayError):
        parse_day(text)


def test_date_ranges_are_inclusive():
    expected = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    assert (
        get_date_range("2024-02-28", "2024-03-01")
        == get_trailing_days("2024-03-01", 3)
        == expected
    )
    with pytest.raises(InvalidDayError):
        get_date_range("2024-03-01", "2024-02-28")


@pytest.mark.parametrize(
    ("function", "good", "bad"),
    [
        (
            values.as_integer,
            {"007": 7, "-9223372036854775808": -(2**63)},
            ["+1", "1.0", " 1", "1\n", "٣", str(2**63)],
        ),
        (
            values.as_number,
            {"1": 1.0, "-2.5E-1": -0.25},
            [".5", "5.", "3d", "NaN", "Infinity", "1e999", "-1e999", ""],
        ),
        (
            values.as_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025", "2025-2-3", "2025-02-29", "0000-01-01"],
        ),
    ],
)
def test_string_casts_require_exact_format(spark, function, good, bad):
    assert evaluate(spark, function, [*good, *bad]) == good | dict.fromkeys(bad)


def test_type_inference_selects_narrowest_type(spark):
    expected = {
        "12": "bigint",
        "1.0": "double",
        str(2**63): "double",
        "2025-01-01": "string",
        "NA": None,
        "": None,
    }
    assert (
        evaluate(
            spark,
            lambda text: values.type_name_from_rank(values.type_rank(text)),
            list(expected),
        )
        == expected
    )


def test_split_fields_round_trips_all_short_fields(spark):
    fields = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product('",\n\r\\ a', repeat=size)
    ]
    rows = [[field, "x", field] for field in fields]
    records = {
        csv_record(row, quote_all): row for row in rows for quote_all in (False, True)
    }
    assert evaluate(spark, csv_text.split_fields, list(records)) == records
    assert all(evaluate(spark, csv_text.is_record, list(records)).values())


def test_is_record_rejects_malformed_quoting(spark):
    assert not any(
        evaluate(
            spark,
            csv_text.is_record,
            ['"open', 'a"b', '"a"b', ' "a"', "a\nb", "a\r", '"""'],
        ).values()
    )


def test_split_records_handles_large_documents(spark):
    records = [csv_record([i, 'say "hi"\n' * 3]) for i in range(100_000)] + [
        csv_record(['"' * 200_000])
    ]
    document = "\r\n\n".join(records)
    assert evaluate(spark, csv_text.is_document, [document])[document]
    assert evaluate(spark, csv_text.split_records, [document])[document] == records


def test_url_filename_preserves_query_and_fragment(spark):
    expected = {
        "https://x/a%20b.csv?v=1#top": "a%20b.csv?v=1#top",
        "https://x/": "download.bin",
        "bare": "bare",
    }
    assert evaluate(spark, files.url_filename, list(expected)) == expected


def test_is_safe_path_rejects_traversal_and_invalid_paths(spark):
    safe = ["a", "files/_a/..b/c:d", "é" * 127]
    unsafe = ["", "/a", "a/", "a//b", "../a", "a/./b", "a\0", "é" * 128]
    expected = dict.fromkeys(safe, True) | dict.fromkeys(unsafe, False)
    assert evaluate(spark, files.is_safe_path, list(expected)) == expected


def test_checksums_are_sha256(spark):
    payloads = [b"", bytes(range(256))]
    assert evaluate(spark, files.checksum, payloads, "binary") == {
        p: hashlib.sha256(p).hexdigest() for p in payloads
    }


def test_iso_second_preserves_timestamp_in_dst_gap(spark):
    timestamp = datetime(2025, 9, 7, 0, 30, 5, 999999)
    assert evaluate(spark, dates.iso_second, [timestamp], "timestamp_ntz") == {
        timestamp: "2025-09-07T00:30:05"
    }


def test_partition_paths_are_zero_padded(spark):
    expected = {date(987, 8, 5): "year=0987/month=08/day=05", None: None}
    assert evaluate(spark, dates.partition_path, list(expected), "date") == expected


def test_date_filter_matches_only_requested_days(spark):
    days = get_date_range("2025-01-01", "2025-01-04")
    actual = evaluate(
        spark, lambda day: dates.is_on_days(day, [days[0], days[2]]), days, "date"
    )
    assert list(actual.values()) == [True, False, True, False]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_money_is_exact_regardless_of_partitioning(spark, partitions):
    assert (
        spark.range(0, 100_000, 1, partitions).agg(money.sum_money(lit(0.1))).first()[0]
        == 10_000.0
    )


def test_precise_sum_preserves_precision_with_mixed_magnitudes(spark):
    value = when(col("id") == 0, 1e9).otherwise(0.1)
    assert (
        spark.range(0, 1_000_001, 1, 1).agg(F.round(precise_sum(value), 6)).first()[0]
        == 1_000_100_000.0
    )


def test_ascii_lower_preserves_non_ascii_characters(spark):
    assert evaluate(spark, ascii_lower, ["ÉtÉ Zİ"]) == {"ÉtÉ Zİ": "ÉtÉ zİ"}


def test_column_names_support_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.`b").select(column("a.`b")).first()[0] == 0
