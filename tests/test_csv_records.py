"""Tests for CSV record splitting, validated against a line-by-line reference parser. All CSV data is synthetic."""

import gzip
import random
import re
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import lit, spark_partition_id, split_part

from shoplake import tasks
from shoplake.session import temporary_settings
from shoplake.sources import csv_records, file_edits
from shoplake.sources.csv_records import read_records
from shoplake.sources.file_edits import cut_from_files
from tests.support import to_multiset, get_physical_plan, table

FIELD_PATTERN = rb'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
CSV_FRAGMENTS = [b"a", b",", b",", b'"', b"\n", b"\r\n", b"\r", "é".encode()]
CSV_FRAGMENTS += [b'"x\ny",1,2\n', b'",b,"\n', b'1,"\r\n""\r\n\n",3\r\n']
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def parse_records_brute_force(content, num_fields):
    """Yield each record's starting line number, byte offset and content by trying every possible end line."""
    record_pattern = re.compile(
        FIELD_PATTERN
        + b"(?:,"
        + FIELD_PATTERN
        + (b"){%d}" % (num_fields - 1) if num_fields else b")*")
    )
    text = content.removeprefix(BYTE_ORDER_MARK)
    lines, start = re.findall(rb"[^\n]*\n|[^\n]+", text), 0

    def join_lines(end):
        return re.sub(rb"\r?\n\Z", b"", b"".join(lines[start:end]))

    while start < len(lines):
        end = next(
            (
                end
                for end in range(start + 1, len(lines) + 1)
                if record_pattern.fullmatch(join_lines(end))
            ),
            start + 1,
        )
        yield start + 1, len(content) - len(b"".join(lines[start:])), join_lines(end)
        start = end


def expected_records(files, num_fields):
    return to_multiset(
        (name, *record)
        for name, content in files.items()
        for record in parse_records_brute_force(content, num_fields)
    )


def read_all(spark, directory, num_fields):
    records = read_records(spark, str(directory), num_fields).collect()
    return to_multiset(
        (row.path.rpartition("/")[2], row.line_no, row.offset, bytes(row.record))
        for row in records
    )


@pytest.fixture(scope="module")
def files():
    rng = random.Random(1)
    contents = [
        rng.choice([b"", BYTE_ORDER_MARK])
        + b"".join(rng.choices(CSV_FRAGMENTS, k=size))
        for size in range(50)
    ]
    overlapping = b'1,2,"\n' + b'",b,"\n' * 30
    unterminated = b'1,2,"' + b"line\n" * 40
    return {
        f"{i} x.csv": content
        for i, content in enumerate(
            [*contents, overlapping, unterminated, unterminated + b'"']
        )
    }


@pytest.mark.parametrize(
    ("split_bytes", "fields"), [(1, 3), (7, 3), (64, None), (1 << 20, 3)]
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, files, split_bytes, fields
):
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        assert read_all(spark, tmp_path, fields) == expected_records(files, fields)


def test_many_small_files_are_read_in_one_task(spark, tmp_path, files):
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert read_records(spark, str(tmp_path), 3).rdd.getNumPartitions() == 1


def test_task_assignment_groups_by_directory_and_splits_large_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tasks, "FILE_BYTES_PER_TASK", 16)
    cores = spark.sparkContext.defaultParallelism
    file_counts = {"a": 2, "b": 2, "hot": 4 * cores, "z": 3}
    for directory, count in file_counts.items():
        (tmp_path / directory).mkdir()
        for i in range(count):
            (tmp_path / directory / f"{i}.csv").write_bytes(b"1,2\n")

    records_df = read_records(
        spark, [str(tmp_path / directory) for directory in file_counts]
    )

    partition_counts_df = records_df.groupBy(
        split_part("path", lit("/"), lit(-2)), spark_partition_id()
    ).count()
    hot_counts = [("hot", task + 1, 4) for task in range(cores)]
    assert to_multiset(partition_counts_df) == to_multiset(
        [("a", 0, 2), ("b", 0, 2), *hot_counts, ("z", cores + 1, 3)]
    )


def test_compressed_file_is_read_in_blocks(spark, tmp_path, files, monkeypatch):
    monkeypatch.setattr(csv_records, "BLOCK_BYTES", 50)
    uncompressed = {"all.csv.gz": b"".join(list(files.values())[-8:])}
    (tmp_path / "all.csv.gz").write_bytes(gzip.compress(uncompressed["all.csv.gz"]))
    assert read_all(spark, tmp_path, 3) == expected_records(uncompressed, 3)


@pytest.mark.parametrize(
    ("name", "pack", "unpack"),
    [("a", bytes, bytes), ("a.gz", gzip.compress, gzip.decompress)],
)
def test_byte_range_removal_is_idempotent(spark, tmp_path, name, pack, unpack):
    file = tmp_path / name
    size = file.write_bytes(pack(b"0123456789"))
    byte_ranges = [
        (f"file:{file}", size, offset, length) for offset, length in [(6, 2), (0, 3)]
    ]
    for _ in range(2):
        cut_from_files(
            table(
                spark,
                "path string, file_bytes long, offset long, length int",
                byte_ranges,
            )
        )
    assert unpack(file.read_bytes()) == b"34589" and list(tmp_path.iterdir()) == [file]


def test_byte_range_removal_batches_small_files_into_tasks(
    spark, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    files = [tmp_path / str(i) for i in range(5 * cores)]
    byte_ranges = [
        (f"file:{file}", file.write_bytes(b"0123"), offset, 1)
        for offset in (2, 0)
        for file in files
    ]
    monkeypatch.setattr(
        file_edits,
        "map_batches",
        map_batches_spy := MagicMock(wraps=file_edits.map_batches),
    )

    assert (
        cut_from_files(
            table(
                spark,
                "path string, file_bytes long, offset long, length int",
                byte_ranges,
            )
        )
        == 5 * cores
    )

    assert {file.read_bytes() for file in files} == {b"13"}
    assert f"hashpartitioning(path, {cores})" in get_physical_plan(
        map_batches_spy.call_args.args[0]
    )
