"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime, time
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplake.lake import Lake
from shoplake.orders.store import Store
from shoplake.schemas import BRONZE_ROWS, CUSTOMERS, ORDERS, PRODUCTS, RAW_LINES
from shoplake.sources.tables import literal_table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def data_dir(name: str) -> str:
    """Return the named dataset directory under ``TEST_DATA_DIR``, skipping the test if it is missing."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the test tables")
    directory = Path(os.environ["TEST_DATA_DIR"]) / name
    if not directory.is_dir():
        pytest.skip(f"{directory} does not exist")
    return str(directory)


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given schema."""
    return literal_table(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan of ``rows`` with expression IDs stripped, without executing it."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return re.sub(r"#\d+L?", "", output.getvalue())


def local(path: str) -> Path:
    """Convert a ``file:`` URI to a local path."""
    return Path(path.removeprefix("file:"))


def list_data_files(directory: str) -> set[Path]:
    """List data files recursively. File names are unique per write, so an unchanged set means no rewrite."""
    return set(local(directory).rglob("part-*"))


def write_raw_file(lake: Lake, day: date, text: str, name: str = "orders.csv") -> Path:
    """Write a file directly to the raw partition for ``day``, simulating an external writer."""
    path = local(lake.raw_orders.path(day)) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def bronze_row(order_id: int, day: date, **overrides: object) -> tuple:
    """Build a bronze row from default values, applying column ``overrides``."""
    defaults = (
        order_id,
        day,
        1,
        "Ada",
        "ada@example.com",
        1,
        "Mug",
        "Home",
        2,
        5.0,
        10.0,
        "paid",
        day,
    )
    return tuple((dict(zip(BRONZE_ROWS.names, defaults)) | overrides).values())


def order_line(order_id: int, day: date, **overrides: object) -> str:
    """Format a :func:`bronze_row` as a CSV extract line; values are not quoted."""
    return ",".join(
        "" if value is None else str(value)
        for value in bronze_row(order_id, day, **overrides)[:-1]
    )


def lines_table(
    spark: SparkSession, lines: Iterable[tuple[date, str | None]]
) -> DataFrame:
    """Create a DataFrame of extract lines, numbered in input order."""
    return table(
        spark,
        RAW_LINES,
        [(line_no, day, line) for line_no, (day, line) in enumerate(lines)],
    )


def small_store(spark: SparkSession, orders_per_day: Mapping[date, int]) -> Store:
    """Create a store with two customers, one product and the given number of orders per day."""
    timestamps = [
        datetime.combine(day, time.max)
        for day, count in orders_per_day.items()
        for _ in range(count)
    ]
    orders = [
        (i, timestamp, 1 + i % 2, 1, 2, 5.0, 10.0, "paid")
        for i, timestamp in enumerate(timestamps)
    ]
    return Store(
        table(spark, ORDERS, orders),
        table(
            spark,
            CUSTOMERS,
            [(1, "Ada", "ada@example.com"), (2, 'Bo, "B"\nYard', None)],
        ),
        table(spark, PRODUCTS, [(1, "Mug", "Home", 5.0)]),
    )


def run_sql(sql: str, directory: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``directory``."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW \"{path.stem}\" AS FROM '{files}'")
    return pa.table(connection.sql(sql))


def assert_matches_sql(
    result_df: DataFrame, sql: str, directory: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match DuckDB's, optionally in order. Doubles use a tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(sql, directory)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    to_rows = _rows if ordered else _sorted_rows
    for actual_row, expected_row in zip(to_rows(actual), to_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _rows(rows: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in rows.columns)))


def _sorted_rows(rows: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr(
            [
                round(value, 6) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(_rows(rows), key=sort_key)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-9)
    return ours == theirs
