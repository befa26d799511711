"""Parse landed payloads into records.

A feed file is a landed file with a ``.csv`` extension whose content is valid UTF-8 and valid CSV
with at least one record. The first record is the header. Data records are the subsequent records
with the same field count as the header, which excludes footers and truncated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    is_valid_utf8,
    size,
    transform,
    when,
)

from shoplake.functions.columns import ascii_lower, with_pushdown_barrier
from shoplake.functions.csv_text import (
    extract_first_record,
    is_document,
    split_fields,
    split_records,
    strip_byte_order_mark,
)
from shoplake.functions.files import extract_source_from_path


def with_headers(files: DataFrame) -> DataFrame:
    """Filter to ``*.csv`` files and add ``source_id``, ``text`` and lowercase ``column_names``.

    ``column_names`` is null if the file is not a valid feed file.
    """
    text = col("text")
    header = when(
        is_valid_utf8(text) & is_document(text), ascii_lower(extract_first_record(text))
    )
    return (
        files.filter(col("out_path").endswith(".csv"))
        .withColumn("text", strip_byte_order_mark(col("content").cast("string")))
        .withColumn("header", with_pushdown_barrier(header))
        .withColumn("column_names", with_pushdown_barrier(split_fields(col("header"))))
        .withColumn("source_id", extract_source_from_path(col("out_path")))
        .drop("content", "header")
    )


def feed_files(files: DataFrame) -> DataFrame:
    """Filter ``files`` to valid feed files. See :func:`with_headers` for the output columns."""
    return with_headers(files).filter(col("column_names").isNotNull())


def later_records() -> Column:
    """Return a feed file's records after the header, each as an array of fields."""
    return transform(
        F.filter(split_records(col("text")), lambda _, index: index > 0), split_fields
    )


def data_records(records: Column | None = None) -> Column:
    """Return the non-header records whose field count matches the header."""
    candidates = later_records() if records is None else records
    return F.filter(candidates, lambda fields: size(fields) == size("column_names"))


def with_record_counts(feeds_df: DataFrame) -> DataFrame:
    """Add counts of data records (``row_count``) and records with the wrong field count (``bad_records``)."""
    records = col("records")
    parsed_df = feeds_df.withColumn(
        "records",
        with_pushdown_barrier(when(col("column_names").isNotNull(), later_records())),
    )
    return (
        parsed_df.withColumn(
            "row_count", array_size(data_records(records)).cast("bigint")
        )
        .withColumn("bad_records", array_size(records) - col("row_count"))
        .drop("records")
    )


def get_field_by_name(name: Column | str) -> Column:
    """Return the value in ``fields`` for the first column matching ``name``, or null if there is none."""
    return get("fields", (array_position("column_names", name) - 1).cast("int"))
