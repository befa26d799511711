"""Validate raw extract lines and parse them into typed columns.

Validation preserves a line's other columns and adds a ``reason``: null for a
well-formed line, ``header`` for a header, and otherwise the first of these errors that applies.

``blank``        the line is null or empty
``quoting``      it is not exactly one CSV record
``field_count``  it does not have the extract's twelve fields
``missing``      an ID or the order date is empty
``bad_value``    a field cannot be parsed as its data type

For the last two, ``field_name`` is the leftmost field with that error. Well-formed lines have the
extract's twelve typed columns; invalid ones keep their raw text in ``line``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    size,
    struct,
    substring_index,
    when,
)

from shoplake.functions.columns import with_pushdown_barrier
from shoplake.functions.csv_text import is_record, split_fields
from shoplake.functions.values import cast_to_type
from shoplake.schemas import EXTRACT, ORIGIN, REJECTS
from shoplake.sources.raw_days import RawDayDataset

HEADER_LINE = ",".join(EXTRACT.names)
HEADER = "header"
REQUIRED_FIELDS = ("order_id", "order_date", "customer_id", "product_id")

_FIELD_TYPES = {field.name: field.dataType.simpleString() for field in EXTRACT}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate the ``line`` column of a batch or streaming DataFrame."""
    line = col("line")
    fields = when(is_record(line), split_fields(line))
    line_error = (
        when(line.isNull() | (line == ""), "blank")
        .when(line == HEADER_LINE, HEADER)
        .when(col("fields").isNull(), "quoting")
        .when(size("fields") != len(EXTRACT), "field_count")
    )
    return _validate_fields(lines.withColumn("fields", fields), line_error)


def validate_files(dataset: RawDayDataset, days: Sequence[date]) -> DataFrame:
    """Validate the CSV files for ``days``, adding the ``ORIGIN`` lineage columns and the line number as ``line_id``."""
    dataset.require_ready(days)
    return validate_lines(
        dataset.read_records(days, len(EXTRACT)).select(
            "extract_day",
            "line_no",
            col("line_no").alias("line_id"),
            substring_index("path", "/", -1).alias("source_file"),
            col("record").cast("string").alias("line"),
        )
    )


def is_well_formed() -> Column:
    """Return a predicate matching lines that passed validation and can be loaded."""
    return col("reason").isNull()


def is_malformed() -> Column:
    """Return a predicate matching lines that failed validation, excluding headers."""
    return col("reason") != HEADER


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the typed fields of the well-formed lines, with ``extract_day`` and any lineage columns."""
    return validated.filter(is_well_formed()).select(
        *EXTRACT.names, *_get_lineage_columns(validated)
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the malformed lines, unchanged, with their rejection reasons."""
    return validated.filter(is_malformed()).select(
        *REJECTS.names, *_get_lineage_columns(validated)
    )


def _get_lineage_columns(validated: DataFrame) -> list[str]:
    return [
        "extract_day",
        *(name for name in ORIGIN.names if name in validated.columns),
    ]


def _validate_fields(lines: DataFrame, line_error: Column) -> DataFrame:
    """Cast and validate the ``fields`` array. A ``line_error`` takes precedence over field-level errors."""
    raw_values = {
        name: nullif(get("fields", index), lit(""))
        for index, name in enumerate(_FIELD_TYPES)
    }
    record = struct(
        *(
            cast_to_type(raw_values[name], data_type).alias(name)
            for name, data_type in _FIELD_TYPES.items()
        )
    )

    error = when(line_error.isNotNull(), _error_struct(line_error))
    for name in REQUIRED_FIELDS:
        error = error.when(
            raw_values[name].isNull(), _error_struct(lit("missing"), name)
        )
    for name in (
        name for name, data_type in _FIELD_TYPES.items() if data_type != "string"
    ):
        cast_failed = raw_values[name].isNotNull() & col("record")[name].isNull()
        error = error.when(cast_failed, _error_struct(lit("bad_value"), name))

    validated = lines.withColumn("record", record).withColumn(
        "fault", with_pushdown_barrier(error)
    )
    invalid_line = when(col("fault").isNotNull(), col("line"))
    passthrough_cols = [
        name for name in lines.columns if name not in ("line", "fields")
    ]
    return validated.select(
        *passthrough_cols, "record.*", "fault.*", invalid_line.alias("line")
    )


def _error_struct(reason: Column, field_name: str | None = None) -> Column:
    return struct(
        reason.alias("reason"), lit(field_name).cast("string").alias("field_name")
    )
