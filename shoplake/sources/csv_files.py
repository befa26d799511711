"""Read and write RFC 4180 CSV files so that text round-trips unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, posexplode_outer, size, when
from pyspark.sql.types import DataType, StructType

from shoplake.errors import LakeError
from shoplake.functions.columns import deduplicate_column_names, with_pushdown_barrier
from shoplake.functions.csv_text import is_lenient_record, split_fields
from shoplake.functions.values import (
    MISSING_MARKERS,
    inferred_type,
    type_rank,
    nullify_missing,
)
from shoplake.sources.csv_records import read_records
from shoplake.sources.tables import require_path

# By default, Spark escapes quotes with a backslash and trims fields on write.
DIALECT = {"header": "true", "escape": '"'}
WRITE_OPTIONS = {
    **DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Cap the file size, because Spark reads each multiline CSV file in a single task.
    "maxRecordsPerFile": "250000",
}
READ_OPTIONS = {
    **DIALECT,
    # The default is NUL, which strips NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # Otherwise columns bind by position and the header is ignored.
    "enforceSchema": "false",
    # Otherwise an unclosed quote silently merges records up to the next quote.
    "unescapedQuoteHandling": "RAISE_ERROR",
    "mode": "FAILFAST",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory ``path`` with CSV files, each with a header.

    Nulls and empty strings both become empty fields. An empty DataFrame produces one header-only file.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read files written by :func:`write_csv`. All columns are strings unless ``schema`` is given.

    The read fails on a malformed record or a header that does not match the schema.
    """
    paths = require_path(spark, path) if isinstance(path, str) else path
    return spark.read.options(**{**READ_OPTIONS, **options}).csv(paths, schema)


def read_inferred_csv(
    spark: SparkSession, path: str, missing: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read CSV files of any size, inferring each column's type from all of its values.

    Empty fields, values in ``missing`` and fields absent from short records become null. Empty lines
    are skipped. Integer columns become ``bigint``, other numeric or all-null columns ``double``, and
    the rest stay strings, so dates and codes such as ``3d`` are preserved. Raises :class:`LakeError`
    on invalid quoting, a record with more fields than the header, or mismatched headers across files.
    """
    text, missing = col("record").cast("string"), ["", *missing]
    records_df = read_records(spark, require_path(spark, path)).filter(text != "")
    parsed_df = records_df.withColumn(
        "fields", when(is_lenient_record(text), split_fields(text))
    )
    typed_columns = (
        nullify_missing(get("fields", position), missing).cast(data_type).alias(name)
        for position, (name, data_type) in enumerate(
            _infer_columns(parsed_df, missing, path).items()
        )
    )
    return (
        records_df.filter(~col("is_first"))
        .select(with_pushdown_barrier(split_fields(text)).alias("fields"))
        .select(*typed_columns)
    )


def _infer_columns(
    records_df: DataFrame, missing: Sequence[str], path: str
) -> dict[str, DataType]:
    """Infer column names and types in a single pass that also validates the file structure."""
    fields_df = records_df.select(
        "is_first", posexplode_outer("fields").alias("place", "field")
    )
    grouped = fields_df.groupBy(
        "place", when(col("is_first"), col("field")).alias("name")
    )
    stats = grouped.agg(
        F.max(type_rank(col("field"), missing)).alias("rank"), count("*").alias("cells")
    ).collect()

    header = sorted(row for row in stats if row.name is not None)
    type_ranks = {row.place: row.rank for row in stats if row.name is None}
    if (
        len({row.place for row in header}) < len(header)
        or len({row.cells for row in header}) > 1
    ):
        raise LakeError(f"a CSV header does not conform to the others in {path}")
    if any(position is None or position >= len(header) for position in type_ranks):
        malformed_row = records_df.filter(
            col("fields").isNull() | (size("fields") > len(header))
        ).first()
        reason = (
            "broken quoting"
            if malformed_row.fields is None
            else "more fields than the header"
        )
        raise LakeError(
            f"line {malformed_row.line_no} of {malformed_row.path} has {reason}"
        )
    if not header:
        raise LakeError(f"{path} has no header")
    names = deduplicate_column_names(row.name for row in header)
    return {
        name: inferred_type(type_ranks.get(position))
        for position, name in enumerate(names)
    }
