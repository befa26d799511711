"""Erase the PII of customers who were deleted from the operational store.

A customer is considered deleted if their ID is missing from ``customers``. Their orders are retained.
Only files and partitions with PII to erase are rewritten. An interrupted job loses no data, and the
next run completes the erasure.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    count_if,
    decode,
    every,
    inline,
    lit,
    overlay,
    regexp_extract,
    reverse,
    struct,
    when,
)

from shoplake.days import days_in
from shoplake.functions.csv_text import FIELD_PATTERN
from shoplake.functions.dates import date_from_parts
from shoplake.lake import Lake
from shoplake.orders.bronze import read_bronze, with_extract_day
from shoplake.orders.lines import validate_lines, is_malformed, is_well_formed
from shoplake.orders.silver import get_monthly_values
from shoplake.schemas import EXTRACT
from shoplake.scratch import disposable_scratch, materialize
from shoplake.sources.file_edits import cut_from_files
from shoplake.sources.partitioned import MONTH_COLUMN

log = logging.getLogger(__name__)

CUSTOMER_DIMENSION = "dim_customer"
PII_COLUMNS = ("customer_name", "customer_email")

# Assume the customer ID is between the second and third commas, even in a malformed line.
_CUSTOMER_ID_PATTERN = r'\A(?:[^,]*+,){2}("?)(-?[0-9]++)\1,'
_BEFORE_NAME_PATTERN = r"\A((?:[^,]*+,){3})"
_NAME_AND_EMAIL_PATTERN = rf"{_BEFORE_NAME_PATTERN}({FIELD_PATTERN}),({FIELD_PATTERN})"


@dataclass(frozen=True)
class RawErasureResult:
    """Rewritten files and quarantine days, and the number of malformed records skipped for lack of a customer ID."""

    files: int
    quarantine_days: list[date]
    unattributed_records: int


def erase_deleted_customers(lake: Lake, customers: DataFrame) -> list[date]:
    """Null out deleted customers' names and emails in bronze and silver; return the rewritten bronze days."""
    with disposable_scratch(lake.spark):
        active_ids = materialize(customers.select("customer_id").distinct())
        days = _erase_from_bronze(lake, active_ids)
        _erase_from_monthly_values(lake, active_ids)
        _erase_from_dimension(lake, active_ids)
    log.info("erased deleted customers from %d bronze partitions", len(days))
    return days


def erase_from_extracts(lake: Lake, customers: DataFrame) -> RawErasureResult:
    """Erase deleted customers' PII from the quarantine and from the raw CSV files, which a reload would re-ingest.

    In a well-formed record, the name and email are blanked. In a malformed one they cannot be located
    reliably, so everything after the customer ID is removed. All other bytes are preserved.
    """
    with disposable_scratch(lake.spark):
        active_ids = materialize(customers.select("customer_id").distinct())
        file_count, unattributed_in_files = _erase_from_files(lake, active_ids)
        days, unattributed_in_quarantine = _erase_from_quarantine(lake, active_ids)
    result = RawErasureResult(
        file_count, days, unattributed_in_files + unattributed_in_quarantine
    )
    log.info("erased deleted customers from the extracts: %s", result)
    return result


def _erase_from_bronze(lake: Lake, active_ids: DataFrame) -> list[date]:
    bronze = lake.bronze
    bronze.recover()
    days = days_in(
        _find_customers_to_erase(read_bronze(lake), active_ids, "extract_day"),
        "extract_day",
    )
    # Rows staged by an interrupted job may still hold any customer's PII; staging this rewrite replaces them.
    if days or bronze.has_staged_rows():
        redacted = _nullify_pii(bronze.read_days(days, annotated=True), active_ids)
        bronze.rewrite(bronze.filed_under(redacted, date_from_parts()))
    return days


def _erase_from_monthly_values(lake: Lake, active_ids: DataFrame) -> None:
    monthly = get_monthly_values(lake, CUSTOMER_DIMENSION)
    monthly.recover()
    months = [
        month
        for (month,) in _find_customers_to_erase(
            monthly.read(), active_ids, MONTH_COLUMN
        )
        .select(MONTH_COLUMN)
        .distinct()
        .collect()
    ]
    if months or monthly.has_staged_rows():
        monthly.rewrite(
            _nullify_pii(
                monthly.read().filter(col(MONTH_COLUMN).isin(months)), active_ids
            )
        )


def _erase_from_dimension(lake: Lake, active_ids: DataFrame) -> None:
    warehouse = lake.warehouse
    if warehouse.has_staged_rows(CUSTOMER_DIMENSION) or (
        warehouse.exists(CUSTOMER_DIMENSION)
        and not _find_customers_to_erase(
            warehouse.table(CUSTOMER_DIMENSION), active_ids
        ).isEmpty()
    ):
        warehouse.rewrite_table(
            CUSTOMER_DIMENSION, lambda df: _nullify_pii(df, active_ids)
        )


def _find_customers_to_erase(
    df: DataFrame, active_ids: DataFrame, *partition_cols: str
) -> DataFrame:
    """Return the IDs and ``partition_cols`` of deleted customers who still have a name or email in ``df``."""
    customers_with_pii = (
        df.dropna(how="all", subset=PII_COLUMNS)
        .select("customer_id", *partition_cols)
        .distinct()
    )
    return customers_with_pii.join(active_ids, "customer_id", "left_anti")


def _nullify_pii(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    redacted_cols = {name: when(col("has_account"), col(name)) for name in PII_COLUMNS}
    return (
        _with_account_flag(df, active_ids)
        .withColumns(redacted_cols)
        .select(*df.columns)
    )


def _with_account_flag(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    return df.join(
        active_ids.withColumn("has_account", lit(True)), "customer_id", "left"
    )


def _erase_from_files(lake: Lake, active_ids: DataFrame) -> tuple[int, int]:
    """Redact the raw files and return the counts of rewritten files and unattributed records.

    Only PII locations are materialized and shuffled, not the record text.
    """
    records = lake.raw_orders.read_records(lake.raw_orders.days(), len(EXTRACT))
    # ISO-8859-1 maps each byte to one character, so string offsets match byte offsets for any file encoding.
    lines = _with_customer_pii(
        records.withColumn("line", decode("record", "ISO-8859-1")).drop("record")
    )
    pii_locations = materialize(
        lines.select(
            "path", "file_bytes", "offset", "customer_id", "unattributed", "personal"
        )
    )
    # Deleted customers are usually few. Materializing gives Spark their size, so it can avoid shuffling pii_locations.
    deleted_ids = materialize(_find_deleted_customers(pii_locations, active_ids))
    ranges_to_remove = (
        pii_locations.join(deleted_ids, "customer_id", "left_semi")
        .select("path", "file_bytes", "offset", inline("personal"))
        .filter(col("length") > 0)
        .withColumn("offset", col("offset") + col("start"))
    )
    return (
        cut_from_files(ranges_to_remove),
        pii_locations.filter("unattributed").count(),
    )


def _find_deleted_customers(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Return the distinct customer IDs in ``df`` that are missing from ``active_ids``.

    Uses a single aggregation instead of an anti join to avoid sorting either side.
    """
    referenced_ids = df.select("customer_id", lit(False).alias("has_account")).dropna()
    grouped = referenced_ids.unionByName(
        active_ids.withColumn("has_account", lit(True))
    ).groupBy("customer_id")
    return (
        grouped.agg(every(~col("has_account")).alias("is_deleted"))
        .filter("is_deleted")
        .select("customer_id")
    )


def _erase_from_quarantine(lake: Lake, active_ids: DataFrame) -> tuple[list[date], int]:
    """Redact the quarantine and return the rewritten days and the count of unattributed records."""

    def remove_span(text: Column, span: Column) -> Column:
        return overlay(text, lit(""), span["start"] + 1, span["length"])

    def with_redacted_line(df: DataFrame) -> DataFrame:
        lines = _with_customer_pii(
            with_extract_day(df).select(struct("*").alias("stored"), "line")
        )
        is_deleted = col("customer_id").isNotNull() & col("has_account").isNull()
        redacted_line = when(
            is_deleted, aggregate(reverse("personal"), "line", remove_span)
        ).otherwise(col("line"))
        return _with_account_flag(lines, active_ids).select(
            "stored.*", "unattributed", redacted_line.alias("erased")
        )

    quarantine = lake.quarantine
    quarantine.recover()
    changed_day = when(col("erased") != col("line"), col("extract_day"))
    days, unattributed_count = (
        with_redacted_line(quarantine.read())
        .agg(collect_set(changed_day), count_if("unattributed"))
        .first()
    )
    if days or quarantine.has_staged_rows():
        redacted = with_redacted_line(
            quarantine.read_days(days, annotated=True)
        ).withColumn("line", col("erased"))
        quarantine.rewrite(quarantine.filed_under(redacted, col("extract_day")))
    return sorted(days), unattributed_count


def _with_customer_pii(lines: DataFrame) -> DataFrame:
    """Add each line's ``customer_id``, an ``unattributed`` flag, and its PII spans as ``personal``."""
    line = col("text")

    def make_span(start: Column, length: Column) -> Column:
        return struct(start.alias("start"), length.alias("length"))

    name_start = F.length(regexp_extract(line, _BEFORE_NAME_PATTERN, 1))
    name_length, email_length = (
        F.length(regexp_extract(line, _NAME_AND_EMAIL_PATTERN, group))
        for group in (2, 3)
    )
    pii_spans = array(
        make_span(name_start, name_length),
        make_span(name_start + name_length + 1, email_length),
    )
    customer_id = regexp_extract(line, _CUSTOMER_ID_PATTERN, 2).try_cast("bigint")
    derived_cols = {
        "line": line,
        "customer_id": customer_id,
        "unattributed": is_malformed() & customer_id.isNull(),
        "personal": when(is_well_formed(), pii_spans).otherwise(
            array(make_span(name_start, F.length(line) - name_start))
        ),
    }
    return validate_lines(lines.withColumn("text", col("line"))).withColumns(
        derived_cols
    )
