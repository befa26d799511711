"""Reconcile orders across lake layers and report how a load changed the star schema."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    nullif,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from shoplake.days import days_in
from shoplake.functions.dates import is_on_days
from shoplake.functions.money import sum_money
from shoplake.lake import Lake
from shoplake.orders.bronze import read_bronze
from shoplake.orders.lines import validate_files, is_malformed, is_well_formed
from shoplake.orders.silver import (
    DIMENSIONS,
    FACT_TABLE,
    build_dimension,
    read_facts,
    get_pending_days,
)
from shoplake.schemas import EXTRACT, FACT_ORDERS, STORED_FACTS
from shoplake.scratch import materialize
from shoplake.sources.tables import day_table, literal_table

MEMBER_KEY_COLUMNS = ["dimension", "member_id"]
DIMENSION_NAMES = ["customer", "product"]


def audit_layers(lake: Lake, days: Collection[date] | None = None) -> DataFrame:
    """Reconcile the raw CSV, bronze partitions and facts for ``days`` (default: every day in any layer).

    Returns one row per ``extract_day`` with ``raw_rows`` and ``bad_lines`` (both null without a completed
    extract), ``bronze_rows``, ``fact_rows`` and ``stale_layer``. The stale layer is the first that differs
    from its upstream layer: ``bronze`` for any of the twelve columns, ``silver`` for the facts, otherwise
    null. Rows are compared by summing their hashes, so only a few aggregates per day are shuffled.
    """
    raw = lake.raw_orders
    extracted_days = list(filter(raw.is_ready, raw.days() if days is None else days))
    raw_summary_df = (
        validate_files(raw, extracted_days)
        .groupBy("extract_day")
        .agg(
            count_if(is_well_formed()).alias("raw_rows"),
            count_if(is_malformed()).alias("bad_lines"),
            F.sum(when(is_well_formed(), _row_hash(EXTRACT))).alias("raw_surplus"),
        )
    )
    requested_df, extracted_df = (
        day_table(lake.spark, dates, "extract_day")
        for dates in (days or (), extracted_days)
    )
    zero_counts_df = extracted_df.withColumns({"raw_rows": lit(0), "bad_lines": lit(0)})
    totals_df = _aggregate_summaries(
        [
            raw_summary_df,
            zero_counts_df,
            requested_df,
            *_summarize_bronze_and_facts(lake, days),
        ]
    )

    bronze_differs = (col("raw_rows") != col("bronze_rows")) | (col("raw_surplus") != 0)
    stale = when(col("raw_rows").isNotNull() & bronze_differs, "bronze").when(
        _facts_differ(), "silver"
    )
    return totals_df.select(
        "extract_day",
        "raw_rows",
        "bad_lines",
        "bronze_rows",
        "fact_rows",
        stale.alias("stale_layer"),
    )


def days_with_stale_facts(lake: Lake, days: Collection[date]) -> list[date]:
    """Return the subset of ``days`` whose fact rows do not match their bronze partition."""
    return days_in(
        _aggregate_summaries(_summarize_bronze_and_facts(lake, days)).filter(
            _facts_differ()
        ),
        "extract_day",
    )


def dimensions_are_current(lake: Lake) -> bool:
    """Return whether the star schema is fully loaded and both dimensions match a rebuild from bronze."""

    def compute_checksum(df: DataFrame, schema: StructType) -> tuple:
        return tuple(df.agg(count("*"), F.sum(_row_hash(schema))).first())

    return get_pending_days(lake) == set() and all(
        lake.warehouse.exists(name)
        and compute_checksum(lake.warehouse.table(name), schema)
        == compute_checksum(build_dimension(read_bronze(lake), schema), schema)
        for name, schema in DIMENSIONS.items()
    )


def snapshot_members(lake: Lake) -> DataFrame:
    """Materialize a snapshot of the ``dimension`` and ``member_id`` of every row in both dimensions."""
    return materialize(_read_dimension_members(lake))


def diff_members(lake: Lake, snapshot_df: DataFrame) -> DataFrame:
    """Label each member ``added``, ``removed`` or ``kept`` since the snapshot, with current fact count and revenue."""
    sales_df = (
        read_facts(lake)
        .withColumnsRenamed({f"{dim}_id": dim for dim in DIMENSION_NAMES})
        .unpivot("order_total", DIMENSION_NAMES, *MEMBER_KEY_COLUMNS)
        .groupBy(*MEMBER_KEY_COLUMNS)
        .agg(count("*").alias("fact_rows"), sum_money("order_total").alias("revenue"))
    )
    change_type = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .otherwise("kept")
    )
    return (
        snapshot_df.withColumn("before", lit(True))
        .join(
            _read_dimension_members(lake).withColumn("after", lit(True)),
            MEMBER_KEY_COLUMNS,
            "full",
        )
        .select(*MEMBER_KEY_COLUMNS, change_type.alias("change"))
        .join(sales_df, MEMBER_KEY_COLUMNS, "left")
        .fillna(0)
    )


def _read_dimension_members(lake: Lake) -> DataFrame:
    member_dfs = [
        lake.warehouse.table(f"dim_{dim}").select(lit(dim), f"{dim}_id")
        for dim in DIMENSION_NAMES
    ]
    return reduce(DataFrame.union, member_dfs).toDF(*MEMBER_KEY_COLUMNS)


def _summarize_bronze_and_facts(
    lake: Lake, days: Collection[date] | None
) -> list[DataFrame]:
    """Return daily row counts and hash sums for bronze and the fact table.

    Hash sums are positive for the upstream layer and negative for the downstream one, so each
    ``*_surplus`` column nets to zero when the two layers match.
    """
    facts_df = (
        read_facts(lake)
        if lake.warehouse.exists(FACT_TABLE)
        else literal_table(lake.spark, [], STORED_FACTS)
    )
    if days is not None:
        facts_df = facts_df.filter(is_on_days(col("extract_day"), days))
    row_count = count("*")
    fact_hash_sum = F.sum(_row_hash(FACT_ORDERS))
    bronze_summary_df = (
        read_bronze(lake, days)
        .groupBy("extract_day")
        .agg(
            row_count.alias("bronze_rows"),
            (-F.sum(_row_hash(EXTRACT))).alias("raw_surplus"),
            fact_hash_sum.alias("bronze_surplus"),
        )
    )
    fact_summary_df = facts_df.groupBy("extract_day").agg(
        row_count.alias("fact_rows"), (-fact_hash_sum).alias("bronze_surplus")
    )
    return [bronze_summary_df, fact_summary_df]


def _aggregate_summaries(summaries: list[DataFrame]) -> DataFrame:
    df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    totals_df = df.groupBy("extract_day").agg(
        *(F.sum(name).alias(name) for name in df.drop("extract_day").columns)
    )
    return totals_df.fillna(0, ["bronze_rows", "fact_rows"])


def _facts_differ() -> Column:
    return (col("bronze_rows") != col("fact_rows")) | (col("bronze_surplus") != 0)


def _row_hash(schema: StructType) -> Column:
    """Hash the columns in ``schema``, treating empty strings as null, as CSV does.

    ``xxhash64`` skips nulls, so each column's null flag is hashed as well.
    """
    string_columns = {field.name for field in schema if field.dataType == StringType()}
    values = [
        nullif(name, lit("")) if name in string_columns else col(name)
        for name in schema.names
    ]
    return xxhash64(*values, *map(isnull, values)).cast("decimal(28, 0)")
