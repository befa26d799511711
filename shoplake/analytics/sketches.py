"""Approximate aggregations using bounded-size sketches. Only sketches are shuffled, never input rows."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import BinaryType, DateType, LongType

from shoplake.functions.dates import month_start
from shoplake.lake import Lake
from shoplake.schemas import build_schema
from shoplake.sources.keyed import KeyedTable
from shoplake.sources.tables import day_table

# 2^15 HyperLogLog registers give a standard error of 0.6% using 32 kB per day.
HLL_LG_CONFIG_K = 15
ACTIVE_WINDOW_DAYS = (1, 7, 30)
DAILY_SKETCH_SCHEMA = build_schema(
    extract_day=DateType(),
    order_date=DateType(),
    row_count=LongType(),
    sketch=BinaryType(),
)

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HEAVY_HITTER_THRESHOLD = 0.005

# Per-partition sketches are pre-aggregated into this many buckets before the final merge.
MERGE_BUCKETS = 256


def customer_sketches(lake: Lake) -> KeyedTable:
    """Return the table storing a ``row_count`` and customer HLL ``sketch`` per ``extract_day`` and ``order_date``."""
    return KeyedTable(
        lake.spark,
        lake.path("warehouse/customer_sketches"),
        DAILY_SKETCH_SCHEMA,
        ["extract_day"],
    )


def update_sketches(
    table: KeyedTable, partitions: DataFrame, days: Collection[date] = ()
) -> None:
    """Overwrite the sketches for complete, reloaded bronze ``partitions`` without reading other partitions.

    Pass the loaded ``days`` if any of their partitions may be empty.
    """
    agg_exprs = count("*").alias("row_count"), hll_sketch_agg(
        "customer_id", HLL_LG_CONFIG_K
    ).alias("sketch")
    sketches = partitions.groupBy("extract_day", "order_date").agg(*agg_exprs)
    table.merge(
        sketches.unionByName(
            day_table(table.spark, days, "extract_day"), allowMissingColumns=True
        )
    )


def active_customers(
    sketches: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate ``active_<n>d``, the distinct customers in each trailing ``n``-day window, from daily sketches."""
    age = col("age")

    def estimate_active_customers(days: int) -> Column:
        return hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch"))))

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("order_date", age).alias("order_date"))
        .agg(
            F.sum(when(age == 0, col("row_count"))).alias("row_count"),
            *(
                estimate_active_customers(days).alias(f"active_{days}d")
                for days in window_days
            ),
        )
        .dropna(subset="row_count")
    )


def order_value_quantiles(bronze: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of ``order_total`` per month and category."""
    estimates = percentile_approx(
        "order_total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        bronze.dropna(subset="order_total")
        .groupBy(month_start("order_date").alias("order_month"), "category")
        .agg(count("*").alias("row_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def find_heavy_hitters(
    facts: DataFrame,
    dimensions: Mapping[str, str],
    threshold: float = HEAVY_HITTER_THRESHOLD,
) -> DataFrame:
    """Find dimension members whose share of rows exceeds ``threshold``. ``dimensions`` maps names to id columns.

    There are no false negatives, and members below half the threshold are never reported. The frequent-items
    sketch is sized so that the error in each estimated share is less than a tenth of ``threshold``.
    """
    top_k = lit(math.ceil(2 / threshold))
    max_items_tracked = lit(math.ceil(40 / threshold))
    members = facts.select(
        *(col(id_col).alias(name) for name, id_col in dimensions.items())
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    most_frequent = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        members.unpivot([], list(dimensions), "dimension", "member_id")
        .withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
        .groupBy("dimension", "lane")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("member_id"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy("dimension")
        .agg(most_frequent.alias("members"), F.sum("rows").alias("total_rows"))
        .select(
            "dimension",
            inline("members").alias("member_id", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") > col("total_rows") * threshold * 0.75)
    )
