"""Profile feed files: columns, inferred types, schema drift and top days by metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    asc,
    col,
    count,
    desc,
    explode,
    inline,
    size,
    split,
    struct,
    transform,
    when,
)

from shoplake.explore.metrics import TEXT_SUM_DECIMALS, TOP_KEYS_LIMIT
from shoplake.explore.roles import (
    KEY_COLUMN_CANDIDATES,
    METRIC_COLUMN_CANDIDATES,
    ORDER_COLUMN_CANDIDATES,
    find_first_matching_column,
)
from shoplake.feeds.parse import (
    data_records,
    feed_files,
    get_field_by_name,
    with_record_counts,
)
from shoplake.functions.columns import with_pushdown_barrier, precise_sum
from shoplake.functions.values import (
    as_number,
    is_missing,
    type_name_from_rank,
    type_rank,
    nullify_missing,
)
from shoplake.operators.joins import with_group_totals
from shoplake.operators.ranking import top_k_per_group
from shoplake.scratch import materialize


def describe_feeds(files: DataFrame) -> DataFrame:
    """Return each feed file's column names, record counts, and detected key, metric and order columns."""
    column_names = col("column_names")
    return with_record_counts(feed_files(files)).select(
        "out_path",
        "column_names",
        "row_count",
        "bad_records",
        find_first_matching_column(column_names, KEY_COLUMN_CANDIDATES).alias(
            "key_column"
        ),
        find_first_matching_column(column_names, METRIC_COLUMN_CANDIDATES).alias(
            "metric_column"
        ),
        find_first_matching_column(column_names, ORDER_COLUMN_CANDIDATES).alias(
            "order_column"
        ),
    )


def column_types(files: DataFrame) -> DataFrame:
    """Return the null count, inferred ``file_type`` and source-wide ``common_type`` of each feed file column.

    The common type is the widest type inferred for that column name across the source's files.
    """

    def profile_column(name: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("position"),
            name.alias("column_name"),
            size(F.filter("records", lambda fields: is_missing(fields[index])))
            .cast("bigint")
            .alias("null_count"),
            array_max(
                transform("records", lambda fields: type_rank(fields[index]))
            ).alias("rank"),
        )

    column_stats_df = (
        feed_files(files)
        .withColumn("records", with_pushdown_barrier(data_records()))
        .select(
            "out_path", "source_id", inline(transform("column_names", profile_column))
        )
    )
    widened_df = with_group_totals(
        materialize(column_stats_df),
        ["source_id", "column_name"],
        "out_path",
        widest=(F.max, col("rank")),
    )
    return widened_df.select(
        "out_path",
        "position",
        "column_name",
        "null_count",
        type_name_from_rank(col("rank")).alias("file_type"),
        type_name_from_rank(col("widest")).alias("common_type"),
    )


def header_layouts(files: DataFrame) -> DataFrame:
    """Return each source's header layouts and their schema ``drift`` from its most frequent layout."""
    layouts_df = (
        feed_files(files)
        .groupBy("source_id", array_join("column_names", ",").alias("layout"))
        .agg(
            count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
    with_baseline_df = with_group_totals(
        materialize(layouts_df),
        ["source_id"],
        "layout",
        usual=(F.min, struct(-col("files"), "layout")),
    )
    column_names = split("layout", ",")
    baseline_names = split("usual.layout", ",")
    has_added_columns = size(array_except(column_names, baseline_names)) > 0
    has_dropped_columns = size(array_except(baseline_names, column_names)) > 0
    drift = (
        when(col("layout") == col("usual.layout"), "usual")
        .when(has_added_columns & has_dropped_columns, "changed")
        .when(has_added_columns, "added")
        .when(has_dropped_columns, "dropped")
        .otherwise("reordered")
    )
    return with_baseline_df.withColumn("drift", drift).drop("usual")


def best_days(files: DataFrame, k: int = TOP_KEYS_LIMIT) -> DataFrame:
    """Return each source's top ``k`` keys by metric total. Key and metric columns are detected per file."""
    column_names = col("column_names")
    total = F.round(precise_sum(col("value")), TEXT_SUM_DECIMALS)
    totals_df = (
        feed_files(files)
        .withColumns(
            {
                "key": find_first_matching_column(column_names, KEY_COLUMN_CANDIDATES),
                "metric": find_first_matching_column(
                    column_names, METRIC_COLUMN_CANDIDATES
                ),
            }
        )
        .dropna(subset=["key", "metric"])
        .withColumn("fields", explode(data_records()))
        .select(
            "source_id",
            nullify_missing(get_field_by_name(col("key"))).alias("day_key"),
            as_number(get_field_by_name(col("metric"))).alias("value"),
        )
        .groupBy("source_id", "day_key")
        .agg(total.alias("total_metric"), count("value").alias("records"))
        .filter(col("day_key").isNotNull() & (col("records") > 0))
    )
    top_keys_df = top_k_per_group(
        totals_df, ["source_id"], [desc("total_metric"), asc("day_key")], k
    )
    return top_keys_df.select(
        "source_id", "position", "day_key", "total_metric", "records"
    )
