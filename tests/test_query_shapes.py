"""Tests for physical plan properties that keep queries fast on large, skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, floor, when

from shoplake.functions.dates import is_on_days
from shoplake.operators.joins import join_aggregate
from shoplake.operators.ranking import max_row_per_key
from shoplake.orders.extract import extract_rows, with_customers
from shoplake.orders.lines import validate_lines, get_valid_rows
from shoplake.plans import analytics, explore, files
from shoplake.plans.inputs import open_store
from shoplake.session import temporary_settings
from shoplake.sources.tables import read_table
from shoplake.tasks import is_clustered
from tests.support import to_multiset, data_dir

# Simulate large inputs by disabling automatic broadcast joins and lowering the AQE skew thresholds.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture(scope="module")
def shop():
    return data_dir("sf0.001")


@pytest.fixture
def plan_of(spark, capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_executed_plan(df):
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


def test_extract_day_filter_is_pushed_down_as_range(spark, shop, plan_of):
    day_df = extract_rows(open_store(spark, shop)).filter(
        is_on_days(col("order_date"), [date(2025, 8, 15)])
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date.*LessThan\(order_date",
        plan_of(day_df),
    )


def test_revenue_ranking_prunes_string_columns_and_avoids_global_sort(
    spark, shop, plan_of
):
    plan = plan_of(analytics.top_days_by_revenue(spark, shop))
    assert "TakeOrderedAndProject" in plan and ":string" not in plan


def test_dry_run_prunes_content_column(spark, shop, plan_of):
    assert "content" not in plan_of(files.ingest_dry_run(spark, shop))


def test_each_line_is_split_once(spark, shop, plan_of):
    plan = plan_of(
        get_valid_rows(validate_lines(read_table(spark, shop, "raw_order_lines")))
    )
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "plan",
    [explore.moving_sum, analytics.customer_moving_spend, explore.sample_table_by_day],
)
def test_ordered_operations_avoid_single_partition_shuffle(spark, shop, plan_of, plan):
    assert "SinglePartition" not in plan_of(plan(spark, shop))


def test_is_clustered_detects_data_that_needs_no_shuffle_on_write(spark):
    df = spark.range(0, 90_000, 1, 4 * spark.sparkContext.defaultParallelism)
    assert is_clustered(df, floor(col("id") / 1000))
    assert not is_clustered(df, col("id") % 90)


@pytest.fixture
def hot_orders(spark):
    customer_id = when(col("id") % 3 == 0, 1).otherwise(col("id") % 5000)
    return spark.range(0, 200_000, 1, 8).withColumn("customer_id", customer_id)


def test_joins_split_skewed_partitions(spark, plan_of, hot_orders):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in plan_of(
            with_customers(hot_orders, spark.range(5000).toDF("customer_id"))
        )
        assert "skew=true" in plan_of(
            join_aggregate(
                hot_orders, hot_orders.groupBy("customer_id").count(), "customer_id"
            )
        )


def test_max_row_per_key_applies_window_group_limit_before_shuffle(plan_of, hot_orders):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(max_row_per_key(hot_orders, ["customer_id"], ["id"])),
    )


@pytest.mark.parametrize(
    "plan",
    [
        analytics.customer_moving_spend,
        analytics.customer_identity_clusters,
        analytics.frequent_product_sets,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, shop, plan):
    result = plan(spark, shop)
    before = to_multiset(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
    assert to_multiset(result) == before
