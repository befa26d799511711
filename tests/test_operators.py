"""Tests for distributed operators, checked against native window functions and brute-force results."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    grouping_id,
    lag,
    lit,
    spark_partition_id,
    when,
)

from shoplake.operators.components import find_connected_components
from shoplake.operators.cooccurrence import build_basket_tiles, count_cooccurrences
from shoplake.operators.id_sets import cube_with_distinct_ids, find_run_boundaries
from shoplake.operators.itemsets import find_frequent_itemsets
from shoplake.operators.joins import SALTS_PER_CORE, find_hot_keys, with_group_totals
from shoplake.operators.ordering import BLOCK, sort_rows
from shoplake.operators.sampling import stratified_sample
from shoplake.session import temporary_settings
from tests.support import to_multiset, table

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module", autouse=True)
def many_tasks(spark):
    """Disable AQE partition coalescing so that small inputs still exercise partition boundaries."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def skewed_rows(spark, count):
    """Build a DataFrame where about half the rows share one key, with null keys and runs of null values."""
    rng = random.Random(count)
    keys = ["hot", "hot", "hot", "a", "b", None]
    rows = [
        (rng.choice(keys), n, rng.choice([None, None, n, -n])) for n in range(count)
    ]
    return table(spark, "key string, id bigint, value bigint", rng.sample(rows, count))


@pytest.mark.parametrize("count", [0, 1, 2, 30, 1000])
@pytest.mark.parametrize("by", [[], ["key"]])
def test_block_windows_match_native_windows(spark, count, by):
    df = skewed_rows(spark, count)
    value = col("value")

    def build_trailing_columns(window):
        return {
            "three": F.sum(value).over(window.rowsBetween(-2, 0)),
            "before": lag(value).over(window),
        }

    aggregations = {
        "total": (F.sum, value),
        "least": (F.min, value),
        "most": (F.max, value),
    }
    actual = (
        sort_rows(df, [desc("id")], by)
        .looking_back(2, build_trailing_columns)
        .running(**aggregations)
        .rows
    )
    window = Window.partitionBy(*by).orderBy(desc("id"))
    running_columns = {
        name: agg_func(value).over(window)
        for name, (agg_func, _) in aggregations.items()
    }
    assert to_multiset(actual) == to_multiset(
        df.withColumns(build_trailing_columns(window) | running_columns)
    )


def test_row_numbers_are_contiguous_and_hot_key_is_split_across_blocks(spark):
    ordered = sort_rows(skewed_rows(spark, 1000), ["id"])
    assert to_multiset(
        ordered.numbered("place").rows.select("id", "place")
    ) == to_multiset((n, n) for n in range(1000))
    block_sizes = (
        sort_rows(skewed_rows(spark, 1000), ["id"], ["key"])
        .blocks.groupBy(BLOCK)
        .count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] <= 1000 / 8


def test_group_totals_match_window_aggregates(spark):
    df = skewed_rows(spark, 500)
    window = Window.partitionBy("key")
    actual = with_group_totals(
        df, ["key"], "id", size=(F.sum, lit(1)), least=(F.min, col("value"))
    )
    assert to_multiset(actual) == to_multiset(
        df.select("*", F.count("*").over(window), F.min("value").over(window))
    )


@pytest.mark.parametrize("count", [0, 1, 500])
def test_salted_join_matches_unsalted_join(spark, count):
    df = skewed_rows(spark, count)
    key_counts = df.groupBy("key").count()
    hot_keys = find_hot_keys(df, "key")
    assert to_multiset(hot_keys.join(df, key_counts, "id")) == to_multiset(
        df.join(key_counts, "key")
    )
    assert (
        hot_keys.salts.count() < spark.sparkContext.defaultParallelism * SALTS_PER_CORE
    )


def test_salted_join_spreads_only_hot_key_across_partitions(spark):
    df = spark.range(6000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = find_hot_keys(df, "key").join(df, df.groupBy("key").count(), "id")
        partitions_per_key = Counter(
            key for key, _ in to_multiset(joined.select("key", spark_partition_id()))
        )
    assert partitions_per_key.pop(-1) > 1 and set(partitions_per_key.values()) == {1}


def collect_component_roots(spark, edges):
    return dict(
        find_connected_components(
            table(spark, "a bigint, b bigint", edges), "a", "b"
        ).collect()
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-5, 40), st.integers(-5, 40)), min_size=15, max_size=45
    )
)
def test_connected_components_match_brute_force(spark, edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    assert collect_component_roots(spark, edges) == {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_long_shuffled_chain_is_one_component(spark):
    chain = random.Random(0).sample(range(600), 600)
    assert collect_component_roots(spark, list(zip(chain, chain[1:]))) == dict.fromkeys(
        range(1, 600), 0
    )


@pytest.mark.parametrize("items_per_strip", [7, 1024])
def test_cooccurrence_counts_match_brute_force(spark, items_per_strip):
    rng = random.Random(1)
    baskets = [
        rng.sample(range(-5, 55), size)
        for size in [60, 59, *rng.choices(range(1, 6), k=40_000)]
    ]
    basket_items = table(
        spark,
        "basket int, item bigint",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    expected = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    actual = count_cooccurrences(basket_items, ["basket"], "item", items_per_strip)
    assert to_multiset(actual) == to_multiset(
        (*pair, count) for pair, count in expected.items()
    )


def test_large_baskets_are_split_across_tasks(spark):
    basket_items = spark.range(4000).select(
        (col("id") % 2).alias("basket"), col("id").alias("item")
    )
    tiles = (
        build_basket_tiles(basket_items, ["basket"], "item", 100)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    tasks_per_basket = [
        {tile.task for tile in tiles if tile["items"][0] % 2 == basket}
        for basket in (0, 1)
    ]
    assert all(
        len(tasks) >= min(4, spark.sparkContext.defaultParallelism)
        for tasks in tasks_per_basket
    )
    assert max(len(tile["items"]) * len(tile.others) for tile in tiles) < 150**2


@pytest.mark.parametrize(
    ("counters_per_task", "rows_per_block"), [(20, 100), (10_000, 10_000)]
)
def test_frequent_itemsets_match_brute_force(spark, counters_per_task, rows_per_block):
    rng = random.Random(3)
    baskets = [rng.sample(range(-2, 8), rng.randrange(1, 5)) for _ in range(900)] + [
        [-2, 0, 1, 5, 7, 99]
    ] * 20
    basket_items = table(
        spark,
        "basket int, item bigint",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    support_counts = Counter(
        itemset
        for items in baskets
        for size in range(1, 7)
        for itemset in combinations(sorted(items), size)
    )
    actual = find_frequent_itemsets(
        basket_items, "basket", "item", 20, counters_per_task, rows_per_block
    ).collect()
    assert to_multiset((tuple(items), count) for items, count in actual) == to_multiset(
        row for row in support_counts.items() if row[1] >= 20
    )


def test_cube_distinct_counts_are_exact(spark):
    rng = random.Random(2)
    ids = [-(2**63), 2**63 - 1, *range(-130, 130)]
    df = table(
        spark,
        "a string, b int, x bigint, y bigint",
        [
            (
                rng.choice(["p", None]),
                rng.randrange(3),
                rng.choice(ids),
                rng.choice(ids[:9]),
            )
            for _ in range(900)
        ],
    )
    actual = cube_with_distinct_ids(
        df, ["a", "b"], {"xs": "x", "ys": "y"}, {"n": lit(1)}
    )
    expected = df.cube("a", "b").agg(
        grouping_id(), count_distinct("x"), count_distinct("y"), F.count("*")
    )
    assert to_multiset(
        actual.select("a", "b", "grouping_id", "xs", "ys", "n")
    ) == to_multiset(expected)


def test_find_run_boundaries_drops_interior_ids(spark):
    df = table(
        spark,
        "id bigint",
        [(n,) for n in (-3, 1, 2, 3, 4, 4, 9, 61, 62, 63, 64, 65, 66)],
    )
    ends, starts = [-3, 4, 4, 9, 63, 66], [1, 61, 64]
    assert to_multiset(find_run_boundaries(df, "id")) == to_multiset(
        [*((n, True) for n in ends), *((n, False) for n in starts)]
    )


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    stratum_sizes = {None: 11, 1: 1, 2: 10, 3: 30, 4: 60_001}
    row_strata = [
        stratum for stratum, size in stratum_sizes.items() for _ in range(size)
    ]
    df = table(spark, "id bigint, day bigint", enumerate(row_strata))

    def collect_sample(source_df, seed=42):
        return stratified_sample(
            source_df, "day", "id", Fraction(1, 10), seed
        ).collect()

    sample = collect_sample(df)
    assert Counter(row.day for row in sample) == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    assert len({row.id for row in sample}) == len(sample)
    assert sum(row.weight for row in sample) == pytest.approx(len(row_strata))
    assert sum(row.id < len(row_strata) / 2 for row in sample) / len(
        sample
    ) == pytest.approx(0.5, abs=0.03)
    assert (
        to_multiset(collect_sample(df.repartition(7)))
        == to_multiset(sample)
        != to_multiset(collect_sample(df, seed=43))
    )
