"""Tests for stratified sharding and weighted source mixing."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, lit

from shoplake.llm.mixing import assign_round_robin_weights, mix, plan_mix
from shoplake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, generate_text, words_of
from tests.support import to_multiset, table

WEIGHTS = "source string, weight double"
SOURCE_ROWS = {"hot": 900, "b": 333, None: 90, "é": 17, "Z": 1}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = [source for source, count in SOURCE_ROWS.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 30)), source)
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, DOCUMENTS, rows)


def test_shards_preserve_source_distribution(docs):
    sharded_rows = assign_shards(docs, 7).collect()
    shards = defaultdict(list)
    for row in sharded_rows:
        shards[row.shard].append(row)
    assert to_multiset(row[:3] for row in sharded_rows) == to_multiset(docs) and set(
        shards
    ) == set(range(7))
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows))) and len(
            rows
        ) in (191, 192)
        counts = Counter(row.source for row in rows)
        assert all(
            abs(counts[source] - total / 7) < 2.5
            for source, total in SOURCE_ROWS.items()
        )
    assert (
        to_multiset(assign_shards(docs.repartition(5), 7))
        == to_multiset(sharded_rows)
        != to_multiset(assign_shards(docs, 7, seed=1))
    )


def test_assigns_shard_and_slot_to_edge_case_rows(spark):
    rows = [(None, "old", None), (None, "old", None), ("", "", {1: 2})]
    df = table(spark, "source string, slot string, number map<int,int>", rows)
    sharded_df = assign_shards(df, 40)
    assert sharded_df.columns == ["source", "number", "shard", "slot"]
    assert to_multiset(sharded_df.select("shard", "slot")) == to_multiset(
        [(0, 0), (13, 0), (26, 0)]
    )
    assert assign_shards(df.limit(0), 40).collect() == []


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    df = table(spark, DOCUMENTS, [(None, text, None) for text in EDGE_CASE_TEXTS] * 2)
    write_shards(df, str(tmp_path / "out"), 3)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out")).select(*df.columns)
    ) == to_multiset(df)
    for shard in range(3):
        files = sorted((tmp_path / f"out/shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(10))


def exact_targets(sizes, weights, max_epochs):
    targets, budget, uncapped = {}, Fraction(sum(sizes.values())), set(sizes)
    while True:
        allocations = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, budget, uncapped = (
            targets | capped,
            budget - sum(capped.values()),
            uncapped - set(capped),
        )


def test_mix_meets_capped_targets_with_full_epochs_and_sampled_remainder(docs):
    weights_df = assign_round_robin_weights(docs, (1, 2, 3))
    assert dict(weights_df.collect()) == {"Z": 1, "b": 2, "hot": 3, "é": 1, None: 2}
    plan_rows = plan_mix(docs, weights_df).collect()
    rows_by_source = {
        source: [row for row in plan_rows if row.source == source]
        for source in SOURCE_ROWS
    }
    sizes = {
        source: sum(len(words_of(row.text)) for row in rows)
        for source, rows in rows_by_source.items()
    }

    for source, target in exact_targets(sizes, dict(weights_df.collect()), 3).items():
        rows, epochs = rows_by_source[source], target // sizes[source]
        assert (
            len(rows) == SOURCE_ROWS[source]
            and abs(sum(row.taken for row in rows) - target) <= 15
        )
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            row.copies in (epochs, min(epochs + 1, 3))
            and row.taken == row.copies * row.size
            for row in rows
        )
    assert to_multiset(mix(docs.repartition(5), weights_df)) == {
        tuple(row[:3]): row.copies for row in plan_rows if row.copies
    }


def test_sampling_rates_follow_document_weights(spark):
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("web").alias("source")
    )
    weight = 1 + 2 * (col("doc_id") % 2)
    plan_df = plan_mix(
        docs_df, table(spark, WEIGHTS, [("web", 1.0)]), lit(1), weight, budget_share=0.4
    )
    drop_rates = dict(plan_df.groupBy(weight).agg(1 - avg("copies")).collect())
    # For an exponential sampling key with rate w, P(key > t) is the rate-1 probability raised to the power w.
    assert drop_rates[3] == pytest.approx(drop_rates[1] ** 3, abs=0.02) and sum(
        drop_rates.values()
    ) == pytest.approx(1.2)


def test_mix_handles_edge_case_rows_and_weights(spark):
    rows = [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [(1, "a b", "twice")] * 2
    rows += [(2, "a", "unweighted"), (3, "", None)]
    docs_df = table(spark, DOCUMENTS, rows).withColumns(
        {"key": lit("mine"), "size": lit("old")}
    )
    weights_df = table(
        spark,
        WEIGHTS,
        [
            ("odd", 1.0),
            ("twice", 1.0),
            (None, 1.0),
            ("absent", 5.0),
            ("unweighted", None),
        ],
    )
    assert to_multiset(mix(docs_df, weights_df, budget_share=9)) == to_multiset(
        [(*row, "mine", "old") for row in rows[:-2]] * 3
    )
    assert (
        plan_mix(
            docs_df.limit(0), assign_round_robin_weights(docs_df.limit(0), (1, 2))
        ).collect()
        == []
    )
