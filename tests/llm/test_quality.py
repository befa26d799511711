"""Tests for text statistics against a pure-Python reference, and for both learned quality filters on held-out data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shoplake.llm.frames import store
from shoplake.llm.quality_classifier import (
    FourierFeatureMap,
    fit_quality_model,
    fit_isotonic_regression,
)
from shoplake.llm.quality_rules import (
    Condition,
    DecisionList,
    LabeledExamples,
    run_sequential_covering,
    learn_rules,
)
from shoplake.llm.text_statistics import (
    CHARACTER_CLASSES,
    COUNT_COLUMNS,
    RATIO_FEATURES,
    feature,
    add_text_statistics,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import to_multiset, table

LABELS = "doc_id long, quality int"
LEARNED, CORPUS = 600, 900


def expected_counts(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_distinct_words": len(set(words)),
        "n_short_words": sum(len(word) <= 3 for word in words),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        **{
            name: sum(map((text or "").count, chars))
            for name, chars in CHARACTER_CLASSES.items()
        },
    }


def is_high_quality(doc_id):
    return doc_id % 10 > 1


@pytest.fixture(scope="module")
def measured(spark):
    """Compute text statistics for a corpus with 10% symbol-heavy and 10% uppercase texts, followed by the edge cases."""
    rng = random.Random(1)
    corruptions = {0: lambda text: text.replace(" ", "$$ "), 1: str.upper}
    texts = [
        corruptions.get(doc_id % 10, str)(generate_text(rng, rng.randint(60, 200)))
        for doc_id in range(CORPUS)
    ]
    return store(add_text_statistics(documents(spark, texts + EDGE_CASE_TEXTS)))


@pytest.fixture(scope="module")
def labels(spark):
    """Create noisy labels for the first ``LEARNED`` documents, plus duplicate, null, conflicting and unmatched labels."""
    rows = [
        (doc_id, int(is_high_quality(doc_id) != (doc_id % 37 == 0)))
        for doc_id in range(LEARNED)
    ]
    return table(
        spark,
        LABELS,
        [
            *rows,
            *rows[:9],
            (None, 1),
            (LEARNED, None),
            (CORPUS, 0),
            (CORPUS, 1),
            (-5, 0),
        ],
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "É", " ", " ", "\n", "\r", "#", "Z9.", "?"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(300)),
        "a a a",
        "a a a a",
    ]
    rows = add_text_statistics(
        documents(spark, texts).withColumns({"counts": lit(1), "n_words": lit("old")})
    ).collect()
    assert len(rows) == len(texts)
    assert all(
        {name: row[name] for name in COUNT_COLUMNS} == expected_counts(row.text)
        and row.counts == 1
        for row in rows
    )


def test_sequential_covering_finds_conjunction_and_ignores_noise():
    rng = np.random.default_rng(3)
    features = {name: rng.uniform(size=6000) for name in "abcd"}
    true_labels = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
        features["c"] > 0.95
    )
    examples = LabeledExamples(features, true_labels != (rng.uniform(size=6000) < 0.03))
    rules = run_sequential_covering(examples, max_rules=12, max_conditions=3)
    assert {"a", "b"} in [
        {condition.feature for condition in rule} for rule in rules
    ] and len(rules) <= 4
    assert (
        np.any([examples.covered_by(rule) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99
    assert (
        run_sequential_covering(
            LabeledExamples(features, rng.uniform(size=6000) < 0.1), 12, 3
        )
        == ()
    )


@pytest.mark.parametrize("max_examples", [300, 100_000])
def test_learned_rules_classify_held_out_documents(measured, labels, max_examples):
    predictions = learn_rules(measured, labels, max_examples).judge(measured).collect()
    held_out = [row for row in predictions if LEARNED <= row.doc_id < CORPUS]
    assert sum(
        row.kept == is_high_quality(row.doc_id) for row in held_out
    ) >= 0.99 * len(held_out)
    assert all(
        row.base_failed == (row.doc_id >= CORPUS)
        and row.kept == (row.rejected_by is None)
        for row in predictions
    )
    assert not any(row.kept and row.base_failed for row in predictions)


def test_reports_first_matching_rule_and_filter_preserves_columns(spark):
    valid_text = generate_text(random.Random(4), 50)
    rules = DecisionList(
        (
            (
                Condition("capital_share", True, 0.5),
                Condition("digit_share", False, 0.25),
            ),
        )
    )
    rows = [
        (None, valid_text),
        (None, valid_text),
        (1, valid_text.upper()),
        (2, "GO " * 50),
        (3, valid_text.partition(" ")[2]),
        (4, None),
    ]
    docs_df = table(spark, "doc_id long, text string", rows).withColumn(
        "n_words", lit("mine")
    )
    reasons = [
        row.rejected_by for row in rules.judge(add_text_statistics(docs_df)).collect()
    ]
    learned_rule = "capital_share > 0.5 and digit_share <= 0.25"
    assert reasons == [
        None,
        None,
        learned_rule,
        "repeat_word_share > 0.5",
        "n_words < 50",
        "n_words < 50",
    ]
    assert to_multiset(rules.filter(docs_df)) == {(None, valid_text, "mine"): 2}


def test_scores_separate_held_out_documents_and_are_calibrated(measured, labels):
    scored_df = fit_quality_model(measured, labels).score(
        measured.union(measured).withColumn("score", lit("old"))
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert to_multiset(scored_df.select("doc_id", "score")) == dict.fromkeys(
        scores.items(), 2
    )
    assert len(scores) == CORPUS + len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    held_out_ids = range(LEARNED, CORPUS)
    assert sum(
        (scores[doc_id] >= 0.7) == is_high_quality(doc_id) for doc_id in held_out_ids
    ) >= 0.98 * len(held_out_ids)
    assert np.mean(
        [scores[doc_id] for doc_id in held_out_ids if is_high_quality(doc_id)]
    ) == pytest.approx(36 / 37, abs=0.03)


def test_distributed_ridge_weights_match_closed_form_solution(measured, labels):
    model = fit_quality_model(measured.repartition(5), labels, components=32, ridge=2.0)
    train_df = measured.filter(col("doc_id") < LEARNED).join(
        labels.distinct(), "doc_id"
    )
    matrix = np.array(
        train_df.select("quality", "n_words", *map(feature, RATIO_FEATURES)).collect()
    )
    features = model.mapping(np.log1p(matrix[:, 1:]))
    assert model.weights == pytest.approx(
        np.linalg.solve(
            features.T @ features + 2 * np.eye(33), features.T @ matrix[:, 0]
        )
    )


def test_empty_training_set_falls_back_to_base_rules_and_neutral_scores(
    spark, measured, labels
):
    empty_df = add_text_statistics(documents(spark, []))
    assert (
        learn_rules(empty_df, labels)
        == learn_rules(measured, labels.limit(0))
        == DecisionList()
    )
    model = fit_quality_model(empty_df, labels)
    assert {row.score for row in model.score(measured).collect()} == {0.5}
    assert (
        model.score(empty_df).collect()
        == DecisionList().judge(empty_df).collect()
        == []
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(5).normal(size=(20, 2))
    scales = np.array([1.0, 3.0])
    features = FourierFeatureMap.draw(scales, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_regression_pools_violators_by_weight():
    scores, rates = fit_isotonic_regression(
        np.array([0.0, 1, 2, 3]), np.array([0.1, 0.8, 0.4, 0.9]), np.array([1, 1, 3, 1])
    )
    assert scores == pytest.approx([0, 1.75, 3]) and rates == pytest.approx(
        [0.1, 0.5, 0.9]
    )
