"""Tests for paragraph fingerprints: equality, incremental updates and cosine similarity."""

import random

import pytest
from pyspark.sql.functions import col

from shoplake.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_cosine_similarity,
    with_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import table


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\n\na\n",
        "a\nb\nb",
        "a\na\nb",
        "a b",
        "A\nb",
        "a\nb",
        "x\n" * 5000,
    ]
    rows = with_fingerprints(documents(spark, texts)).collect()
    multisets = [
        tuple(sorted(filter(words_of, (row.text or "").split("\n")))) for row in rows
    ]
    fingerprints = [row.fingerprint for row in rows]
    assert (
        len(set(multisets))
        == len(set(fingerprints))
        == len(set(zip(multisets, fingerprints)))
    )
    assert fingerprints[multisets.index(())] == EMPTY_FINGERPRINT and {
        len(fp) for fp in fingerprints
    } == {len(EMPTY_FINGERPRINT)}


def test_incremental_update_matches_recomputed_fingerprint(spark):
    changes = [
        ("a\nb\nb", "c\nd", "b", "d\nb\nc\na"),
        (None, "a", None, "a"),
        ("a\n" * 700, "", "a\n" * 700, None),
    ]
    df = table(spark, "old string, added string, removed string, new string", changes)
    old, added, removed, new = map(col, df.columns)
    updated = delete_paragraphs(insert_paragraphs(fingerprint(old), added), removed)
    assert all(
        actual == expected
        for actual, expected in df.select(updated, fingerprint(new)).collect()
    )


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    lines = [generate_text(random.Random(seed), 8) for seed in range(200)]
    pairs = [
        ("\n".join(lines[:100]), "\n".join(lines[offset : offset + 100]))
        for offset in (0, 10, 50, 100)
    ]
    df = table(spark, "a string, b string", [*pairs, (None, ""), ("", "word")])
    similarities = [
        row[0]
        for row in df.select(
            estimate_cosine_similarity(fingerprint(col("a")), fingerprint(col("b")))
        ).collect()
    ]
    assert similarities[:4] == pytest.approx(
        [1, 0.9, 0.5, 0], abs=0.2
    ) and similarities[:4] == sorted(similarities[:4], reverse=True)
    assert (similarities[0], *similarities[4:]) == (1, 1, 0)


def test_overwrites_existing_fingerprint_and_preserves_other_columns(spark):
    df = table(spark, "fingerprint int, text string, lane int", [(1, None, 2)])
    assert with_fingerprints(df).collect() == [(EMPTY_FINGERPRINT, None, 2)]
    assert with_fingerprints(df.limit(0)).isEmpty()
