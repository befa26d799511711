"""Tests for near-duplicate document and line detection, checked against a brute-force pairwise comparison."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shoplake.llm.line_dedup import dedupe_lines, build_line_similarity_config
from shoplake.llm.near_dedup import (
    drop_near_duplicates,
    compute_min_matches,
    mark_near_duplicates,
    build_document_similarity_config,
)
from shoplake.llm.similarity.groups import (
    find_first_occurrences,
    find_near_duplicate_texts,
)
from shoplake.llm.similarity.loners import prune_isolated_nodes
from shoplake.llm.similarity.union_find import EDGE_SCHEMA, find_component_roots
from shoplake.llm.similarity.verification import find_verified_edges
from shoplake.operators.joins import find_hot_keys
from shoplake.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    expected_components,
    documents,
    mutate_text,
    lower_ascii,
    generate_text,
    words_of,
)
from tests.support import to_multiset, table


def word_shingles(text, width):
    words = words_of(lower_ascii(text or ""))
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def character_shingles(line):
    normalized = lower_ascii(line).strip(string.whitespace)
    return (
        {normalized[i : i + 9] for i in range(max(1, len(normalized) - 8))}
        if normalized
        else set()
    )


def generate_near_duplicates(rng, num_words):
    """Generate variants above and below the similarity threshold, a chain of small edits, and texts sharing only a passage."""
    base = generate_text(rng, num_words)
    passage = generate_text(rng, num_words)
    chain = [generate_text(rng, num_words)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    texts = [
        base.upper(),
        *chain,
        *(mutate_text(rng, base, rng.randint(0, 5)) for _ in range(70)),
    ]
    texts += [
        f"{passage} {generate_text(rng, rng.randint(2, num_words // 2))}"
        for _ in range(60)
    ]
    texts += [generate_text(rng, rng.randint(1, num_words)) for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [4, 5])
def test_components_match_brute_force(spark, width):
    texts = [
        *generate_near_duplicates(random.Random(width), 100),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one TWO",
    ]
    shingles = {doc_id: word_shingles(text, width) for doc_id, text in enumerate(texts)}
    expected = [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in expected_components(shingles).items()
    ]
    marked_df = mark_near_duplicates(
        documents(spark, texts), build_document_similarity_config(width)
    )
    assert to_multiset(marked_df.drop("text", "source")) == to_multiset(expected)


def test_buckets_exceeding_block_size_preserve_components(spark):
    texts = list(dict.fromkeys(generate_near_duplicates(random.Random(1), 100)))
    expected = expected_components(
        {doc_id: word_shingles(text, 5) for doc_id, text in enumerate(texts)}
    )
    docs_df = documents(spark, texts).withColumnRenamed("doc_id", "place")
    duplicates_df = find_near_duplicate_texts(
        docs_df,
        find_first_occurrences(docs_df),
        build_document_similarity_config(),
        block_nodes=6,
    )
    assert dict(duplicates_df.collect()) == {
        doc_id: root for doc_id, root in expected.items() if doc_id != root
    }


@pytest.mark.parametrize("sizes", [(1, 2, 3), (3, 2, 1), (1, 3), (2, 2), (1, 1)])
def test_mixed_tile_sizes_in_one_batch_preserve_components(spark, sizes):
    rng, texts, tiles = random.Random(6), [], []
    for size in sizes:
        base = generate_text(rng, 200)
        variants = [mutate_text(rng, base, 1) for _ in range(size)]
        tiles.append((list(enumerate(variants, len(texts))), 0))
        texts += variants
    expected = expected_components(
        {doc_id: word_shingles(text, 5) for doc_id, text in enumerate(texts)}
    )
    batch_df = table(
        spark, "members array<struct<label: long, text: string>>, split int", tiles
    ).coalesce(1)
    roots_df = find_component_roots(
        find_verified_edges(batch_df, build_document_similarity_config())
    )
    assert dict(roots_df.collect()) == {
        doc_id: root for doc_id, root in expected.items() if doc_id != root
    }


def test_skewed_joins_split_across_tasks_preserve_components(spark):
    rng = random.Random(5)
    base = generate_text(rng, 150)
    variants = [mutate_text(rng, base, rng.randint(1, 3)) for _ in range(200)]
    texts = list(
        dict.fromkeys([*variants, *(generate_text(rng, 20) for _ in range(400))])
    )
    expected = expected_components(
        {doc_id: word_shingles(text, 5) for doc_id, text in enumerate(texts)}
    )
    docs_df = documents(spark, texts).withColumnRenamed("doc_id", "place")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_conf):
        duplicates = find_near_duplicate_texts(
            docs_df,
            find_first_occurrences(docs_df),
            build_document_similarity_config(),
            block_nodes=16,
        ).collect()
    assert dict(duplicates) == {
        doc_id: root for doc_id, root in expected.items() if doc_id != root
    }


def test_near_dedup_uses_inclusive_threshold_and_handles_edge_cases(spark):
    rows = [
        (5, "a b c d e"),
        (5, "a b c d e"),
        (None, "A b c d"),
        (7, "b c d e"),
        (8, "c d e"),
        (None, "alone"),
    ]
    docs_df = table(spark, "doc_id long, text string", rows).withColumns(
        {"place": lit(1), "KEPT": lit("old")}
    )
    marked_df = mark_near_duplicates(docs_df, build_document_similarity_config(width=1))
    assert marked_df.columns == [
        "doc_id",
        "text",
        "place",
        "n_shingles",
        "component_id",
        "kept",
    ]
    assert to_multiset(
        marked_df.select("doc_id", "component_id", "kept")
    ) == to_multiset(
        [
            (5, 5, True),
            (5, 5, True),
            (None, 5, False),
            (7, 5, False),
            (8, 8, True),
            (None, None, True),
        ]
    )
    deduped_df = drop_near_duplicates(
        docs_df, build_document_similarity_config(width=1)
    )
    assert to_multiset(deduped_df) == to_multiset(
        (*rows[i], 1, "old") for i in (0, 1, 4, 5)
    )


def test_prunes_texts_sharing_only_a_passage_from_bucket(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, 15)}" for _ in range(20)]
    nodes_df = documents(spark, [*texts, f"{texts[0]} more"]).withColumnRenamed(
        "doc_id", "node"
    )
    memberships_df = nodes_df.select("node", lit(0).alias("bucket"))
    assert to_multiset(
        prune_isolated_nodes(
            memberships_df,
            nodes_df,
            build_document_similarity_config(),
            find_hot_keys(memberships_df, "bucket"),
        )
    ) == to_multiset([(0, 0), (20, 0)])


def test_min_matches_is_where_posterior_crosses_miss_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000

    def compute_posterior_tail(matches, num_hashes):
        density = grid**matches * (1 - grid) ** (num_hashes - matches)
        return density[grid >= 0.8].sum() / density.sum()

    for num_hashes, miss_probability in [(32, 1e-6), (160, 1e-6), (64, 0.01)]:
        min_matches = compute_min_matches(num_hashes, 0.8, miss_probability)
        assert (
            compute_posterior_tail(min_matches - 1, num_hashes)
            < miss_probability
            <= compute_posterior_tail(min_matches, num_hashes)
        )


@pytest.mark.parametrize(
    ("shared", "survivors"), [(80, range(495, 501)), (50, range(1))]
)
def test_signatures_estimate_jaccard_and_prefilter_meets_error_bounds(
    shared, survivors
):
    config = build_document_similarity_config(width=1, miss_probability=1e-3)
    spans = (range(50 + shared // 2), range(50 - shared // 2, 100))
    texts = [
        " ".join(f"w{pair}-{word}" for word in span)
        for pair in range(500)
        for span in spans
    ]
    hashes = config.shingles.hashes(pa.array(texts))
    signatures = config.signatures(hashes)
    left = np.arange(0, 1000, 2)
    match_rates = (signatures[left] == signatures[left + 1]).mean(axis=1)
    assert (
        match_rates.mean() == pytest.approx(shared / 100, abs=0.01)
        and match_rates.std() < 0.045
    )
    assert config.screen(signatures, left, left + 1).sum() in survivors


def test_union_find_merges_forests_across_partitions(spark):
    nodes = random.Random(3).sample(range(-99, 99), 60)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = find_component_roots(
            table(spark, EDGE_SCHEMA, zip(nodes, nodes[1:]))
        ).collect()
    assert dict(roots) == dict.fromkeys(set(nodes) - {min(nodes)}, min(nodes))


@pytest.mark.parametrize("letters", [2, 40, 3000])
def test_character_shingle_overlap_is_exact_for_any_alphabet_size(letters):
    rng = random.Random(letters)
    shingler = build_line_similarity_config().shingles
    line = "".join(chr(0x4E00 + rng.randrange(letters)) for _ in range(400))
    for left, right in [
        (line, line[50:] + "x"),
        (line[:3], line[:3]),
        (line[:8], line[:9]),
    ]:
        left_shingles = character_shingles(left)
        right_shingles = character_shingles(right)
        prepared = (shingler.prepared(text.encode()) for text in (left, right))
        assert shingler.overlap(*prepared) == (
            len(left_shingles & right_shingles),
            len(left_shingles | right_shingles),
        )


def test_line_dedup_keeps_first_line_per_component(spark):
    rng = random.Random(4)
    line_pool = [*generate_near_duplicates(rng, 30), "", "  ", "Hi", " hi\r"]
    texts = [
        *("\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(70)),
        *EDGE_CASE_TEXTS[1:],
    ]
    lines = {
        (doc_id, line_no): line
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    roots = expected_components(
        {line_key: character_shingles(line) for line_key, line in lines.items()}
    )

    expected = []
    for doc_id, text in enumerate(texts):
        retained_lines = [
            line
            for line_key, line in lines.items()
            if line_key[0] == doc_id and roots[line_key] == line_key
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                "web",
                text.count("\n") + 1,
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    assert to_multiset(dedupe_lines(documents(spark, texts))) == to_multiset(expected)


def test_line_dedup_preserves_lines_below_min_chars_and_handles_edge_cases(spark):
    line = "a line that is long enough"
    rows = [
        (None, line),
        (2, f"ok\n{line}\nok"),
        (2, f"ok\n{line}\nok"),
        (3, f"{line}!\nok"),
        (1, None),
    ]
    docs_df = table(spark, "doc_id long, text string", rows).withColumns(
        {"lines": lit(7), "n_removed": lit("old")}
    )
    assert to_multiset(dedupe_lines(docs_df, min_chars=3)) == to_multiset(
        [
            (None, "", 7, 1, 1),
            (*rows[1], 7, 3, 0),
            (*rows[1], 7, 3, 0),
            (3, "ok", 7, 2, 1),
            (1, None, 7, 0, 0),
        ]
    )


@pytest.mark.parametrize("operator", [dedupe_lines, mark_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_default_lsh_bands_meet_recall_targets():
    assert (
        build_line_similarity_config().miss_chance < 4e-4
        and build_document_similarity_config().miss_chance < 4e-6
    )
    with pytest.raises(ValueError):
        build_line_similarity_config(threshold=0)
