"""Tests for the predefined corpus plans and the pipeline, using realistic and edge-case data."""

import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from shoplake.llm import plans
from shoplake.llm.frames import store
from shoplake.llm.packing import tokenize_and_split
from shoplake.llm.tokenizing import Vocabulary, get_tokenizer_path
from shoplake.sources.tables import read_table
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, mutate_text, generate_text
from tests.support import assert_matches_sql, to_multiset, data_dir, local, table

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int, size string"


@pytest.fixture(scope="module")
def corpus():
    return data_dir("sf0.01")


def test_near_duplicate_groups_match_reference_sql(spark, corpus):
    assert_matches_sql(
        plans.near_duplicate_groups(spark, corpus),
        plans.NEAR_DUPLICATE_GROUPS_SQL,
        corpus,
    )


def label_accuracy(spark, corpus, predictions_df, predicted_positive):
    labeled_df = predictions_df.join(read_table(spark, corpus, "labels"), "doc_id")
    return labeled_df.agg(
        avg((predicted_positive == (col("quality") == 1)).cast("int"))
    ).first()[0]


def test_quality_rules_and_classifier_meet_accuracy_threshold(spark, corpus):
    assert (
        label_accuracy(
            spark,
            corpus,
            plans.rule_verdicts(spark, corpus).filter("NOT base_failed"),
            col("kept"),
        )
        > 0.95
    )
    held_out_df = plans.quality_scores(spark, corpus).filter("held_out")
    assert label_accuracy(spark, corpus, held_out_df, col("predicted") == 1) > 0.95


@pytest.mark.parametrize("copies", [0, 4])
def test_shard_manifest_matches_written_documents(spark, tmp_path, copies):
    rows = [
        (i or None, text, "web" if i % 3 else None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * copies
    table(spark, DOCUMENTS, rows).write.parquet(str(tmp_path / "documents.parquet"))
    manifest_df = plans.stratified_shards(spark, str(tmp_path))

    written_rows, expected = [], []
    for file in map(local, manifest_df.inputFiles()):
        for row in pq.ParquetFile(file).read().to_pylist():
            content = (row["text"] or "").encode()
            shard = int(file.parent.name.removeprefix("shard="))
            written_rows.append((row["doc_id"], row["text"], row["source"]))
            expected.append(
                (
                    row["doc_id"],
                    len(content) + 16,
                    zlib.crc32(content),
                    shard,
                    row["slot"],
                    row["source"],
                )
            )
    assert to_multiset(written_rows) == to_multiset(rows)
    assert to_multiset(manifest_df.drop("law", "grown_shard")) == to_multiset(expected)


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    table(spark, COLUMNS, []).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def run_stages(spark, docs_df, corpus_dir):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], corpus_dir)))
    return results[1:]


def test_each_stage_consumes_previous_stage_output(spark, folder):
    rng = random.Random(1)
    shared_text = generate_text(rng, 60)
    long_text = generate_text(rng, 300)
    other_text = generate_text(rng, 60)
    rewrapped = "\n".join(
        " ".join(long_text.split()[i : i + 30]) for i in range(0, 300, 30)
    )
    texts = [
        shared_text,
        f"{other_text}\n{mutate_text(rng, shared_text, 1)}",
        shared_text,
        long_text,
        rewrapped,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, "a" if doc_id > 2 else None, len(text or ""), "x", 7, "y")
        for doc_id, text in enumerate(texts)
    ]

    filtered_df, line_deduped_df, deduped_df, mixed_df, packed_df = run_stages(
        spark, table(spark, COLUMNS, rows), folder
    )

    line_deduped_row = (1, other_text, None, None, len(other_text), "x", 7, "y")
    assert to_multiset(filtered_df) == to_multiset(rows[:5])
    assert to_multiset(line_deduped_df) == to_multiset(
        [rows[0], line_deduped_row, rows[3], rows[4]]
    )
    assert to_multiset(deduped_df) == to_multiset([rows[0], line_deduped_row, rows[3]])
    # The 120-word source has a target of 280 of the 420 words: two full epochs plus one extra document.
    assert set(to_multiset(mixed_df)) == {rows[0], line_deduped_row} and sorted(
        to_multiset(mixed_df).values()
    ) == [2, 3]
    assert to_multiset(packed_df.select("doc_id")) == to_multiset(
        mixed_df.select("doc_id")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_preserve_null_and_duplicate_rows(spark, folder, name, stage):
    rows = [(None,) * 8, *[(1, "some words", None, None, 10, "x", 7, "y")] * 2]
    result_df = stage(spark, table(spark, COLUMNS, rows), folder)
    assert to_multiset(result_df.select("doc_id")) == {(None,): 1, (1,): 2}
    assert name == "packing" or to_multiset(result_df) == to_multiset(rows)


def test_packing_stage_returns_token_ids_for_every_chunk(spark, folder):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "some words")] * 2,
        (50, "other words"),
        (None, "one"),
        (None, "two"),
    ]
    docs_df = table(spark, "doc_id long, text string", rows)
    vocabulary = Vocabulary.load(
        spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    chunks_df = tokenize_and_split(docs_df, vocabulary, plans.SEQUENCE_TOKENS)
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert to_multiset(packed_df.select(*chunks_df.columns)) == to_multiset(chunks_df)
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in packed_df.collect())


def test_pipeline_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
