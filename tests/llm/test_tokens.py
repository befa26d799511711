"""Tests for tokenization, token files and packing, validated against the tokenizers library and brute-force search."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models

from shoplake.errors import UnsafePathError
from shoplake.llm import stream_vbyte, tokenizing
from shoplake.llm.bins import best_fit_decreasing, compute_bin_lower_bound
from shoplake.llm.packing import assemble_sequences, tokenize_and_split, pack
from shoplake.llm.token_files import read_token_files, write_token_files
from shoplake.llm.tokenizing import TOKEN_ID, Encoder, Vocabulary, get_tokenizer_path
from shoplake.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset, table

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"ab Z9'.,!\n\r\t\x0b\x1c\x85\xa0 　́é世Σİ😀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(Path(get_tokenizer_path(name)).read_text())


def expected_token_ids(name, text, eos_id):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def unpacked(ids):
    return np.frombuffer(ids, TOKEN_ID).tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=20,
    )
)
@example(["\n\n<|endoftext|>", "\n\n", "a"])
@settings(deadline=None, max_examples=150, database=None)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    actual = encoder(name).encode(pa.array(texts)).to_arrow().to_pylist()
    assert list(map(unpacked, actual)) == [
        expected_token_ids(name, text, 0)[:-1] for text in texts
    ]


def test_fragment_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 0)
    for text in ("one two", "two three", "one"):
        assert (
            encoder(BYTES).encode(pa.array([text])).values.tolist()
            == expected_token_ids(BYTES, text, 0)[:-1]
        )


def test_text_is_not_split_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    assert Encoder(tokenizer.to_str()).encode(
        pa.array(["e e", ""])
    ).values.tolist() == [2, 0]


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
@settings(deadline=None, database=None)
def test_stream_vbyte_round_trip(numbers):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(numbers, np.uint32)), len(numbers)
        ).tolist()
        == numbers
    )


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807], np.uint32)
    )
    assert (control, data) == (bytes([0b11100100]), bytes(range(1, 11)))


def test_token_files_store_all_rows_in_doc_id_order(spark, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "with space")
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 300_000,
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(200)),
    ]
    rows = [
        (None, "no id"),
        (-9, "twice"),
        (-9, "twice"),
        *((3 * i, text) for i, text in enumerate(texts)),
    ]
    docs_df = table(
        spark, "doc_id long, text string", rng.sample(rows, len(rows))
    ).withColumn("ids", lit("mine"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs_df, Vocabulary.load(spark, get_tokenizer_path(BYTES), 0), output_dir
        )

    expected = [expected_token_ids(BYTES, text, 0) for _, text in rows]
    start_offsets = accumulate(map(len, expected), initial=0)
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [
        (row.doc_id, row.start, row.n_tokens, unpacked(row.ids)) for row in actual
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, start_offsets, expected)
    ]
    files = list(Path(output_dir).glob("*.svb"))
    token_counts = Counter(token for ids in expected for token in ids)
    ranking = sorted(token_counts, key=lambda token: (-token_counts[token], token))
    assert len(files) > 1 and all(
        unpacked(file.read_bytes()[8 : 8 + 4 * len(token_counts)]) == ranking
        for file in files
    )
    assert sum(file.stat().st_size for file in files) < 1.5 * token_counts.total()


def test_token_files_reject_overwrite_and_detect_corruption(spark, tmp_path):
    docs_df = documents(spark, ["some text"])
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(BYTES), 0)
    write_token_files(docs_df, vocabulary, str(tmp_path))
    with pytest.raises(UnsafePathError):
        write_token_files(docs_df, vocabulary, str(tmp_path))
    (file,) = tmp_path.glob("*.svb")
    file.write_bytes(file.read_bytes()[:-1] + b"\x07")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_tokens_or_sequences(spark, tmp_path):
    docs_df = documents(spark, [])
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(BYTES), 0)
    write_token_files(docs_df, vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack(tokenize_and_split(docs_df, vocabulary, 8), 8).collect() == []


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count by running next-fit on every permutation; at least one is optimal."""

    def count_next_fit_bins(ordered_lengths):
        bins, remaining = 0, 0
        for length in ordered_lengths:
            bins, remaining = (
                (bins, remaining - length)
                if length <= remaining
                else (bins + 1, capacity - length)
            )
        return bins

    return min(map(count_next_fit_bins, set(permutations(lengths))))


@given(
    st.integers(1, 30).flatmap(
        lambda n: st.tuples(
            st.lists(st.integers(1, n), min_size=1, max_size=6), st.just(n)
        )
    )
)
@settings(deadline=None, max_examples=300, database=None)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    lengths, capacity = np.array(case[0]), case[1]
    bins = best_fit_decreasing(lengths, capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        lengths.sum() / capacity
        <= compute_bin_lower_bound(lengths, capacity)
        <= optimal_bin_count(*case)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert compute_bin_lower_bound(np.full(30, 34), 100) == 15
    assert compute_bin_lower_bound(np.array([70] * 10 + [35] * 10), 100) == 15


def count_sequences(placements, capacity):
    """Return the sequence count, asserting that chunks are contiguous and partition counts and bounds are correct."""
    end_offsets = defaultdict(int)
    partitions = defaultdict(list)
    for row in sorted(placements, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
        partitions[row.partition].append(row)
    assert max(end_offsets.values()) <= capacity
    for rows in partitions.values():
        lengths = np.array([row.length or 0 for row in rows])
        expected = len({row.sequence_id for row in rows}), compute_bin_lower_bound(
            lengths, capacity
        )
        assert {(row.partition_sequences, row.partition_bound) for row in rows} == {
            expected
        }
    return len(end_offsets)


def test_packed_sequences_contain_each_token_exactly_once(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(150)),
    ]
    rows = [*enumerate(texts), *[(None, "go " * 127)] * 2]
    docs_df = table(spark, "doc_id long, text string", rows).withColumn(
        "length", lit("mine")
    )
    chunks_df = tokenize_and_split(
        docs_df, Vocabulary.load(spark, get_tokenizer_path(WORDS), 1), 128
    )
    placements_df = pack(chunks_df.drop("ids"), 128)
    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(placements_df, chunks_df).collect()
    }

    tokens = [(doc_id, expected_token_ids(WORDS, text, 1)) for doc_id, text in rows]
    placements = placements_df.collect()
    assert to_multiset(
        (*row[:3], *sequences[row.sequence_id][row.offset :][: row.length])
        for row in placements
    ) == to_multiset(
        (doc_id, start // 128, start, *ids[start : start + 128])
        for doc_id, ids in tokens
        for start in range(0, len(ids), 128)
    )
    assert count_sequences(placements, 128) <= placements[0].partition_bound + 1


def test_exchanging_chunks_between_partitions_reduces_sequence_count(spark):
    rng = random.Random(3)
    rows = [
        *((rng.randint(21, 59), "mine", "old") for _ in range(1500)),
        (None, "mine", "old"),
    ]
    chunks_df = table(spark, "length int, tie string, offset string", rows)
    baseline_df, exchanged_df = (
        pack(chunks_df, 100, partition_pieces=60, exchanges=rounds) for rounds in (0, 3)
    )
    assert to_multiset(exchanged_df.select("length", "tie")) == to_multiset(
        chunks_df.select("length", "tie")
    )
    assert count_sequences(exchanged_df.collect(), 100) < count_sequences(
        baseline_df.collect(), 100
    )


def test_pack_rejects_chunk_exceeding_sequence_length(spark):
    with pytest.raises(Exception, match="does not fit"):
        pack(table(spark, "length int", [(9,)]), 8)
