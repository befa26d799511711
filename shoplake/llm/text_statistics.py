"""Per-document text counts, and the ratio features used to train the quality filters."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide

from shoplake.llm.arrays import RaggedArray
from shoplake.llm.frames import nest_columns, apply_text_metric, unnest_columns
from shoplake.llm.words import hash_words, split_words

CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,",
    "n_marks": "!?",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)
# Maps each feature to its (numerator, denominator) count columns.
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
}

SHORT_WORD_MAX_LENGTH = 3
REPEAT_NGRAM_SIZE = 3


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed over each row's full text; all are 0 for a null or empty text.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words in any trigram that occurs
    more than once in the text.
    """
    counts = apply_text_metric(
        count_texts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return unnest_columns(
        nest_columns(docs, counts=counts).select("row", "counts.*"), *COUNT_COLUMNS
    )


def feature(name: str) -> Column:
    """Compute one of the ``RATIO_FEATURES`` from the :func:`add_text_statistics` counts; 0 if the denominator is 0."""
    return coalesce(try_divide(*RATIO_FEATURES[name]), lit(0.0))


def join_quality_labels(doc_stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS`` and ``quality`` for each distinct row labeled 0 or 1.

    Other label values and conflicting labels are ignored.
    """
    quality = col("quality").cast("int")
    mean_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("quality"))
    )
    return (
        doc_stats.select("doc_id", *COUNT_COLUMNS)
        .distinct()
        .join(mean_labels.filter(col("quality").isin(0, 1)), "doc_id")
    )


def count_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNT_COLUMNS`` for an array of non-null texts."""
    counts = _count_words(texts) | _count_lines(texts) | _count_characters(texts)
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words, vocabulary = split_words(texts)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[words.values]
    hashes = hash_words(words, vocabulary)

    ngrams = hashes.window_hashes(REPEAT_NGRAM_SIZE)
    ngram_starts = (
        np.arange(len(ngrams.values)) + (words.offsets - ngrams.offsets)[ngrams.owners]
    )
    in_repeated_ngram = np.zeros(len(word_lengths), bool)
    in_repeated_ngram[
        ngram_starts[ngrams.repeats()[1], None] + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    return {
        "n_words": words.lengths,
        "word_chars": RaggedArray(word_lengths, words.lengths).sums(),
        "n_distinct_words": hashes.repeats()[0],
        "n_short_words": RaggedArray(
            word_lengths <= SHORT_WORD_MAX_LENGTH, words.lengths
        ).sums(),
        "n_repeat_words": RaggedArray(in_repeated_ngram, words.lengths).sums(),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    line_counts = RaggedArray(
        is_non_blank, lines_by_text.value_lengths().to_numpy()
    ).sums()
    line_ids = (
        lines.filter(is_non_blank)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.uint64)
    )
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts - RaggedArray(line_ids, line_counts).repeats()[0],
    }


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes = RaggedArray.from_arrow(texts)
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        class_by_byte[list(characters.encode())] = class_id
    class_ids = class_by_byte.take(text_bytes.values)
    return {
        name: np.diff(
            np.searchsorted(np.flatnonzero(class_ids == class_id), text_bytes.offsets)
        )
        for class_id, name in enumerate(CHARACTER_CLASSES, 1)
    }
