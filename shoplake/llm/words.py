"""Count, split and hash words delimited by ASCII whitespace (space, and tab through carriage return)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from shoplake.llm.arrays import RaggedArray

WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(f"{WORD_CHAR_PATTERN}+")), lit(0)).cast(
        "long"
    )


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains a non-whitespace character."""
    return text.rlike(WORD_CHAR_PATTERN)


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split each text into words and return their vocabulary indices along with the vocabulary."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    dict_encoded = words.filter(is_non_empty).dictionary_encode()
    counts = RaggedArray(is_non_empty, parts.value_lengths().to_numpy()).sums()
    return RaggedArray(dict_encoded.indices.to_numpy(), counts), dict_encoded.dictionary


def hash_words(words: RaggedArray, vocabulary: pa.Array) -> RaggedArray:
    """Replace the indices from :func:`split_words` with 64-bit hashes that are stable across batches."""
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return RaggedArray(hashes[words.values], words.lengths)
