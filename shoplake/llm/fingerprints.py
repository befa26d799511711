"""Fingerprint a text's multiset of paragraphs using built-in Spark expressions.

Each paragraph is hashed to a 128-dimensional vector, and the fingerprint is the sum of these
vectors modulo 2^16: the lattice hash of Bellare and Micciancio, "A New Paradigm for Collision-free
Hashing" (1997). The hash is order-independent and incremental: a paragraph is inserted or deleted
by adding or subtracting its vector, without reading the rest of the text.

Vector components are odd integers between -255 and 255 rather than values from the full range.
Sums therefore rarely wrap around, and the angle between two fingerprints reflects their paragraph
overlap. The collision probability for different multisets is still about 2^-1024, and increases
only if all their counts differ by multiples of 256. The hash guards against accidental collisions,
not adversarial input.

A paragraph is a line containing at least one word, hashed without normalization. Null, empty and
blank texts have no paragraphs and get the all-zero fingerprint. A null fingerprint is treated as
all zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sha2,
    shiftright,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from shoplake.llm.frames import bind_once
from shoplake.llm.words import has_word

NUM_DIMENSIONS = 128
HEX_DIGITS_PER_DIMENSION = 4
MODULUS = 16**HEX_DIGITS_PER_DIMENSION
EMPTY_FINGERPRINT = "0" * (NUM_DIMENSIONS * HEX_DIGITS_PER_DIMENSION)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full, untruncated ``text``.

    No other column is read, so duplicate rows get equal fingerprints. Empty input returns no rows.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of ``text`` as 512 hexadecimal digits."""
    return _encode_fingerprint(_sum_paragraph_vectors(text))


def insert_paragraphs(fingerprint_col: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after inserting the newline-separated ``paragraphs`` at any position."""
    return _encode_fingerprint(
        zip_with(
            _decode_fingerprint(fingerprint_col),
            _sum_paragraph_vectors(paragraphs),
            lambda component, added: component + added,
        )
    )


def delete_paragraphs(fingerprint_col: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after removing one occurrence of each of the newline-separated ``paragraphs``."""
    return _encode_fingerprint(
        zip_with(
            _decode_fingerprint(fingerprint_col),
            _sum_paragraph_vectors(paragraphs),
            lambda component, removed: component - removed,
        )
    )


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity, from 0 to 1, of two texts' paragraph counts from their fingerprints.

    Equal fingerprints score exactly 1, and the empty fingerprint scores 0 against any other. The standard
    error is at most 0.09, but a paragraph repeated over a hundred times causes wraparound and increases it.
    """
    left, right = (
        coalesce(fingerprint_col, lit(EMPTY_FINGERPRINT))
        for fingerprint_col in (left, right)
    )

    def compute_cosine(pair: Column) -> Column:
        return try_divide(
            _dot(pair[0], pair[1]),
            sqrt(_dot(pair[0], pair[0]) * _dot(pair[1], pair[1])),
        )

    estimate = bind_once(
        array(_decode_fingerprint(left), _decode_fingerprint(right)), compute_cosine
    )
    return when(left == right, 1.0).otherwise(
        least(greatest(estimate, lit(0.0)), lit(1.0))
    )


def _sum_paragraph_vectors(text: Column) -> Column:
    """Sum the paragraph vectors. Each paragraph is hashed once, and its components are derived from the digest."""
    paragraphs = F.filter(split(coalesce(text, lit("")), "\n"), has_word)

    def sum_dimension(digests: Column, dim: Column) -> Column:
        def add_component(acc: Column, digest: Column) -> Column:
            return acc + shiftright(xxhash64(dim, digest), 55).bitwiseOR(1)

        return aggregate(digests, lit(0).cast("long"), add_component)

    return bind_once(
        transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256))),
        lambda digests: transform(
            _dimension_indices(), lambda dim: sum_dimension(digests, dim)
        ),
    )


def _encode_fingerprint(vector: Column) -> Column:
    hex_components = transform(
        vector,
        lambda component: lpad(
            F.hex(pmod(component, lit(MODULUS))), HEX_DIGITS_PER_DIMENSION, "0"
        ),
    )
    return lower(array_join(hex_components, ""))


def _decode_fingerprint(fingerprint_col: Column) -> Column:
    """Decode a fingerprint into a vector of signed (two's complement) components."""
    byte_width = HEX_DIGITS_PER_DIMENSION // 2

    def decode_component(packed: Column, dim: Column) -> Column:
        unsigned_value = conv(
            F.hex(substring(packed, dim * byte_width + 1, byte_width)), 16, 10
        ).cast("long")
        return unsigned_value.bitwiseXOR(MODULUS // 2) - MODULUS // 2

    return bind_once(
        unhex(coalesce(fingerprint_col, lit(EMPTY_FINGERPRINT))),
        lambda packed: transform(
            _dimension_indices(), lambda dim: decode_component(packed, dim)
        ),
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _dimension_indices() -> Column:
    return sequence(lit(0), lit(NUM_DIMENSIONS - 1))
