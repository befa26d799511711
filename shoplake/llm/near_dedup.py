"""Near-duplicate document detection using MinHash LSH with sequential Bayesian pruning.

Documents that share a signature band become candidate pairs. Signatures are compared in batches,
and a pair is pruned as soon as the posterior probability that it meets the similarity threshold
falls below the configured miss probability. Remaining pairs are verified on their full shingle
sets. This implements BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha2, struct, unhex

from shoplake.llm.frames import (
    nest_columns,
    alias_columns,
    nulls_last_sort_key,
    store,
    text_or_empty,
    unnest_columns,
)
from shoplake.llm.similarity.groups import (
    find_first_occurrences,
    find_near_duplicate_texts,
)
from shoplake.llm.similarity.minhash import SimilarityConfig
from shoplake.llm.similarity.shingles import WordShingler, set_size
from shoplake.llm.words import has_word
from shoplake.operators.joins import with_group_totals


def build_document_similarity_config(
    width: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    rows_per_band: int = 5,
    batch_size: int = 32,
    miss_probability: float = 1e-6,
) -> SimilarityConfig:
    """Build a similarity config for shingles of ``width`` words.

    With the defaults, LSH banding misses 3 in a million pairs at the threshold.
    """
    prefix_lengths = [
        *range(batch_size, bands * rows_per_band, batch_size),
        bands * rows_per_band,
    ]
    pruner = BayesianPruner(
        {n: compute_min_matches(n, threshold, miss_probability) for n in prefix_lengths}
    )
    return SimilarityConfig(
        WordShingler(width), threshold, bands, rows_per_band, pruner
    )


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in the connected component) and ``kept``.

    Null, empty and blank texts have no shingles and never match, even with each other. Texts are
    compared without truncation. Duplicate rows count as one document and get the same result.
    Null ids sort last. Existing columns with these three names are overwritten, and empty input
    returns an empty DataFrame.
    """
    similarity = similarity or build_document_similarity_config()
    nested = nest_columns(
        docs, place=_place(), n_shingles=set_size(similarity.shingles)
    )
    marked = nested.join(
        _find_duplicates(docs, similarity), "place", "left"
    ).withColumns(
        {
            "component_id": coalesce("original", "place.id.value"),
            "kept": col("original").isNull(),
        }
    )
    return unnest_columns(marked, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` marks as kept, with only the input columns."""
    duplicates = _find_duplicates(
        docs, similarity or build_document_similarity_config()
    )
    return unnest_columns(
        nest_columns(docs, place=_place()).join(duplicates, "place", "left_anti")
    )


def compute_min_matches(
    num_compared: int, threshold: float, miss_probability: float
) -> int:
    """Return the minimum matches in ``num_compared`` signature values for a pair to remain a candidate.

    With a uniform prior, the posterior similarity after m matches in n comparisons is
    Beta(m + 1, n - m + 1). Its mass above the threshold equals the CDF of
    Binomial(n + 1, threshold) at m.
    """
    trials = num_compared + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(num_compared)
    )
    return sum(mass_above < miss_probability for mass_above in accumulate(pmf))


@dataclass(frozen=True)
class BayesianPruner:
    """Prunes candidate pairs by comparing their signatures.

    ``needed`` maps the number of values compared to the result of :func:`compute_min_matches`.
    """

    needed: dict[int, int]

    def __call__(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        active = np.ones(len(left), bool)
        matches = np.zeros(len(left), np.int64)
        start = 0
        for stop, min_matches in self.needed.items():
            batch = np.ascontiguousarray(signatures[:, start:stop])
            matches[active] += np.count_nonzero(
                batch.take(left[active], 0) == batch.take(right[active], 0), axis=1
            )
            active &= matches >= min_matches
            start = stop
        return active


def _place() -> Column:
    """Build the key that identifies and orders a document: its id and text digest."""
    return struct(
        *alias_columns(
            id=nulls_last_sort_key(col("doc_id")),
            digest=unhex(sha2(text_or_empty(), 256)),
        )
    )


def _find_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each duplicate's key (``place``) and the minimum id in its component (``original``).

    A document is a duplicate if its connected component contains a smaller id.
    """
    non_blank = docs.filter(has_word(col("text"))).select(
        _place().alias("place"), "text"
    )
    digest = col("place.digest").alias("digest")
    # Exact duplicates all resolve to the minimum of their own ids and their near-duplicate component's id.
    doc_ids = non_blank.select("place", digest, col("place.id.value").alias("claim"))
    near_duplicates = find_near_duplicate_texts(
        non_blank, find_first_occurrences(non_blank), similarity
    )
    component_ids = near_duplicates.select(
        "place", digest, col("first.id.value").alias("claim")
    )
    candidate_ids = store(doc_ids.unionByName(component_ids))
    resolved = with_group_totals(
        candidate_ids, ["digest"], "place", original=(F.min, col("claim"))
    )
    duplicates = resolved.filter(~col("original").eqNullSafe(col("place.id.value")))
    return store(duplicates.select("place", "original").distinct())
