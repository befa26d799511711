"""Similarity configuration, MinHash signatures and locality-sensitive hashing (LSH) bands."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from shoplake.llm.arrays import RaggedArray
from shoplake.llm.similarity.shingles import Shingler

# Takes the signatures and arrays of left and right row indices; returns a mask of the pairs that may still be similar.
CandidateFilter = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Two texts match if the Jaccard similarity of their ``shingles`` is at least ``threshold``.

    Texts are candidates if they agree on all ``rows`` signature values in at least one of the ``bands``.
    The optional ``screen`` filters out dissimilar candidates before the exact comparison.
    """

    shingles: Shingler
    threshold: float
    bands: int
    rows: int
    screen: CandidateFilter | None = None

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingles.width, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )

    @property
    def miss_chance(self) -> float:
        """The probability that two texts exactly at the threshold share no band. It drops quickly at higher similarity."""
        return (1 - self.threshold**self.rows) ** self.bands

    @property
    def ratio(self) -> tuple[int, int]:
        """The decimal threshold as an exact numerator and denominator, for comparisons without rounding error."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def signatures(self, hashes: RaggedArray) -> np.ndarray:
        """Compute each text's minimum hash under each permutation. Every text must have at least one shingle."""
        # Multiplying by an odd number permutes the odd 32-bit integers.
        values = (hashes.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        starts = hashes.offsets[:-1]
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.bands * self.rows, len(starts)), np.uint32)
        for multiplier, row in zip(
            _generate_hash_multipliers(len(min_hashes)).astype(np.uint32), min_hashes
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        return np.ascontiguousarray(min_hashes.T)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one 64-bit bucket key per band for each text."""
        weighted = signatures * _generate_hash_multipliers(self.bands * self.rows)[::-1]
        return weighted.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)


def _generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate deterministic odd multipliers. The raw output of a seeded bit generator is stable across NumPy versions."""
    return np.random.PCG64(0).random_raw(count) | np.uint64(1)
