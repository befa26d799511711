"""Word and character shingle sets for comparing texts.

Each shingler has a hashed and an exact representation. ``hashes`` is fast and is used to find and prune
candidates; ``overlap`` counts the actual shingles, so a hash collision cannot create a false match.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from shoplake.llm.arrays import RaggedArray
from shoplake.llm.frames import apply_text_metric
from shoplake.llm.words import hash_words, split_words


@dataclass(frozen=True)
class WordShingler:
    """N-grams of ``width`` words, after ASCII lowercasing. A text with fewer words yields one shingle."""

    width: int

    # Bytes of text whose shingles a task holds in memory at once.
    chunk_bytes: ClassVar[int] = 1 << 20

    def hashes(self, texts: pa.Array) -> RaggedArray:
        """Hash every shingle of each text, including duplicates."""
        return hash_words(*split_words(pc.ascii_lower(texts))).window_hashes(self.width)

    def prepared(self, text: bytes) -> set[bytes]:
        """Convert a UTF-8 text with at least one word to the shingle set that :meth:`overlap` expects."""
        words = text.lower().split()
        return set(
            map(b" ".join, zip(*(words[offset:] for offset in range(self.width))))
        ) or {b" ".join(words)}

    def overlap(self, left: set[bytes], right: set[bytes]) -> tuple[int, int]:
        """Return the intersection and union sizes of the two shingle sets."""
        intersection_size = len(left & right)
        return intersection_size, len(left) + len(right) - intersection_size


@dataclass(frozen=True)
class CharacterShingler:
    """N-grams of ``width`` code points, after ASCII lowercasing and trimming. A shorter text yields one shingle."""

    width: int

    chunk_bytes: ClassVar[int] = 1 << 17

    def hashes(self, texts: pa.Array) -> RaggedArray:
        """Hash every shingle of each text, including duplicates."""
        normalized = [
            self.prepared(text)
            for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
        return RaggedArray(
            code_points, np.fromiter(map(len, normalized), np.int64, len(normalized))
        ).window_hashes(self.width)

    def prepared(self, text: bytes) -> str:
        """Normalize a non-blank UTF-8 line for :meth:`overlap`, padding it to ``width`` with newlines."""
        return text.lower().strip().decode(errors="replace").ljust(self.width, "\n")

    def overlap(self, left: str, right: str) -> tuple[int, int]:
        """Return the intersection and union sizes of the two texts' shingle sets."""
        shingles = self._sortable(left + right)
        left_shingles = shingles[: len(left) - self.width + 1]
        right_shingles = shingles[len(left) :]
        union_size = _count_distinct(np.concatenate([left_shingles, right_shingles]))
        return (
            _count_distinct(left_shingles)
            + _count_distinct(right_shingles)
            - union_size,
            union_size,
        )

    def _sortable(self, text: str) -> np.ndarray:
        """Encode each shingle as an integer whose base is the text's alphabet size, or as bytes if int64 would overflow."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        digit_by_code_point = np.cumsum(np.bincount(code_points) > 0) - 1
        base = int(digit_by_code_point[-1]) + 1
        if base**self.width < 2**63:
            return np.correlate(
                digit_by_code_point.take(code_points), base ** np.arange(self.width)
            )
        return (
            sliding_window_view(code_points, self.width)
            .copy()
            .view(f"S{4 * self.width}")
            .ravel()
        )


Shingler = WordShingler | CharacterShingler


def set_size(shingler: Shingler) -> Column:
    """Count the distinct shingles in each row's ``text``."""
    return apply_text_metric(
        lambda texts: pa.array(shingler.hashes(texts).repeats()[0], pa.int64()), "long"
    )


def _count_distinct(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return 1 + int(np.count_nonzero(sorted_values[1:] != sorted_values[:-1]))
