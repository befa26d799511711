"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different ``lengths``, whose ``values`` lie end to end in one array."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(
        cls, cells: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """View the bytes of a text or binary array without nulls as numbers of ``dtype``."""
        cells = cells.cast(pa.large_binary())
        _, offsets, content = cells.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            cells.offset : cells.offset + len(cells) + 1
        ]
        values = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, np.diff(bounds) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """The bytes of each row, as a binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.lengths), buffers
        ).cast(pa.binary())

    @property
    def offsets(self) -> np.ndarray:
        """Where each row starts, and where the last one ends."""
        return np.concatenate([[0], np.cumsum(self.lengths, dtype=np.int64)])

    @property
    def owners(self) -> np.ndarray:
        """The row that each value belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def sums(self) -> np.ndarray:
        """The sum of each row."""
        return np.diff(
            np.concatenate([[0], np.cumsum(self.values, dtype=np.int64)])[self.offsets]
        )

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """For 64-bit hashes: the number of distinct ones in each row, and whether each recurs in its row."""
        owners = self.owners
        keys = self.values + owners.astype(np.uint64) * _GOLDEN_RATIO_64
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        recurs = np.zeros(len(keys), bool)
        recurs[order[1:][same]] = recurs[order[:-1][same]] = True
        return (
            self.lengths
            - np.bincount(owners[order[1:][same]], minlength=len(self.lengths)),
            recurs,
        )

    def window_hashes(self, width: int) -> RaggedArray:
        """A 64-bit hash of every run of ``width`` values. A shorter row is one run, an empty row none."""
        counts = np.where(self.lengths > 0, np.maximum(self.lengths - width + 1, 1), 0)
        spans = np.maximum(self.lengths, width)
        rolling = self.values.astype(np.uint64)
        covered = 1
        if (self.lengths < width).any():
            rolling = np.insert(
                rolling, np.repeat(self.offsets[1:], spans - self.lengths), 0
            )
        while step := min(covered, width - covered):
            doubled = rolling[:-step] * np.uint64(
                pow(int(_GOLDEN_RATIO_64), covered, 2**64)
            )
            rolling = np.add(doubled, rolling[step:], out=doubled)
            covered = covered + step
        hashes = rolling[_build_prefix_mask(counts, spans)[: len(rolling)]]
        hashes ^= hashes >> np.uint64(31)
        hashes *= _HASH_MULTIPLIER
        return RaggedArray(hashes, counts)


def _build_prefix_mask(counts: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """A mask over consecutive ``spans`` that selects the first ``counts`` places of each."""
    return np.repeat(
        np.tile([True, False], len(spans)),
        np.column_stack([counts, spans - counts]).ravel(),
    )


def iter_slices_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut consecutive rows into ranges that exceed ``budget`` by less than their last row."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // budget, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_slices(texts: pa.Array, budget: int) -> Iterator[slice]:
    """Ranges of about ``budget`` bytes of ``texts``, which keep working arrays small."""
    return iter_slices_by_size(pc.binary_length(texts).to_numpy() + 64, budget)


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` into chunks of about ``budget`` bytes of their column ``text``."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], budget):
            yield batch[rows]
