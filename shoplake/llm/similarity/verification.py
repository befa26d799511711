"""Task-local verification of the candidate pairs in each tile.

A tile is a row with a bounded list of ``members``, each with a ``label`` and a ``text``. Members before
index ``split`` are compared with the rest, or all pairs are compared if ``split`` is 0. Members with the
same label are known to be connected. Candidate pairs are never shuffled: the task skips pairs already
connected by earlier edges, so it returns fewer edges than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplake.llm.arrays import RaggedArray, iter_slices_by_size
from shoplake.llm.similarity.minhash import SimilarityConfig
from shoplake.llm.similarity.union_find import EDGE_SCHEMA, UnionFind, build_edge_batch
from shoplake.tasks import Batches, map_batches

PAIR_BATCH_SIZE = 1 << 13
BITS_PER_SHINGLE = 8


def find_verified_edges(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (``left``, ``right``) label edges with the same connectivity as the matching candidate pairs in ``tiles``."""

    def verify_partition(batches: Batches) -> Batches:
        for batch in batches:
            text_bytes = pc.binary_length(
                batch["members"].flatten().field("text")
            ).to_numpy()
            tile_bytes = RaggedArray(
                text_bytes + 64, batch["members"].value_lengths().to_numpy()
            ).sums()
            for row_slice in iter_slices_by_size(
                tile_bytes, config.shingles.chunk_bytes
            ):
                yield build_edge_batch(
                    _verify_candidate_pairs(batch[row_slice], config)
                )

    return map_batches(tiles.select("members", "split"), verify_partition, EDGE_SCHEMA)


class OverlapBound:
    """Bitmap filter over full shingle sets that prunes pairs below ``threshold`` with no false negatives.

    Each set is hashed into a bitmap. Every bit that differs between two bitmaps implies a shingle
    in the symmetric difference of the sets, which is small for similar sets.
    """

    def __init__(self, hashes: RaggedArray, threshold: float) -> None:
        address_bits = max(
            6, int(BITS_PER_SHINGLE * np.median(hashes.lengths)).bit_length()
        )
        bits = np.zeros((len(hashes.lengths), 1 << address_bits), bool)
        bits[hashes.owners, hashes.values >> np.uint64(64 - address_bits)] = True
        self._bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self._allowance = hashes.lengths * (1 - threshold) / (1 + threshold)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that may reach the threshold."""
        hamming_distances = np.bitwise_count(
            self._bitmaps.take(left, 0) ^ self._bitmaps.take(right, 0)
        ).sum(1)
        return hamming_distances <= np.ceil(
            self._allowance[left] + self._allowance[right]
        )


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    members = tiles["members"].flatten()
    encoded = members.field("text").dictionary_encode()
    text_indices = encoded.indices.to_numpy()
    texts = encoded.dictionary
    labels = dict(
        zip(text_indices.tolist(), members.field("label").to_numpy().tolist())
    )

    hashes = config.shingles.hashes(texts)
    get_signatures = cache(lambda: config.signatures(hashes))
    overlap_bound = OverlapBound(hashes, config.threshold)
    prepare_text = cache(
        lambda index: config.shingles.prepared(texts[index].as_buffer().to_pybytes())
    )
    numerator, denominator = config.ratio
    if np.all(tiles["members"].value_lengths().to_numpy() == 2):
        # Every tile has two members that share a bucket, so two-member tiles need no bucket check.
        pair_batches = [text_indices.reshape(-1, 2)]
    else:
        pair_batches = (
            text_indices[pairs]
            for pairs in _iter_candidate_pairs(
                tiles, config.buckets(get_signatures())[text_indices]
            )
        )

    forest = UnionFind()
    for pairs in pair_batches:
        if config.screen:
            pairs = pairs[config.screen(get_signatures(), *pairs.T)]
        for left, right in pairs[overlap_bound.allows(*pairs.T)].tolist():
            if forest.find(labels[left]) != forest.find(labels[right]):
                intersection_size, union_size = config.shingles.overlap(
                    prepare_text(left), prepare_text(right)
                )
                if intersection_size * denominator >= numerator * union_size:
                    forest.unite(labels[left], labels[right])
                    yield labels[left], labels[right]


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, buckets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield bounded batches of member index pairs that their tile compares and that share a bucket."""
    pending_pairs, n_pending, start = [], 0, 0
    for size, split in zip(
        tiles["members"].value_lengths().to_pylist(), tiles["split"].to_pylist()
    ):
        tile_buckets = buckets[start : start + size]
        shares_bucket = (
            tile_buckets[: split or size, None] == tile_buckets[None, split:]
        ).any(axis=2)
        pending_pairs.append(
            np.argwhere(shares_bucket if split else np.triu(shares_bucket, 1))
            + (start, start + split)
        )
        n_pending = n_pending + len(pending_pairs[-1])
        start = start + size
        if n_pending >= PAIR_BATCH_SIZE or start == len(buckets):
            yield from np.split(
                np.concatenate(pending_pairs),
                range(PAIR_BATCH_SIZE, n_pending, PAIR_BATCH_SIZE),
            )
            pending_pairs, n_pending = [], 0
