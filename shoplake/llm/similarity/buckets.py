"""Find MinHash LSH buckets that contain more than one distinct text.

Each text hashes to one bucket per band, and nearly all buckets are singletons. Storing one row per
entry would dominate the cost of the search, so tasks pack entries into binary blocks, one per slot
(a hash partition of the key space). Only members of buckets with collisions are expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoplake.llm.arrays import RaggedArray, iter_text_chunks
from shoplake.llm.similarity.minhash import SimilarityConfig
from shoplake.tasks import Batches, map_batches, map_groups

ENTRIES_PER_SLOT = 250_000
FLUSH_THRESHOLD = 500_000

BUCKET, NODE = 0, 1


def find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, num_distinct_texts: int
) -> DataFrame:
    """Return ``bucket`` and ``node`` for each member of a bucket with at least two nodes.

    ``nodes`` has a ``text`` column and a ``node`` id shared by identical texts. Each flush emits one
    entry per bucket, partitioned by bucket. Collisions found within a flush are partitioned by node
    instead, so large buckets do not cause skew. ``num_distinct_texts`` is only used to choose the
    number of slots.
    """
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slots = max(
        num_partitions,
        math.ceil(num_distinct_texts * similarity.bands / ENTRIES_PER_SLOT),
    )

    def partition_entries(batches: Batches) -> Batches:
        for entries in _iter_bucket_entries(batches, similarity):
            representatives, collisions = _find_bucket_collisions(entries)
            yield _pack_entries_by_slot(
                representatives, representatives[:, BUCKET] % num_slots, known=False
            )
            yield _pack_entries_by_slot(
                collisions, collisions[:, NODE] % num_slots, known=True
            )

    # Sorting keeps flush boundaries deterministic across task retries and makes duplicate texts adjacent.
    sorted_nodes = nodes.select("node", "text").sortWithinPartitions("node")
    cells = map_batches(
        sorted_nodes, partition_entries, "slot int, known boolean, entries binary"
    )
    repartitioned = cells.repartitionById(num_partitions, col("slot"))
    return map_groups(
        repartitioned, "slot", _extract_bucket_members, "bucket long, node long"
    ).distinct()


def _iter_bucket_entries(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield bounded-size arrays of (bucket, node) entries, skipping consecutive duplicate nodes."""
    buffer, prev_node = [], None
    for chunk in iter_text_chunks(batches, similarity.shingles.chunk_bytes):
        nodes = chunk["node"].to_numpy()
        is_new_node = np.append(nodes[0] != prev_node, nodes[1:] != nodes[:-1])
        prev_node = nodes[-1]
        if is_new_node.any():
            hashes = similarity.shingles.hashes(chunk["text"].filter(is_new_node))
            buckets = similarity.buckets(similarity.signatures(hashes))
            buffer.append(
                np.column_stack(
                    [buckets.ravel(), np.repeat(nodes[is_new_node], similarity.bands)]
                )
            )
        if sum(map(len, buffer)) >= FLUSH_THRESHOLD:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _find_bucket_collisions(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative entry per bucket, and all entries of buckets with multiple distinct nodes."""
    entries = entries.take(np.argsort(entries[:, BUCKET]), axis=0)
    is_bucket_start = np.ones(len(entries), bool)
    is_bucket_start[1:] = entries[1:, BUCKET] != entries[:-1, BUCKET]
    representatives = entries.compress(is_bucket_start, axis=0)
    bucket_indices = np.cumsum(is_bucket_start) - 1
    has_collision = np.zeros(len(representatives), bool)
    has_collision[
        bucket_indices[entries[:, NODE] != representatives[bucket_indices, NODE]]
    ] = True
    return representatives, entries.compress(has_collision[bucket_indices], axis=0)


def _pack_entries_by_slot(
    entries: np.ndarray, slots: np.ndarray, known: bool
) -> pa.RecordBatch:
    unique_slots, counts = np.unique(slots.astype(np.int32), return_counts=True)
    packed = RaggedArray(entries.take(np.argsort(slots), axis=0).ravel(), 2 * counts)
    return pa.record_batch(
        {
            "slot": unique_slots,
            "known": np.full(len(unique_slots), known),
            "entries": packed.to_arrow(),
        }
    )


def _extract_bucket_members(cells: pa.Table) -> pa.Table:
    packed = RaggedArray.from_arrow(cells["entries"].combine_chunks(), np.int64)
    entries = packed.values.reshape(-1, 2)
    known = np.repeat(cells["known"].to_numpy(), packed.lengths // 2)
    members = np.concatenate(
        [
            entries.compress(known, axis=0),
            _find_bucket_collisions(entries.compress(~known, axis=0))[1],
        ]
    )
    return pa.table({"bucket": members[:, BUCKET], "node": members[:, NODE]})
