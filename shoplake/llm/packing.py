"""Pack documents into fixed-capacity training sequences while minimizing padding.

Pieces are randomly assigned to partitions of bounded size, and each partition is packed with
best-fit decreasing. A lower bound on the sequence count either proves the partition optimal or
gives its optimality gap. Partitions with a gap are paired, and the pieces of their partially
filled sequences are repacked together. The pairing is randomized in each round.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from shoplake.functions.columns import integer_divide
from shoplake.llm.arrays import RaggedArray
from shoplake.llm.bins import (
    best_fit_decreasing,
    compute_bin_lower_bound,
    compute_bin_offsets,
    repack_partial_bins,
)
from shoplake.llm.frames import nest_columns, serialize_row, store, unnest_columns
from shoplake.llm.tokenizing import Vocabulary, select_id_and_text
from shoplake.operators.ordering import sort_rows
from shoplake.tasks import Batches, map_batches, map_groups

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document, splitting those over ``capacity`` tokens into pieces of at most that length.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. A null or empty text yields one piece containing only the end token. Duplicate rows
    each produce their own pieces, null ids are preserved, and other columns are not read.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        for doc_ids, token_ids in vocabulary.encode(batches):
            piece_counts = (token_ids.lengths + capacity - 1) // capacity
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = np.arange(len(doc_indices)) - np.searchsorted(
                doc_indices, doc_indices
            )
            lengths = np.minimum(
                token_ids.lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": RaggedArray(token_ids.values, lengths).to_arrow(),
                }
            )

    return map_batches(select_id_and_text(docs), tokenize_batches, PIECE_SCHEMA)


def pack(
    pieces: DataFrame, capacity: int, partition_pieces: int = 50_000, exchanges: int = 3
) -> DataFrame:
    """Bin-pack ``pieces`` by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Also adds ``partition``, ``partition_sequences`` and ``partition_bound``. When the last two are
    equal, the partition's packing is optimal. Partitions above their bound are repacked in pairs
    for up to ``exchanges`` rounds, stopping early if the sequence count does not decrease.

    Existing columns with these five names are overwritten. All other columns are shuffled with
    their rows, so drop ``ids`` first and join it back with :func:`assemble_sequences`. Duplicate
    rows are placed individually, length ties are broken by row hash, and empty input returns an
    empty DataFrame. A null length counts as 0; a length outside 0 to ``capacity`` raises an error.
    """
    length = coalesce(col("length").cast("long"), lit(0))
    valid_length = when(length.between(0, capacity), length).otherwise(
        raise_error("a piece does not fit a sequence")
    )
    tiebreaker = xxhash64(serialize_row())
    items = store(
        nest_columns(
            pieces,
            length=valid_length,
            tie=tiebreaker,
            serial=monotonically_increasing_id(),
        )
    )
    num_partitions = max(1, math.ceil(items.count() / partition_pieces))
    partitioned = items.select(
        "row",
        "length",
        "tie",
        pmod(xxhash64("serial"), lit(num_partitions)).alias("partition"),
    )

    def pack_partition(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("tie", "ascending")])
        bins = best_fit_decreasing(group["length"].to_numpy(), capacity)
        return _build_placement_table(
            group, group["partition"][0].as_py(), bins, capacity
        )

    schema = StructType(
        [
            *partitioned.drop("partition").schema,
            *(StructField(name, LongType()) for name in PLACEMENT_COLUMNS),
        ]
    )
    placements = store(map_groups(partitioned, "partition", pack_partition, schema))
    return unnest_columns(
        _repack_across_partitions(placements, capacity, exchanges), *PLACEMENT_COLUMNS
    )


def assemble_sequences(placements: DataFrame, pieces: DataFrame) -> DataFrame:
    """Build one row per sequence: ``sequence_id``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces.

    The join key consists of all columns common to ``placements`` and ``pieces``. If different
    texts can share a ``doc_id``, add a digest of ``ids`` to both DataFrames.
    """
    join_key = struct(
        *(name for name in pieces.columns if name in placements.columns)
    ).alias("key")
    piece_tokens = pieces.select(join_key, "ids").dropDuplicates(["key"])
    parts = placements.select(join_key, "sequence_id", "offset", "doc_id").join(
        piece_tokens, "key"
    )
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        parts.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _repack_across_partitions(
    placements: DataFrame, capacity: int, exchanges: int
) -> DataFrame:
    has_gap = col("partition_sequences") > col("partition_bound")
    min_sequences = None
    for iteration in range(exchanges):
        partition_stats = placements.select(
            "partition", "partition_sequences", "partition_bound"
        ).distinct()
        num_sequences, num_with_gap = partition_stats.agg(
            F.sum("partition_sequences"), count_if(has_gap)
        ).first()
        if num_with_gap < 2 or num_sequences == min_sequences:
            break
        min_sequences = num_sequences
        shuffled = sort_rows(
            partition_stats.filter(has_gap),
            [xxhash64(lit(iteration), "partition"), "partition"],
        )
        pairs = shuffled.numbered("seat").rows.select(
            "partition", integer_divide(col("seat"), 2).alias("meeting")
        )
        paired = placements.filter(has_gap).join(pairs, "partition")
        repacked = map_groups(
            paired,
            "meeting",
            lambda group: _repack_partition_pair(group, capacity),
            placements.schema,
        )
        placements = placements.filter(~has_gap).unionByName(store(repacked))
    return placements


def _repack_partition_pair(group: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions together and, if that uses fewer sequences, redistribute them round-robin."""
    group = group.drop_columns("meeting").sort_by(
        [("length", "descending"), ("tie", "ascending")]
    )
    old_bins = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)[1]
    new_bins = repack_partial_bins(group["length"].to_numpy(), old_bins, capacity)
    if new_bins.max() >= old_bins.max():
        return group
    partition_ids = np.unique(group["partition"].to_numpy()).tolist()
    bins, partition_indices = np.divmod(new_bins, len(partition_ids))
    return pa.concat_tables(
        _build_placement_table(
            group.filter(partition_indices == i),
            partition,
            bins[partition_indices == i],
            capacity,
        )
        for i, partition in enumerate(partition_ids)
    )


def _build_placement_table(
    items: pa.Table, partition: int, bins: np.ndarray, capacity: int
) -> pa.Table:
    lengths = items["length"].to_numpy()
    partition_stats = (
        partition,
        len(np.unique(bins)),
        compute_bin_lower_bound(lengths, capacity),
    )
    columns = [(partition << 32) + bins, compute_bin_offsets(lengths, bins)]
    columns += [np.full(len(bins), value) for value in partition_stats]
    return pa.table(
        {name: items[name] for name in ("row", "length", "tie")}
        | dict(zip(PLACEMENT_COLUMNS, columns))
    )
