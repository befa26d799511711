"""Prune texts that provably have no match in their bucket, without pairwise comparison.

A passage or template shared by many texts puts them all into the same buckets. However, shingles
exclusive to one text cannot be in any intersection. For a text with ``own`` exclusive shingles and
``shared`` others, the Jaccard similarity to any text with at least ``least`` shingles is at most
shared / (own + max(shared, least)). Counting exclusive shingles takes a single pass over the shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest

from shoplake.llm.arrays import iter_text_chunks
from shoplake.llm.frames import alias_columns, store
from shoplake.llm.similarity.minhash import SimilarityConfig
from shoplake.llm.similarity.shingles import Shingler, set_size
from shoplake.operators.joins import HotKeys
from shoplake.tasks import Batches, map_batches


def prune_isolated_nodes(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, hot_buckets: HotKeys
) -> DataFrame:
    """Keep the ``members`` whose ``node`` may match another in its ``bucket``. ``texts`` provides each node's ``text``."""
    member_texts = texts.select("node", "text").join(
        members.select("node").distinct(), "node"
    )
    set_sizes = member_texts.select("node", set_size(config.shingles).alias("set_size"))
    shingle_counts = store(
        set_sizes.join(
            _count_exclusive_shingles(member_texts, config.shingles), "node", "left"
        ).fillna(0, "own")
    )
    with_counts = members.join(shingle_counts, "node")
    with_min_size = hot_buckets.join(
        with_counts,
        with_counts.groupBy("bucket").agg(F.min("set_size").alias("least")),
        "node",
    )

    numerator, denominator = config.ratio
    shared = col("set_size") - col("own")
    may_reach_threshold = shared * denominator >= numerator * (
        col("own") + greatest(shared, "least")
    )
    return with_min_size.filter(may_reach_threshold).select(*members.columns)


def _count_exclusive_shingles(texts: DataFrame, shingler: Shingler) -> DataFrame:
    """Count the shingles of each ``node`` that occur in no other node. Nodes with none are omitted."""

    def emit_shingle_owners(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, shingler.chunk_bytes):
            hashes = shingler.hashes(chunk["text"])
            order = np.argsort(hashes.values)
            distinct_hashes, starts = np.unique(hashes.values[order], return_index=True)
            first_row, last_row = (
                ufunc.reduceat(hashes.owners[order], starts)
                for ufunc in (np.minimum, np.maximum)
            )
            columns = {
                "shingle": distinct_hashes.view(np.int64),
                "several": first_row != last_row,
                "node": chunk["node"].take(first_row),
            }
            yield pa.record_batch(columns)

    partial_owners = map_batches(
        texts, emit_shingle_owners, "shingle long, several boolean, node long"
    )
    owners = partial_owners.groupBy("shingle").agg(
        *alias_columns(
            several=(count("*") > 1) | bool_or("several"), node=F.min("node")
        )
    )
    return owners.filter(~col("several")).groupBy("node").agg(count("*").alias("own"))
