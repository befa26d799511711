"""Connected components of similar texts, without enumerating all pairs within a bucket.

1. Identical texts map to one node, and nodes that share a MinHash bucket are candidates.
2. Each candidate is compared only with its hub, the most connected node in its buckets.
   Matching candidates take the hub's label. This resolves a group of near-duplicates in linear time.
3. Buckets that still contain different labels are unresolved. Texts that provably have no match are
   pruned from the oversized ones, which resolves texts that only share a passage, also in linear time.
4. The remaining nodes are split into blocks of bounded size, and blocks that share an unresolved bucket
   are compared in a task. No bucket is capped, so every edge between candidates is found or implied.
5. Union-find merges the edges into connected components.

A single bucket, hub or block may involve a third of the texts, so joins with one row per text or
block pair are salted to handle the skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoplake.llm.frames import alias_columns, store
from shoplake.llm.similarity.buckets import find_candidate_buckets
from shoplake.llm.similarity.loners import prune_isolated_nodes
from shoplake.llm.similarity.minhash import SimilarityConfig
from shoplake.llm.similarity.union_find import find_component_roots
from shoplake.llm.similarity.verification import find_verified_edges
from shoplake.operators.joins import HotKeys, find_hot_keys, with_group_totals

MAX_BLOCK_NODES = 512


def find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Materialize the ``node`` and first ``place`` of each distinct text, deduplicating on 128 hash bits.

    ``texts`` must have a non-blank ``text`` column and a ``place`` column of any orderable type.
    """
    grouped = texts.groupBy(_node_id(), xxhash64(lit("second opinion"), "text"))
    return store(grouped.agg(F.min("place").alias("place")).select("node", "place"))


def find_near_duplicate_texts(
    texts: DataFrame,
    first_occurrences: DataFrame,
    config: SimilarityConfig,
    attach_texts: Callable[[DataFrame], DataFrame] | None = None,
    block_nodes: int = MAX_BLOCK_NODES,
) -> DataFrame:
    """Return the ``place`` of each distinct text connected to an earlier one, with the ``first`` place in its component.

    ``first_occurrences`` is the result of :func:`find_first_occurrences` on ``texts``. ``attach_texts``
    adds the ``text`` to rows with a ``place``, for callers with a cheaper lookup than a join to ``texts``.
    ``block_nodes`` bounds the block size and does not affect the result.
    """
    members = store(
        find_candidate_buckets(
            texts.select(_node_id(), "text"), config, first_occurrences.count()
        )
    )
    hot_buckets = find_hot_keys(members, "bucket")
    candidate_keys = (
        first_occurrences.join(_assign_hubs(members, hot_buckets), "node")
        .groupBy("node", "hub")
        .agg(F.min("place").alias("place"))
    )
    candidate_texts = (
        attach_texts(candidate_keys)
        if attach_texts
        else candidate_keys.join(texts.select("place", "text"), "place")
    )
    candidates = store(
        candidate_texts.withColumn("bytes", octet_length("text")).distinct()
    )
    hub_edges = store(find_verified_edges(_build_hub_tiles(candidates), config))
    labels = _assign_labels_and_blocks(
        candidates, hub_edges, config.shingles.chunk_bytes, block_nodes
    )
    unresolved = store(_get_unresolved_members(members, labels, hot_buckets))
    is_oversized = col("bucket_size") > block_nodes
    if not unresolved.filter(is_oversized).isEmpty():
        retained_members = prune_isolated_nodes(
            unresolved.filter(is_oversized), candidates, config, hot_buckets
        )
        unresolved = unresolved.filter(~is_oversized).unionByName(
            store(retained_members)
        )
    block_edges = store(
        find_verified_edges(_build_block_tiles(unresolved, candidates), config)
    )

    roots = find_component_roots(hub_edges.unionByName(block_edges))
    components = candidates.join(roots, "node", "left").select(
        "place", coalesce("root", "node").alias("root")
    )
    with_first = with_group_totals(
        components, ["root"], "place", first=(F.min, col("place"))
    )
    return with_first.filter(col("place") != col("first")).select("place", "first")


def _node_id() -> Column:
    """Hash the text to a 64-bit node id. On a collision, the later text can lose its edges but never gains any."""
    return xxhash64("text").alias("node")


def _assign_hubs(members: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Assign each ``node`` a ``hub``: the node in its buckets with the largest total bucket size."""
    bucket_sizes = members.groupBy("bucket").count()
    node_scores = (
        hot_buckets.join(members, bucket_sizes, "node")
        .groupBy("node")
        .agg(F.sum("count").alias("reach"), collect_list("bucket").alias("buckets"))
    )
    hub_candidates = node_scores.select(
        explode("buckets").alias("bucket"), struct("reach", "node").alias("leader")
    )
    bucket_hubs = hub_candidates.groupBy("bucket").agg(F.max("leader").alias("leader"))
    return (
        hot_buckets.join(members, bucket_hubs, "node")
        .groupBy("node")
        .agg(F.max("leader")["node"].alias("hub"))
    )


def _member_struct(label_column: str) -> Column:
    return struct(col(label_column).alias("label"), "text")


def _build_hub_tiles(candidates: DataFrame) -> DataFrame:
    """Build one comparison tile for each pair of a candidate and its hub."""
    hubs = candidates.select(
        col("node").alias("hub"), _member_struct("node").alias("centre")
    )
    spokes = candidates.filter(col("node") != col("hub"))
    pairs = find_hot_keys(spokes, "hub").join(spokes, hubs, "node")
    return pairs.select(
        *alias_columns(members=array(_member_struct("node"), "centre"), split=lit(1))
    )


def _assign_labels_and_blocks(
    candidates: DataFrame, hub_edges: DataFrame, block_bytes: int, block_nodes: int
) -> DataFrame:
    """Assign each ``node`` a ``label`` and a ``block``.

    A hub's candidates form two sides, matched and unmatched, and each side is hash-partitioned into blocks.
    """
    with_edges = candidates.drop("place", "text").join(
        hub_edges, col("node") == col("left"), "left"
    )
    matches_hub = col("left").isNotNull() | (col("node") == col("hub"))
    labeled = with_edges.select(
        "node",
        *alias_columns(
            label=when(matches_hub, col("hub")).otherwise(col("node")),
            side=struct("hub", matches_hub.alias("attached")),
            room=greatest("bytes", lit(block_bytes // block_nodes)),
        ),
    )
    with_side_bytes = with_group_totals(
        labeled, ["side"], "node", side_room=(F.sum, col("room"))
    )
    block = struct(
        "side", pmod("node", ceil(col("side_room") / block_bytes)).alias("part")
    )
    return with_side_bytes.select("node", "label", block.alias("block"))


def _get_unresolved_members(
    members: DataFrame, labels: DataFrame, hot_buckets: HotKeys
) -> DataFrame:
    """Return the members of buckets that hub comparisons left unresolved, with ``label``, ``block`` and ``bucket_size``."""
    labeled_members = members.join(labels, "node")
    bucket_size = count("*")
    hub = col("block.side.hub")
    is_single_hub_pair = (
        (bucket_size == 2) & (F.min(hub) == F.max(hub)) & bool_or(col("node") == hub)
    )
    is_unresolved = (F.min("label") != F.max("label")) & ~is_single_hub_pair
    buckets = labeled_members.groupBy("bucket").agg(
        *alias_columns(bucket_size=bucket_size, is_open=is_unresolved)
    )
    return hot_buckets.join(
        labeled_members, buckets.filter("is_open").drop("is_open"), "node"
    )


def _build_block_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build one comparison tile for each pair of blocks that may contain unconnected members of a bucket.

    Blocks are joined through their sides, so the many blocks of a hub's matches, which are
    already connected, are never paired with each other.
    """
    bucket_blocks = members.select("bucket", "block").distinct()
    side_counts = members.groupBy("bucket", col("block.side").alias("side")).count()
    compare_within_side = (
        (col("left.side") == col("side")) & ~col("side.attached") & (col("count") > 1)
    )
    block_pairs = (
        bucket_blocks.withColumnRenamed("block", "left")
        .join(side_counts, "bucket")
        .filter((col("left.side") < col("side")) | compare_within_side)
        .join(
            bucket_blocks.select("bucket", "block.side", col("block").alias("right")),
            ["bucket", "side"],
        )
        .filter(col("left") <= col("right"))
        .select("left", "right")
        .distinct()
    )
    member_texts = (
        members.select("node", "label", "block").distinct().join(candidates, "node")
    )
    # Sort the members so that each block, and the edges it produces, is deterministic across task retries.
    blocks = member_texts.groupBy("block").agg(
        sort_array(collect_list(_member_struct("label"))).alias("members")
    )
    exploded_pairs = store(
        block_pairs.withColumn("block", explode(array_distinct(array("left", "right"))))
    )
    pair_members = find_hot_keys(exploded_pairs, "block").join(
        exploded_pairs, blocks, "left", "right"
    )
    tiles = (
        pair_members.repartition("left", "right")
        .groupBy("left", "right")
        .agg(collect_list("members").alias("halves"))
    )
    split = when(size("halves") > 1, size(col("halves")[0])).otherwise(0)
    return tiles.select(*alias_columns(members=flatten("halves"), split=split))
