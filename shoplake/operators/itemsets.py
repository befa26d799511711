"""Frequent itemsets by count distribution (Agrawal and Shafer, "Parallel Mining of Association Rules", 1996).

MLlib's FP-growth sends all baskets containing an item to one task, and a frequent item by definition
appears in a fixed fraction of all baskets. Here baskets are partitioned into blocks, each stored as
one bitset per item. Each pass extends itemsets by one item, joining two frequent itemsets that differ
only in their last item. These candidate families (prefix groups) stay in a DataFrame: each task
counts support for a bounded shard of them in one block, and only the counts are aggregated.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from shoplake.functions.columns import sum_or_zero
from shoplake.scratch import materialize
from shoplake.tasks import map_groups, register_pickle_by_value

ROWS_PER_BLOCK = 250_000
COUNTERS_PER_TASK = 1_000_000

_COUNTS_SCHEMA = pa.schema({"items": pa.list_(pa.int64()), "baskets": pa.int64()})


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    counters_per_task: int = COUNTERS_PER_TASK,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return itemsets found in at least ``min_baskets`` baskets, as sorted ``items`` and a ``baskets`` count.

    ``df`` must have one row per basket and item, both integers.
    """
    df = df.select(
        col(basket_col).alias("basket"), col(item_col).cast("bigint").alias("item")
    )
    is_frequent = col("baskets") >= min_baskets
    # At most rows / min_baskets items are frequent, which bounds the size of baskets and candidate families.
    frequent_items = materialize(
        df.groupBy("item").agg(count("*").alias("baskets")).filter(is_frequent)
    )
    num_blocks = max(
        1,
        math.ceil(
            frequent_items.agg(sum_or_zero("baskets")).first()[0] / rows_per_block
        ),
    )
    bucketed = df.join(frequent_items, "item", "left_semi").withColumn(
        "block", _hash_bucket("basket", num_blocks)
    )
    bitsets = materialize(
        map_groups(
            bucketed, "block", _build_bitsets, "block int, item bigint, bits binary"
        )
    )

    levels = [frequent_items.select(array("item").alias("items"), "baskets")]
    while True:
        families = _group_by_prefix(levels[-1])
        num_candidates = families.agg(
            sum_or_zero(size("ends") / 2 * (size("ends") - 1))
        ).first()[0]
        if not num_candidates:
            return reduce(DataFrame.union, levels)
        counts = _count_support(
            bitsets, num_blocks, families, math.ceil(num_candidates / counters_per_task)
        )
        levels.append(
            materialize(
                counts.groupBy("items")
                .agg(F.sum("baskets").alias("baskets"))
                .filter(is_frequent)
            )
        )


def _group_by_prefix(itemsets: DataFrame) -> DataFrame:
    """Return each prefix (``stem``) shared by multiple itemsets, with their sorted last items (``ends``)."""
    prefix = F.slice("items", 1, size("items") - 1).alias("stem")
    suffixes = sort_array(collect_list(element_at("items", -1))).alias("ends")
    return itemsets.groupBy(prefix).agg(suffixes).filter(size("ends") > 1)


def _count_support(
    holders: DataFrame, num_blocks: int, families: DataFrame, num_shards: int
) -> DataFrame:
    """Count each candidate's support per block, using the item bitsets in ``holders``."""
    bitsets = holders.withColumn("share", _explode_range(num_shards))
    candidates = families.withColumn(
        "share", _hash_bucket("stem", num_shards)
    ).withColumn("block", _explode_range(num_blocks))
    register_pickle_by_value()
    cogrouped = bitsets.groupBy("block", "share").cogroup(
        candidates.groupBy("block", "share")
    )
    return cogrouped.applyInArrow(
        _count_block_support, "items array<bigint>, baskets bigint"
    )


def _hash_bucket(col_name: str, num_buckets: int) -> Column:
    return pmod(xxhash64(col_name), lit(num_buckets)).cast("int")


def _explode_range(stop: int) -> Column:
    return explode(sequence(lit(0), lit(stop - 1)))


def _build_bitsets(block: pa.Table) -> pa.Table:
    """Build a bitset for each item in a block, with a bit set for every basket containing the item."""
    items, item_idx = np.unique(block["item"].to_numpy(), return_inverse=True)
    baskets, basket_idx = np.unique(block["basket"].to_numpy(), return_inverse=True)
    bitsets = np.zeros((len(items), math.ceil(len(baskets) / 64)), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (item_idx, basket_idx // 64),
        np.uint64(1) << (basket_idx % 64).astype(np.uint64),
    )
    return pa.table(
        {
            "block": block["block"][: len(items)],
            "item": items,
            "bits": [row.tobytes() for row in bitsets],
        }
    )


def _count_block_support(holders: pa.Table, families: pa.Table) -> pa.Table:
    bitsets = {
        row["item"]: np.frombuffer(row["bits"], np.uint64)
        for row in holders.to_pylist()
    }
    count_tables = [_COUNTS_SCHEMA.empty_table()]
    for family in families.to_pylist():
        prefix, suffixes = family["stem"], [
            item for item in family["ends"] if item in bitsets
        ]
        if len(suffixes) < 2 or not all(item in bitsets for item in prefix):
            continue
        masks = reduce(
            np.bitwise_and,
            (bitsets[item] for item in prefix),
            np.array([bitsets[item] for item in suffixes]),
        )
        pair_counts = (
            np.bitwise_count(mask & masks[i + 1 :]).sum(1, np.int64)
            for i, mask in enumerate(masks)
        )
        counts = np.concatenate(list(pair_counts))
        pairs = np.array(suffixes)[
            np.column_stack(np.triu_indices(len(suffixes), 1))[counts > 0]
        ]
        candidates = np.hstack(
            [np.tile(np.array(prefix, np.int64), (len(pairs), 1)), pairs]
        )
        itemsets = pa.FixedSizeListArray.from_arrays(
            candidates.ravel(), candidates.shape[1]
        )
        count_tables.append(
            pa.table([itemsets, counts[counts > 0]], schema=_COUNTS_SCHEMA)
        )
    return pa.concat_tables(count_tables).combine_chunks()
