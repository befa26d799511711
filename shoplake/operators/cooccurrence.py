"""Co-occurrence counts for pairs of items in baskets.

Pairs are exploded and partially aggregated in the same codegen stage, so each pair is shuffled once
per task regardless of how many baskets contain it. Large baskets are split into blocks, and block
pairs (tiles) are distributed across all tasks, so no row explodes beyond two blocks' cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoplake.operators.joins import join_aggregate
from shoplake.tasks import repartition_across_cores

ITEMS_PER_BLOCK = 256


def count_cooccurrences(
    df: DataFrame,
    basket_cols: list[str],
    item_col: str,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Count the ``baskets`` containing both ``item_a`` and ``item_b``, where ``item_a < item_b``.

    ``df`` must have one row per basket and item.
    """
    left_item = col("one")
    right_item = col("other")
    return (
        build_basket_tiles(df, basket_cols, item_col, items_per_block)
        .select("is_diagonal", "others", explode("items").alias("one"))
        .select("is_diagonal", left_item, explode("others").alias("other"))
        .filter(~col("is_diagonal") | (left_item < right_item))
        .groupBy(
            least(left_item, right_item).alias("item_a"),
            greatest(left_item, right_item).alias("item_b"),
        )
        .agg(count("*").alias("baskets"))
    )


def build_basket_tiles(
    df: DataFrame, basket_cols: list[str], item_col: str, items_per_block: int
) -> DataFrame:
    """Return ``items`` and ``others`` for each pair of blocks in a basket; ``is_diagonal`` marks self-pairs."""
    block_counts = df.groupBy(*basket_cols).agg(
        ceil(count("*") / items_per_block).alias("strips")
    )
    block = pmod(xxhash64(item_col), "strips")
    tile_keys = [*basket_cols, "low", "high"]
    replicated = (
        join_aggregate(df, block_counts.filter(col("strips") > 1), basket_cols)
        .fillna({"strips": 1})
        .withColumn("partner", explode(sequence(lit(0), col("strips") - 1)))
        .withColumns(
            {"low": least(block, "partner"), "high": greatest(block, "partner")}
        )
    )
    sides = {"items": "low", "others": "high"}
    tiles = (
        repartition_across_cores(replicated, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            *(
                collect_list(when(block == col(side), col(item_col))).alias(name)
                for name, side in sides.items()
            )
        )
    )
    return tiles.select(*sides, (col("low") == col("high")).alias("is_diagonal"))
