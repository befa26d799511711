"""Exact set operations on integer ids using bitmaps.

A set of ids is stored as 64-bit words: ``id >> 6`` is the word index and the low six bits are the
bit position. Sequential ids pack densely, so tasks shuffle up to 64 times fewer rows than there
are ids. Sparse ids take one row each, the same as without bitmaps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    grouping_id,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

from shoplake.functions.columns import sum_or_zero
from shoplake.operators.joins import join_aggregate


def cube_with_distinct_ids(
    df: DataFrame,
    by: Sequence[str],
    distinct: Mapping[str, str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Group by every subset of ``by``, computing exact ``distinct`` id counts and ``sums``.

    ``grouping_id`` matches that of ``cube``. Using ``cube`` with ``count_distinct`` would shuffle each
    row once per grouping set and id column.
    """
    id_col_index = col("_kind")
    bitmaps = (
        df.select("*", posexplode(array(*distinct.values())).alias("_kind", "_id"))
        .groupBy(id_col_index, _word("_id"), *by)
        .agg(
            bit_or(_bit_mask("_id")).alias("_bits"),
            *(F.sum(value).alias(name) for name, value in sums.items()),
        )
    )
    grouping_sets = [
        ["_kind", "_word", *subset]
        for size in range(len(by) + 1)
        for subset in combinations(by, size)
    ]
    merged = bitmaps.groupingSets(grouping_sets, "_kind", "_word", *by).agg(
        grouping_id().cast("int").alias("grouping_id"),
        bit_count(bit_or("_bits")).alias("_ids"),
        *(F.sum(name).alias(name) for name in sums),
    )
    return merged.groupBy("grouping_id", *by).agg(
        *(
            F.sum(when(id_col_index == index, col("_ids"))).alias(name)
            for index, name in enumerate(distinct)
        ),
        *(sum_or_zero(when(id_col_index == 0, col(name))).alias(name) for name in sums),
    )


def find_run_boundaries(df: DataFrame, id_col: str) -> DataFrame:
    """Return the rows whose id starts or ends a run of consecutive ids; ``ends_run`` marks the latter.

    Runs are also split at 64-bit word boundaries, so adjacent runs may have no gap between them.
    """
    bits = bit_or(_bit_mask(id_col))
    starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    ends = bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1)))
    boundary_masks = df.groupBy(_word(id_col)).agg(
        starts.alias("_starts"), ends.alias("_ends")
    )

    def is_bit_set(mask_col: str) -> Column:
        return col(mask_col).bitwiseAND(_bit_mask(id_col)) != 0

    return (
        join_aggregate(df.select("*", _word(id_col)), boundary_masks, "_word", "inner")
        .filter(is_bit_set("_starts") | is_bit_set("_ends"))
        .select(*df.columns, is_bit_set("_ends").alias("ends_run"))
    )


def _word(id_col: str) -> Column:
    return shiftright(id_col, 6).alias("_word")


def _bit_mask(id_col: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), col(id_col).bitwiseAND(63).cast("int")
    )
