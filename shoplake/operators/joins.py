"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoplake.scratch import materialize

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max) and its input column.
Fold = tuple[Callable[[Column], Column], Column]

SALT = "_salt"
SALT_COUNT = "_salts"
SALTS_PER_CORE = 4


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``agg_df``, which is already grouped by the join key.

    Spark would reuse the aggregation's partitioning, which prevents adaptive query execution (AQE)
    from splitting a hot key. Rebalancing ``agg_df`` gives the join its own shuffle, which AQE can
    split, or replace with a broadcast if ``agg_df`` turns out to be small.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match. Key columns appear once in the result."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], salt_by: str, **aggregates: Fold
) -> DataFrame:
    """Add group-level aggregates to each row, like a window, without moving a group into one partition.

    Groups are salted by a hash of ``salt_by``, a high-cardinality column. Only one partial aggregate
    per salt bucket is merged, and the join back is salted as well.
    """
    salted = df.withColumn(
        SALT, pmod(xxhash64(salt_by), lit(_get_salt_bucket_count(df)))
    )
    group_window = Window.partitionBy(*by)
    group_totals = (
        salted.groupBy(*by, SALT)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .withColumns(
            {
                name: agg_fn(col(name)).over(group_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    return null_safe_join(salted, group_totals, [*by, SALT]).drop(SALT)


@dataclass(frozen=True)
class HotKeys:
    """Values of ``key`` too frequent for one task, with their salt counts. Build with :func:`find_hot_keys`.

    AQE splits a key only if its join input is large. These keys are split even when the input rows
    are small but the aggregate joined to each row is large or expensive to process.
    """

    key: str
    salts: DataFrame

    def join(self, df: DataFrame, agg_df: DataFrame, *salt_by: str) -> DataFrame:
        """Inner join on the key, salting the hot keys in ``df`` by a hash of ``salt_by``.

        Only the hot-key rows of ``agg_df`` are replicated, once per salt bucket.
        """
        salted = self._with_salts(df).withColumn(
            SALT, pmod(xxhash64(*salt_by), SALT_COUNT)
        )
        replicated = self._with_salts(agg_df).withColumn(
            SALT, explode(sequence(lit(0), col(SALT_COUNT) - 1))
        )
        return (
            salted.drop(SALT_COUNT)
            .join(replicated.drop(SALT_COUNT), [self.key, SALT])
            .drop(SALT)
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self.salts), self.key, "left").fillna(1, SALT_COUNT)


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find keys with more rows than one evenly sized salt bucket. Scans ``df`` twice.

    There are fewer hot keys than salt buckets (a few per core), so they can always be broadcast.
    """
    rows_per_bucket = df.count() // _get_salt_bucket_count(df) + 1
    salt_counts = df.groupBy(key).agg(
        ceil(count("*") / rows_per_bucket).alias(SALT_COUNT)
    )
    return HotKeys(key, materialize(salt_counts.filter(col(SALT_COUNT) > 1)))


def _get_salt_bucket_count(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism * SALTS_PER_CORE
