"""Row numbers, moving windows and running totals over ordered data too large for one task.

``Window.orderBy`` sends a whole table to one task, and ``Window.partitionBy`` does the same to a
skewed group. Here the rows are range-sorted once, numbered, and split into equal-sized blocks.
Windows run within each block, and little data crosses block boundaries: a few replicated rows
for a moving window, or one subtotal for a running total.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from shoplake.functions.columns import integer_divide
from shoplake.operators.joins import Fold, null_safe_join
from shoplake.scratch import materialize

POSITION = "_position"
BLOCK = "_block"

# Blocks are hash-partitioned, so several per task are needed to balance the load.
BLOCKS_PER_TASK = 8

# How each aggregate function merges the subtotal of preceding blocks with the total within a block.
_COMBINERS = {
    F.sum: lambda carry, local: coalesce(carry + local, carry, local),
    F.min: least,
    F.max: greatest,
}


@dataclass(frozen=True)
class OrderedRows:
    """Rows in a fixed order, optionally within groups. Build with :func:`sort_rows`."""

    blocks: DataFrame
    by: tuple[str, ...]
    row_count: int
    block_rows: int

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, excluding the internal position and block columns."""
        return self.blocks.drop(POSITION, BLOCK)

    def numbered(self, name: str, start: int = 0) -> OrderedRows:
        """Add a global row number, counting from ``start`` across all groups."""
        return replace(self, blocks=self.blocks.withColumn(name, col(POSITION) + start))

    def looking_back(
        self, lookback: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> OrderedRows:
        """Add window columns that use at most ``lookback`` preceding rows of the same group.

        ``build_columns`` receives the ordered window and returns the columns to add.
        """
        position = col(POSITION)
        source_block = integer_divide(position, self.block_rows)
        target_blocks = sequence(
            source_block, integer_divide(position + lookback, self.block_rows)
        )
        replicated = self.blocks.withColumn(BLOCK, explode(target_blocks))
        windowed = replicated.withColumns(dict(build_columns(self._window)))
        return replace(self, blocks=windowed.filter(col(BLOCK) == source_block))

    def running(self, **aggregates: Fold) -> OrderedRows:
        """Add cumulative sums, minima or maxima within each group, including the current row."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_totals = self.blocks.withColumns(
            {
                name: agg_fn(value).over(running_window)
                for name, (agg_fn, value) in aggregates.items()
            }
        )
        # Only a block's first group can start in an earlier block, so this broadcasts at most one row per block.
        prior_totals = broadcast(self._carried(aggregates))
        combined = null_safe_join(
            local_totals, prior_totals, [BLOCK, *self.by], "left"
        ).withColumns(
            {
                name: _COMBINERS[agg_fn](col("_carried")[name], col(name))
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        return replace(self, blocks=combined.drop("_carried"))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(BLOCK, *self.by).orderBy(POSITION)

    def _carried(self, aggregates: Mapping[str, Fold]) -> DataFrame:
        """Return the totals over preceding blocks for each group that continues into a block."""
        preceding = (
            Window.partitionBy(*self.by)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        subtotals = self.blocks.groupBy(BLOCK, *self.by).agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        carry = struct(
            *(
                agg_fn(col(name)).over(preceding).alias(name)
                for name, (agg_fn, _) in aggregates.items()
            )
        )
        has_prior_block = count("*").over(preceding) > 0
        return subtotals.select(
            BLOCK, *self.by, when(has_prior_block, carry).alias("_carried")
        ).filter(col("_carried").isNotNull())


def sort_rows(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> OrderedRows:
    """Sort ``df`` by ``order_by`` within the groups defined by ``by``. The ordering should have no ties.

    The sorted rows are materialized because Spark resamples range boundaries on every action, and
    the row numbers are valid for only one set of boundaries.
    """
    sort_keys = [*by, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {BLOCK: spark_partition_id(), POSITION: monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        sorted_df.groupBy(BLOCK).agg(F.min(POSITION), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    row_count = 0
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = row_count - first_id
        row_count += size

    num_tasks = max(len(offsets), df.sparkSession.sparkContext.defaultParallelism)
    block_rows = max(1, math.ceil(row_count / (num_tasks * BLOCKS_PER_TASK)))
    offset = get(expr(f"array({', '.join(map(str, offsets))})"), col(BLOCK))
    numbered = sorted_df.withColumn(POSITION, col(POSITION) + offset)
    blocks = numbered.withColumn(BLOCK, integer_divide(col(POSITION), block_rows))
    return OrderedRows(blocks, tuple(by), row_count, block_rows)
