"""Shuffled, stratified shards in which every range of rows follows the corpus's source distribution.

Rows are shuffled within each source by a seeded hash. Row r of a source with n rows gets the
fractional rank (r + phase) / n, which spreads every source evenly between 0 and 1. A global sort on
this rank interleaves the sources proportionally, and the result is split into equal-sized shards.
Both sorts use range partitioning, so even a very large source is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    monotonically_increasing_id,
    unhex,
    xxhash64,
)

from shoplake.functions.columns import integer_divide
from shoplake.llm.frames import (
    nest_columns,
    serialize_row,
    store,
    unnest_columns,
    deterministic_uniform,
)
from shoplake.operators.joins import with_group_totals
from shoplake.operators.ordering import sort_rows


def assign_shards(
    df: DataFrame, num_shards: int, stratify_by: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's position in it. Shard sizes differ by at most one row.

    The result is deterministic for given rows and seed. Null is treated as its own stratum,
    duplicate rows get separate slots, and some or all shards are empty if there are fewer rows than
    shards. Existing columns with these two names are overwritten. All other columns pass through
    both sorts unchanged, regardless of type or size; :func:`write_shards` avoids that cost for text.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    shuffle_key = xxhash64(lit(seed), serialize_row())
    # ``serial`` is only a sort tiebreaker between identical rows, which are interchangeable.
    keyed = store(
        nest_columns(
            df,
            stratum=col(stratify_by),
            draw=shuffle_key,
            serial=monotonically_increasing_id(),
        )
    )
    shuffled = (
        sort_rows(keyed, ["draw", "serial"], by=["stratum"]).numbered("number").rows
    )
    with_totals = with_group_totals(
        shuffled,
        ["stratum"],
        "number",
        first=(F.min, col("number")),
        size=(F.sum, lit(1)),
    )
    # A random phase per stratum prevents small strata from clustering in the middle shard.
    fractional_rank = (
        col("number") - col("first") + deterministic_uniform(seed, "stratum")
    ) / col("size")
    interleaved = sort_rows(
        with_totals.select("row", "number", fractional_rank.alias("fraction")),
        ["fraction", "number"],
    )

    total_rows = max(interleaved.row_count, 1)
    shard = integer_divide(col("place") * num_shards, total_rows)
    slot = col("place") - integer_divide(
        shard * total_rows + num_shards - 1, num_shards
    )
    sharded = interleaved.numbered("place").rows.withColumns(
        {"shard": shard.cast("int"), "slot": slot}
    )
    return unnest_columns(sharded, "shard", "slot")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    stratify_by: str = "source",
    seed: int = 0,
) -> None:
    """Write ``docs`` to a new ``output_dir`` as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    keyed = nest_columns(
        docs, key=unhex(md5(serialize_row())), stratum=col(stratify_by)
    )
    assignments = assign_shards(keyed.drop("row"), num_shards, "stratum", seed)
    sharded = unnest_columns(
        assignments.join(keyed.select("key", "row").dropDuplicates(["key"]), "key"),
        "shard",
        "slot",
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
