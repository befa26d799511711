"""Exact stratified sampling."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, xxhash64

from shoplake.functions.columns import deterministic_randint, integer_divide
from shoplake.operators.joins import null_safe_join

# Number of hash buckets per stratum. Changing it changes which rows are sampled.
HASH_BUCKETS = 1 << 12


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up, and add a sampling ``weight`` column.

    Sampling is uniform, without replacement, and depends only on ``seed`` and the unique column
    ``id_col``. Rows are hashed into buckets, which are consumed in order until the stratum's sample
    size is reached. Rows are only ranked within a bucket, which avoids a full sort of a skewed stratum.
    """
    bucketed = df.withColumn(
        "_lot", deterministic_randint(HASH_BUCKETS, seed, "lot", col(id_col))
    )
    stratum_window = Window.partitionBy(stratum_col)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = integer_divide(
        stratum_size * fraction.numerator + (fraction.denominator - 1),
        fraction.denominator,
    )
    remaining_quota = sample_size - (
        F.sum("count").over(stratum_window.orderBy("_lot")) - col("count")
    )
    bucket_quotas = (
        bucketed.groupBy(stratum_col, "_lot")
        .count()
        .select(
            stratum_col,
            "_lot",
            remaining_quota.alias("_room"),
            (stratum_size / sample_size).alias("weight"),
        )
        .filter(col("_room") > 0)
    )
    sort_hash = xxhash64(lit(seed), id_col)
    rank_in_bucket = row_number().over(
        Window.partitionBy(stratum_col, "_lot").orderBy(sort_hash, id_col)
    )
    return (
        null_safe_join(bucketed, bucket_quotas, [stratum_col, "_lot"])
        .withColumn("_place", rank_in_bucket)
        .filter(col("_place") <= col("_room"))
        .drop("_lot", "_room", "_place")
    )
