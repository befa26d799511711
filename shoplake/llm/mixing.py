"""Mix data sources to target weights using only built-in Spark expressions.

Each source's target is first filled with full epochs, each adding one copy of every document. The
remainder is a weighted sample without replacement, following Efraimidis and Spirakis, "Weighted
random sampling with a reservoir" (2006): each document gets an exponential random key divided by
its quality weight, and documents are selected in key order until their sizes sum to the remainder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    try_divide,
    when,
)

from shoplake.functions.columns import sum_or_zero
from shoplake.llm.frames import (
    nest_columns,
    store,
    unnest_columns,
    deterministic_uniform,
)
from shoplake.llm.words import word_count
from shoplake.operators.joins import null_safe_join
from shoplake.operators.ordering import sort_rows

MIN_QUALITY = 1e-6


def compute_prose_weight(text: Column) -> Column:
    """Score quality as the fraction of letters, marks and whitespace, to the fourth power. Null for null or empty text."""
    non_prose_count = regexp_count(text, lit(r"[^\p{L}\s\p{M}]"))
    return F.pow(1 - try_divide(non_prose_count, length(text)), 4)


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sources_df = (
        sort_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
        .numbered("place")
        .rows
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("place") % len(weights)).cast("int"),
    )
    return sources_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights_df: DataFrame,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan the mix by adding ``size``, ``source_size``, ``target``, ``taken`` (size times copies) and ``copies``.

    The budget is ``budget_share`` of the total size, allocated to sources in proportion to their
    ``weight`` in ``weights_df``. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed to the other sources by weight. Documents are never split, so a
    source misses its target by at most half a document. ``size`` defaults to the text's word count
    and ``quality`` to :func:`compute_prose_weight`.

    A null source is treated like any other, and a source without a positive weight is not sampled.
    A null size counts as 0, and a null, NaN or non-positive quality is set to ``MIN_QUALITY``.
    Rows with the same source, ``doc_id`` and quality get the same key and are sampled together as
    one document. Null and empty texts have size 0, and long texts are counted without truncation.
    Existing columns with the five output names are replaced. Empty input returns no rows.
    """
    size = (
        word_count(col("text")) if size is None else coalesce(size.cast("long"), lit(0))
    )
    quality = (
        compute_prose_weight(col("text")) if quality is None else quality.cast("double")
    )
    sampling_key = -log(deterministic_uniform(seed, "doc_id")) / greatest(
        nanvl(quality, lit(0.0)), lit(MIN_QUALITY)
    )
    keyed_df = nest_columns(docs, source=col("source"), size=size, key=sampling_key)

    key_sizes_df = store(
        keyed_df.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    targets_df = _compute_source_targets(
        key_sizes_df, weights_df, budget_share, max_epochs
    )
    # The sample is a prefix of the key order, so one cutoff key per source selects it without shuffling documents.
    quotas_df = store(
        null_safe_join(
            targets_df, _find_cutoff_keys(key_sizes_df, targets_df), ["source"], "left"
        )
    )
    num_copies = col("epochs") + when(col("key") <= col("last_key"), 1).otherwise(0)
    plan_df = null_safe_join(keyed_df, quotas_df, ["source"]).withColumns(
        {"taken": num_copies * col("size"), "copies": num_copies.cast("int")}
    )
    return unnest_columns(plan_df, "size", "source_size", "target", "taken", "copies")


def mix(
    docs: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, repeating each row per :func:`plan_mix` and keeping only the input columns."""
    nested_df = nest_columns(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    plan_df = plan_mix(
        nested_df,
        weights_df,
        budget_share=budget_share,
        max_epochs=max_epochs,
        seed=seed,
    )
    return unnest_columns(
        plan_df.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def _compute_source_targets(
    key_sizes_df: DataFrame, weights_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, full ``epochs`` and the ``remainder`` left to sample."""
    source_sizes_df = key_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights_df = weights_df.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources_df = store(
        null_safe_join(source_sizes_df, source_weights_df, ["source"], "left")
    )
    weight = greatest("weight", lit(0.0))
    size_cap = col("source_size") * max_epochs
    budget = budget_share * sources_df.agg(sum_or_zero("source_size")).first()[0]

    # Redistributing the excess only increases other allocations, so the set of capped sources grows until it converges.
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        exceeds_cap = allocation > size_cap
        num_capped, capped_size, uncapped_weight = sources_df.agg(
            count_if(exceeds_cap),
            sum_or_zero(when(exceeds_cap, size_cap)),
            sum_or_zero(when(~exceeds_cap, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        allocation = weight * (budget - capped_size) / uncapped_weight
        prev_num_capped = num_capped

    target = least(allocation, size_cap)
    epochs = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    remainder = target - epochs * col("source_size")
    return sources_df.withColumns(
        {"target": target, "epochs": epochs, "remainder": remainder}
    ).drop("weight")


def _find_cutoff_keys(key_sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return each source's cutoff: the key of the last document that brings its sample size closer to ``remainder``."""
    cumulative_df = (
        sort_rows(key_sizes_df, ["key"], by=["source"])
        .running(reached=(F.sum, col("size")))
        .rows
    )
    joined_df = null_safe_join(
        cumulative_df, targets_df.select("source", "remainder"), ["source"]
    )
    sample_df = joined_df.filter(col("reached") - col("size") / 2 < col("remainder"))
    return sample_df.groupBy("source").agg(F.max("key").alias("last_key"))
