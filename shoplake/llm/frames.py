"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from shoplake.llm.arrays import iter_text_slices
from shoplake.scratch import materialize
from shoplake.session import temporary_settings
from shoplake.tasks import register_pickle_by_value

CHUNK_BYTES = 1 << 20

MATERIALIZE_SPARK_CONF = {
    # Shuffle files are not needed once a result is materialized, and can be as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Both the executor and its Python worker hold each batch in memory, and tasks process only a few MB at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared scratch folder and clean up their shuffle files."""
    with temporary_settings(rows.sparkSession, MATERIALIZE_SPARK_CONF):
        return materialize(rows)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def nest_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_columns``, avoiding name collisions."""
    return rows.select(struct("*").alias("row"), *alias_columns(**extra_columns))


def unnest_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Undo :func:`nest_columns` and append ``result_columns``, replacing input columns of the same name."""
    passthrough_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *result_columns
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def serialize_row() -> Column:
    """Serialize the whole row to JSON so it can be hashed even if it contains map columns."""
    return to_json(struct("*"))


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform value in (0, 1) that depends only on the seed and key columns, not on partitioning."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key_columns), 12) + 0.5) / 2.0**52


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return transform(array(value), func)[0]


def nulls_last_sort_key(value: Column) -> Column:
    """Return a struct sort key that orders by ``value`` with nulls last."""
    return struct(value.isNull().alias("is_null"), value.alias("value"))


def apply_text_metric(
    metric_func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a vectorized ``metric_func`` to each document's text, in chunks of bounded size."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                metric_func(texts[row_slice])
                for row_slice in iter_text_slices(texts, CHUNK_BYTES)
            ]
        )

    register_pickle_by_value()
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text_or_empty())
