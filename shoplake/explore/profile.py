"""Column-level profiling statistics for any table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, NumericType, StructField, VariantType

from shoplake.explore.overview import list_columns
from shoplake.functions.columns import column, sum_or_zero


def profile(df: DataFrame) -> DataFrame:
    """Return one row per top-level column with its null count, exact distinct count and numeric range.

    The table is scanned once, unpivoted to one row per cell and partially aggregated before the shuffle.
    Each cell has one value field per data type, not per column, so the cost is linear in the column count.
    """
    values_df = df.select(
        *(
            _to_groupable(field).alias(f"c{index}")
            for index, field in enumerate(df.schema)
        )
    )
    value_col_by_type = {field.dataType: field.name for field in values_df.schema}
    cells = [
        struct(
            lit(position).alias("position"),
            *(
                _column_if_type_matches(field, data_type).alias(name)
                for data_type, name in value_col_by_type.items()
            ),
        )
        for position, field in enumerate(values_df.schema, start=1)
    ]
    has_value = greatest(lit(False), *map(isnotnull, value_col_by_type.values()))
    numeric_cols = [
        col(name).cast("double")
        for data_type, name in value_col_by_type.items()
        if isinstance(data_type, NumericType)
    ]
    numeric_value = coalesce(*numeric_cols, lit(None).cast("double"))
    stats_df = (
        values_df.select(inline(array(*cells)))
        .groupBy("position", *value_col_by_type.values())
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(when(~has_value, col("count"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    profile_df = (
        list_columns(df)
        .join(stats_df, "position", "left")
        .select("column_name", *stats_df.columns)
    )
    return profile_df.fillna(0, ["row_count", "null_count", "distinct_count"])


def _to_groupable(field: StructField) -> Column:
    """Convert a variant column to JSON, since Spark cannot group by variants."""
    return (
        to_json(column(field.name))
        if isinstance(field.dataType, VariantType)
        else column(field.name)
    )


def _column_if_type_matches(field: StructField, data_type: DataType) -> Column:
    return col(field.name) if field.dataType == data_type else lit(None).cast(data_type)
