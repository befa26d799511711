"""Summarise a table: its first rows, row count, columns and, where detectable, top days by metric."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StringType

from shoplake.explore.metrics import compute_first_moving_sums, sum_per_key, top_keys
from shoplake.explore.roles import ColumnRoles, detect_column_roles
from shoplake.schemas import build_schema
from shoplake.scratch import materialize
from shoplake.sources.csv_files import write_csv
from shoplake.sources.tables import literal_table

log = logging.getLogger(__name__)

HEAD_ROWS = 5
REPORT_COLUMNS = ("section", "position", "name", "day_key", "t", "metric", "total")


@dataclass(frozen=True)
class TableOverview:
    """The result of :func:`explore`. ``top`` and ``window`` are ``None`` if no ``roles`` were detected."""

    head: list[Row]
    count: DataFrame
    columns: DataFrame
    roles: ColumnRoles | None = None
    top: DataFrame | None = None
    window: DataFrame | None = None

    def report(self) -> DataFrame:
        """Union the results into one DataFrame, with rows numbered by ``position`` within each ``section``."""
        sections = {
            "count": self.count.select(
                lit(1).alias("position"), col("rows").cast("double").alias("total")
            ),
            "column": self.columns.withColumnRenamed("column_name", "name"),
        }
        if self.roles is not None:
            sections["top"] = self.top.withColumnRenamed("total_metric", "total")
            sections["window"] = self.window.withColumnRenamed("metric_ma3", "total")
        report_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            (
                section_df.withColumn("section", lit(name))
                for name, section_df in sections.items()
            ),
        )
        return report_df.select(
            *(name for name in REPORT_COLUMNS if name in report_df.columns)
        )


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``rows``."""
    return df.agg(F.count("*").alias("rows"))


def list_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based ``position`` and lowercase ``column_name`` without scanning the data."""
    indexed_names = enumerate((name.lower() for name in df.columns), start=1)
    return literal_table(
        df.sparkSession,
        indexed_names,
        build_schema(position=IntegerType(), column_name=StringType()),
    )


def explore(
    df: DataFrame,
    export_path: str | None = None,
    tie_break_cols: Sequence[str] | None = None,
) -> TableOverview:
    """Summarise ``df`` and optionally export its top ten keys as a single CSV file under ``export_path``.

    Ties in the order column are broken by ``tie_break_cols``, which defaults to the first column
    named ``id`` or ending in ``_id``, ignoring case.
    """
    head = df.take(HEAD_ROWS)
    log.info("first rows:\n%s", "\n".join(map(str, head)))
    roles = detect_column_roles(df.columns)
    if roles is None:
        return TableOverview(head, count_rows(df), list_columns(df))

    if tie_break_cols is None:
        tie_break_cols = [
            name for name in df.columns if f"_{name.lower()}".endswith("_id")
        ][:1]
    top_keys_df = materialize(top_keys(sum_per_key(df, roles.key, roles.metric)))
    if export_path is not None:
        write_csv(
            top_keys_df.coalesce(1).sortWithinPartitions("position").drop("position"),
            export_path,
        )
    moving_sums_df = compute_first_moving_sums(
        df, roles.order, roles.metric, tie_break_cols
    )
    return TableOverview(
        head, count_rows(df), list_columns(df), roles, top_keys_df, moving_sums_df
    )
