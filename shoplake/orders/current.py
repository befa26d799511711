"""A deduplicated fact table with one row per order, for reports that must not double-count orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from shoplake.lake import Lake
from shoplake.operators.ranking import max_row_per_key
from shoplake.orders.lines import validate_lines, is_well_formed
from shoplake.schemas import FACT_ORDERS
from shoplake.scratch import cached, materialize
from shoplake.sources.keyed import KeyedTable

KEY, *MEASURES = FACT_ORDERS.names


def current_facts(lake: Lake) -> KeyedTable:
    """Return the lake's fact table with one row per order."""
    return KeyedTable(
        lake.spark, lake.path("warehouse/current_facts"), FACT_ORDERS, [KEY]
    )


def rebuild_from_history(table: KeyedTable, bronze: DataFrame) -> None:
    """Overwrite ``table`` with each order's row from its latest extract, breaking ties by greatest ``MEASURES``."""
    history = bronze.select(*FACT_ORDERS.names, "extract_day")
    table.replace_all(max_row_per_key(history, [KEY], ["extract_day", *MEASURES]))


def upsert_lines(table: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert the latest well-formed extract line for each order into ``table``.

    Returns the ``order_id`` and ``action`` (``inserted`` or ``updated``) of each changed row.
    Unchanged rows trigger no write, so reapplying the same lines is a no-op.
    """
    valid_lines = validate_lines(lines).filter(is_well_formed())
    latest = max_row_per_key(valid_lines, [KEY], ["extract_day", "line_id"]).select(
        *FACT_ORDERS.names
    )
    with cached(latest):
        existing = table.read_near(latest).select(
            KEY, struct(*MEASURES).alias("stored")
        )
        changes = materialize(
            latest.join(existing, KEY, "left")
            .filter(~struct(*MEASURES).eqNullSafe(col("stored")))
            .withColumn(
                "action", when(col("stored").isNull(), "inserted").otherwise("updated")
            )
            .drop("stored")
        )
    if not changes.isEmpty():
        table.merge(changes)
    return changes.select(KEY, "action")
