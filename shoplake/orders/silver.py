"""The silver star schema: ``fact_orders`` with ``dim_customer`` and ``dim_product``.

The fact table mirrors bronze row for row and keeps its partitioning, as ``extract_day``, so a reloaded
day can be applied as a partition overwrite. Each dimension has one row per key in the fact table.

Two kinds of auxiliary table let daily jobs avoid scanning the full history. Each dimension stores its
distinct values by month, and ``late_facts`` indexes the partitions that contain orders from another day.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoplake.days import days_in, expand_to_full_months
from shoplake.functions.dates import is_on_days
from shoplake.lake import Lake
from shoplake.orders.bronze import read_bronze
from shoplake.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    EXTRACT,
    FACT_ORDERS,
    STORED_FACTS,
    pick,
)
from shoplake.sources.catalog import table_counts
from shoplake.sources.partitioned import MonthDataset, clear_partitions
from shoplake.sources.tables import conform_to_schema
from shoplake.tasks import run_concurrently

log = logging.getLogger(__name__)

FACT_TABLE = "fact_orders"
LATE_FACTS_SCHEMA = pick(STORED_FACTS, "order_date", "extract_day")

# The first column of a dimension is its key.
DIMENSIONS = {"dim_customer": DIM_CUSTOMER, "dim_product": DIM_PRODUCT}


def build_dimension(bronze: DataFrame, schema: StructType) -> DataFrame:
    """Deduplicate to one row per key, taking the minimum non-null value of each attribute.

    Any value would be acceptable, but ``min`` is deterministic and associative, which lets the
    incremental :func:`merge_days` produce the same result as a full rebuild.
    """
    key, *attributes = schema.names
    return bronze.groupBy(key).agg(*(F.min(name).alias(name) for name in attributes))


def fact_rows(bronze: DataFrame) -> DataFrame:
    """Return one fact per bronze row, without filtering or deduplication."""
    return conform_to_schema(bronze, STORED_FACTS)


def build_silver(lake: Lake) -> dict[str, int]:
    """Rebuild the star schema and return the row count of each table."""
    replace_star(lake)
    counts = count_star_rows(lake)
    log.info("rebuilt silver: %s", counts)
    return counts


def replace_star(
    lake: Lake, bronze: DataFrame | None = None, date_pairs: DataFrame | None = None
) -> None:
    """Create or replace all three tables from ``bronze``, which defaults to the lake's full bronze layer.

    A caller that already has every pair of ``order_date`` and ``extract_day`` in ``bronze`` can avoid
    a scan by passing them as ``date_pairs``.
    """
    bronze = lake.warehouse.replace_view(
        "bronze_orders", read_bronze(lake) if bronze is None else bronze
    )
    # Each bronze file contains a single day, so the partitioned write needs no shuffle.
    write_facts = partial(
        lake.warehouse.replace_table, FACT_TABLE, fact_rows(bronze), ["extract_day"]
    )
    _rebuild_star(lake, bronze, write_facts, date_pairs)


def realign_star(lake: Lake, days: Collection[date]) -> None:
    """Overwrite the facts for ``days`` and rebuild both dimensions. All other facts must already match bronze."""
    _rebuild_star(lake, read_bronze(lake), partial(_replace_facts, lake, days))


def replace_dimension(lake: Lake, name: str, bronze: DataFrame) -> DataFrame:
    """Create or replace one dimension table from ``bronze`` and return it."""
    monthly_values = get_monthly_values(lake, name)
    monthly_values.replace_all(bronze)
    return lake.warehouse.replace_table(
        name, build_dimension(monthly_values.read(), DIMENSIONS[name])
    )


def merge_days(lake: Lake, days: Collection[date]) -> None:
    """Incrementally update the star schema after ``days`` were loaded, reloaded or cleared in bronze.

    The result matches :func:`replace_star`, which is the fallback if no complete build exists yet.
    A new day reads only its own bronze partition; a reloaded day reads its whole month. Days left
    pending by an interrupted merge are picked up by the next one, regardless of its ``days``.
    """
    pending_days = get_pending_days(lake)
    if pending_days is None:
        replace_star(lake)
        return
    days = pending_days.union(days)
    if not days:
        return
    is_append = not pending_days and _read_fact_partitions(lake, days).isEmpty()
    _write_pending_days(lake, days)
    _get_late_facts_index(lake).add(_filter_late_rows(read_bronze(lake, days)))
    merges = [
        partial(
            _extend_dimension if is_append else _recompute_dimension, lake, name, days
        )
        for name in DIMENSIONS
    ]
    run_concurrently(lake.spark, [partial(_replace_facts, lake, days), *merges])
    _write_pending_days(lake, ())


def get_pending_days(lake: Lake) -> set[date] | None:
    """Return the days with a pending merge, or None if the star schema has not been fully built."""
    state = lake.storage.read_note(_state_path(lake))
    return None if state is None else set(map(date.fromisoformat, state.split()))


def mark_days_pending(lake: Lake, days: Collection[date]) -> None:
    """Mark ``days`` as needing a merge into silver. Call this before modifying their bronze partitions."""
    pending_days = get_pending_days(lake)
    if days and pending_days is not None:
        _write_pending_days(lake, pending_days.union(days))


def get_monthly_values(lake: Lake, name: str) -> MonthDataset:
    """Return the dataset of distinct bronze values for dimension ``name``, by month of ``extract_day``."""
    return MonthDataset(
        lake.spark,
        lake.warehouse.path(f"{name}_by_month"),
        DIMENSIONS[name],
        "extract_day",
    )


def read_facts(lake: Lake) -> DataFrame:
    """Read the ``fact_orders`` table."""
    return lake.warehouse.table(FACT_TABLE, STORED_FACTS)


def read_facts_by_order_date(lake: Lake, days: Collection[date]) -> DataFrame:
    """Read the facts whose ``order_date`` is in ``days``, using the late facts index to prune partitions.

    A fact table built outside these jobs has no such index and requires a full scan.
    """
    date_filter = is_on_days(col("order_date"), days)
    if get_pending_days(lake) is None:
        return read_facts(lake).filter(date_filter)
    late_extract_days = days_in(
        _get_late_facts_index(lake).read_months(days).filter(date_filter), "extract_day"
    )
    return _read_fact_partitions(lake, {*days, *late_extract_days}).filter(date_filter)


def read_star(lake: Lake) -> DataFrame:
    """Read the fact table joined to both dimensions."""
    joined = read_facts(lake)
    for name, schema in DIMENSIONS.items():
        joined = joined.join(lake.warehouse.table(name), schema.names[0])
    return joined.select(*EXTRACT.names)


def count_star_rows(lake: Lake) -> dict[str, int]:
    """Return the row count of each table in the star schema."""
    dimensions = {name: lake.warehouse.table(name) for name in DIMENSIONS}
    return dict(table_counts(**dimensions, **{FACT_TABLE: read_facts(lake)}).collect())


def _rebuild_star(
    lake: Lake,
    bronze: DataFrame,
    write_facts: Callable[[], object],
    date_pairs: DataFrame | None = None,
) -> None:
    lake.storage.write_text(_state_path(lake))
    dim_tasks = [partial(replace_dimension, lake, name, bronze) for name in DIMENSIONS]
    late_rows = _filter_late_rows(bronze if date_pairs is None else date_pairs)
    run_concurrently(
        lake.spark,
        [
            *dim_tasks,
            write_facts,
            partial(_get_late_facts_index(lake).replace_all, late_rows),
        ],
    )
    _write_pending_days(lake, ())


def _read_fact_partitions(lake: Lake, days: Collection[date]) -> DataFrame:
    return lake.warehouse.partitions(FACT_TABLE, STORED_FACTS, "extract_day", days)


def _replace_facts(lake: Lake, days: Collection[date]) -> None:
    incoming = read_bronze(lake, days)
    path = lake.warehouse.path(FACT_TABLE)
    writer = (
        fact_rows(incoming)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("extract_day").parquet(path)
    written = days_in(incoming, "extract_day")
    clear_partitions(
        lake.spark,
        [f"{path}/extract_day={day}" for day in set(days).difference(written)],
        FACT_ORDERS,
    )
    lake.warehouse.refresh_partitions(FACT_TABLE, STORED_FACTS, "extract_day", written)


def _extend_dimension(lake: Lake, name: str, days: Collection[date]) -> None:
    """Upsert values from new ``days`` into the dimension. New days only add values, so no history is read."""
    schema = DIMENSIONS[name]
    incoming = read_bronze(lake, days)
    get_monthly_values(lake, name).add(incoming)
    updates = incoming.select(*schema.names).distinct()
    lake.warehouse.rewrite_table(
        name, lambda existing: build_dimension(existing.unionByName(updates), schema)
    )


def _recompute_dimension(lake: Lake, name: str, days: Collection[date]) -> None:
    """Recompute the monthly values that cover ``days`` and rebuild the dimension.

    Whole months are re-read because a replaced day may have held a key's only remaining fact or one
    of its current attribute values.
    """
    monthly_values = get_monthly_values(lake, name)
    monthly_values.replace_months(read_bronze(lake, expand_to_full_months(days)), days)
    lake.warehouse.replace_table(
        name, build_dimension(monthly_values.read(), DIMENSIONS[name])
    )


def _get_late_facts_index(lake: Lake) -> MonthDataset:
    """Return the late facts index. Merges only append to it; a stale entry costs one extra partition read."""
    return MonthDataset(
        lake.spark, lake.warehouse.path("late_facts"), LATE_FACTS_SCHEMA, "order_date"
    )


def _filter_late_rows(bronze: DataFrame) -> DataFrame:
    return bronze.filter(col("order_date") != col("extract_day"))


def _write_pending_days(lake: Lake, days: Collection[date]) -> None:
    lake.storage.write_note(
        _state_path(lake), " ".join(sorted(day.isoformat() for day in days))
    )


def _state_path(lake: Lake) -> str:
    return f"{lake.warehouse.location}/_unmerged_days"
