"""Streaming jobs for order data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    unix_date,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from shoplake.functions.dates import DATE_PART_COLUMNS
from shoplake.functions.money import from_cents, sum_cents, sum_money
from shoplake.lake import Lake
from shoplake.operators.periods import merge_intervals
from shoplake.operators.ranking import max_row_per_key
from shoplake.orders.extract import extract_rows
from shoplake.orders.lines import validate_lines, get_valid_rows, get_rejected_lines
from shoplake.orders.store import Store
from shoplake.orders.versions import is_late_arrival
from shoplake.schemas import BRONZE_ROWS, EXTRACT, ORDER_VERSIONS, RAW_LINES
from shoplake.sources.partitioned import DayDataset
from shoplake.streaming.job import MergeJob, StreamJob, append_to

VISIT_SESSION_GAP = timedelta(minutes=30)


class BronzeLoad(StreamJob):
    """Appends valid extract lines to bronze and quarantines malformed ones, starting from an empty lake."""

    name = "bronze_load"
    schema = RAW_LINES

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        validated_df = validate_lines(stream_df)
        partition_date = col("extract_day")
        return [
            append_to(self.lake.bronze, get_valid_rows(validated_df), partition_date),
            append_to(
                self.lake.quarantine, get_rejected_lines(validated_df), partition_date
            ),
        ]

    def read(self) -> DataFrame:
        return self.lake.bronze.read()


class OrderExtract(StreamJob):
    """Enriches orders with customer and product data and appends them to a dataset partitioned by order date."""

    name = "order_extract"
    schema = ORDER_VERSIONS

    def __init__(self, lake: Lake, customers: DataFrame, products: DataFrame) -> None:
        super().__init__(lake)
        self.customers = customers
        self.products = products
        self.dataset = DayDataset(lake.spark, lake.path(f"live/{self.name}"), EXTRACT)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        extract_df = extract_rows(Store(stream_df, self.customers, self.products))
        return [append_to(self.dataset, extract_df, col("order_date"))]

    def read(self) -> DataFrame:
        return self.dataset.read().drop(*DATE_PART_COLUMNS)


class DailyTotals(MergeJob):
    """Maintains daily row counts, revenue and late-row counts, ignoring duplicates however late they arrive.

    Deduplication requires retaining the key of every order version in Spark's RocksDB state store.
    """

    name = "daily_totals"
    schema = ORDER_VERSIONS
    key = ("order_day",)

    def settings(self) -> Mapping[str, str]:
        return {
            "spark.sql.shuffle.partitions": str(
                self.lake.spark.sparkContext.defaultParallelism
            ),
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        return [
            writer.outputMode("update")
            for writer in super().writers(self._first_deliveries(stream_df))
        ]

    def merge_batch(self, batch_df: DataFrame, label: str) -> None:
        if self.table.has_applied(label):
            # This batch is already merged, but it must still be evaluated for the state store to commit.
            batch_df.write.format("noop").mode("append").save()
        super().merge_batch(batch_df, label)

    def summarise(self, df: DataFrame) -> DataFrame:
        return df.groupBy(col("order_date").cast("date").alias("order_day")).agg(
            count("*").alias("row_count"),
            sum_money("order_total").alias("revenue"),
            count_if(is_late_arrival()).alias("late_rows"),
            F.max("recorded_at").alias("last_recorded_at"),
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("order_day").agg(
            F.sum("row_count").alias("row_count"),
            sum_money("revenue").alias("revenue"),
            F.sum("late_rows").alias("late_rows"),
            F.max("last_recorded_at").alias("last_recorded_at"),
        )

    @staticmethod
    def _first_deliveries(versions_df: DataFrame) -> DataFrame:
        """Deduplicate versions with a non-null ``order_date``, emitting each in the first batch that contains it.

        ``dropDuplicates`` would send all copies of a version to one task, whereas partial aggregation
        combines them before the shuffle. In a stream, ``current_timestamp`` is the micro-batch timestamp.
        """
        return (
            versions_df.dropna(subset="order_date")
            .withColumn("batch", current_timestamp())
            .groupBy("order_id", "recorded_at", "order_date", "order_total")
            .agg((F.min("batch") == F.max("batch")).alias("is_new"))
            .filter("is_new")
        )


class CurrentOrders(MergeJob):
    """Maintains the latest version of each order, even when versions arrive out of order."""

    name = "current_orders"
    schema = ORDER_VERSIONS
    key = ("order_id",)

    def summarise(self, df: DataFrame) -> DataFrame:
        return self.combine(df)

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return max_row_per_key(summaries_df, self.key, ["recorded_at"])


class CustomerDimension(MergeJob):
    """Maintains each customer's latest non-null name and email, first and last order dates, and fact row count."""

    name = "customers"
    schema = BRONZE_ROWS
    key = ("customer_id",)
    attributes = ("customer_name", "customer_email")

    def summarise(self, df: DataFrame) -> DataFrame:
        day = col("order_date")
        last_seen = {
            f"{name}_seen": when(col(name).isNotNull(), day) for name in self.attributes
        }
        return self.combine(
            df.withColumns(
                {
                    "first_order": day,
                    "last_order": day,
                    "fact_rows": lit(1),
                    **last_seen,
                }
            )
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("customer_id").agg(
            *map(self._latest, self.attributes),
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
            F.sum("fact_rows").alias("fact_rows"),
            *(F.max(f"{name}_seen").alias(f"{name}_seen") for name in self.attributes),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*(f"{name}_seen" for name in self.attributes))

    @staticmethod
    def _latest(name: str) -> Column:
        """Return the column's latest non-null value, breaking same-day ties by the smallest value."""
        sort_key = struct(-unix_date(f"{name}_seen"), name)
        return F.min(when(col(name).isNotNull(), sort_key))[name].alias(name)


class CustomerVisits(MergeJob):
    """Sessionizes each customer's orders into visits that end after more than ``gap`` of inactivity.

    Stored visits are split at midnight, so a late order affects only that customer's visits on the
    same day, where it may merge two of them. Visits that span midnight are merged on read.
    """

    name = "visits"
    schema = ORDER_VERSIONS
    key = ("customer_id", "visit_day")

    def __init__(self, lake: Lake, gap: timedelta = VISIT_SESSION_GAP) -> None:
        super().__init__(lake)
        self.gap = gap

    def summarise(self, df: DataFrame) -> DataFrame:
        # Orders in a window no longer than the gap belong to the same visit, so they can be pre-aggregated.
        tumbling_window = window(
            "order_date", f"{int(self.gap.total_seconds())} seconds"
        )
        return (
            df.dropna(subset=["customer_id", "order_date"])
            .groupBy(
                "customer_id",
                col("order_date").cast("date").alias("visit_day"),
                tumbling_window,
            )
            .agg(
                F.min("order_date").alias("visit_start"),
                F.max("order_date").alias("visit_end"),
                count("*").alias("row_count"),
                sum_cents("order_total").alias("cents"),
            )
            .transform(self.combine)
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return self._merged(summaries_df, self.key)

    def read(self) -> DataFrame:
        visits_df = self._merged(self.table.read(), ["customer_id"])
        return visits_df.withColumn("revenue", from_cents("cents")).drop("cents")

    def _merged(self, intervals_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return merge_intervals(
            intervals_df,
            group_keys,
            "visit_start",
            "visit_end",
            self.gap,
            ["row_count", "cents"],
        )
