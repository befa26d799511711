"""Directory and table layout of a data lake."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import SparkSession

from shoplake.schemas import EXTRACT, ORIGIN, REJECTS
from shoplake.scratch import new_scratch_path
from shoplake.sources.catalog import Database
from shoplake.sources.manifest import Manifest
from shoplake.sources.partitioned import DayDataset
from shoplake.sources.raw_days import RawDayDataset
from shoplake.sources.raw_zone import RawZone
from shoplake.sources.storage import Storage


class Lake:
    """A data lake under ``root``, a directory that must be accessible to every executor.

    ``database`` is the name of its warehouse in the catalog. By default it is derived from the root,
    so that multiple lakes can share a session.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.storage = Storage(spark)
        self.root = self.storage.qualify(str(root))
        self.database = (
            database or f"lake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the lake root."""
        return f"{self.root}/{relative_path}"

    @cached_property
    def raw_orders(self) -> RawDayDataset:
        """The daily order extracts, as CSV."""
        return RawDayDataset(self.spark, self.path("raw/db/orders"))

    @cached_property
    def bronze(self) -> DayDataset:
        """The extracts as typed Parquet, partitioned by extract date."""
        return DayDataset(
            self.spark, self.path("bronze/orders"), EXTRACT, annotations=ORIGIN
        )

    @cached_property
    def quarantine(self) -> DayDataset:
        """The extract lines that failed to load, with the rejection reason."""
        return DayDataset(
            self.spark, self.path("quarantine/orders"), REJECTS, annotations=ORIGIN
        )

    @cached_property
    def warehouse(self) -> Database:
        """The silver-layer star schema and the reporting tables."""
        return Database(self.spark, self.database, self.path("warehouse"))

    @cached_property
    def seeded_store(self) -> Database:
        """Synthetic operational tables for running the jobs without real customer data."""
        return Database(self.spark, f"{self.database}_ops", self.path("ops"))

    @cached_property
    def raw_zone(self) -> RawZone:
        """Files fetched by URL, under ``files/<source>/<day>/``."""
        return RawZone(self.spark, self.path("raw"), staging=self.path("runs/landing"))

    @cached_property
    def manifest(self) -> Manifest:
        """The audit log of fetches into the raw zone."""
        return Manifest(self.spark, self.path("ingest_log"))
