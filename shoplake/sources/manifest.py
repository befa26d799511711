"""Append-only audit log for file ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import MANIFEST
from shoplake.sources.csv_files import read_csv, write_csv
from shoplake.sources.storage import SUCCESS_MARKER, Storage, validate_folder_name
from shoplake.sources.tables import conform_to_schema, literal_table

# Constant field values used in manifest rows.
SOURCE_TYPE = "http-file"
FETCHED = "OK"
SKIPPED = "SKIP"
SKIP_NOTE = "already exists"

# These columns are always set, so an empty CSV field means an empty string rather than null.
_REQUIRED_COLUMNS = [
    "run_ts",
    "source_type",
    "source_id",
    "input_url",
    "out_path",
    "status",
]


class Manifest:
    """Ingestion manifest stored as CSV files with headers, in one folder per run.

    Each run writes its own folder, so retrying an append never creates duplicate rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._storage = Storage(spark)

    def append(self, run_id: str, df: DataFrame) -> None:
        """Write the manifest rows for one run."""
        write_csv(conform_to_schema(df, MANIFEST), self._run_path(run_id))

    def has_run(self, run_id: str) -> bool:
        """Return whether the run's manifest was fully written."""
        return self._storage.exists(f"{self._run_path(run_id)}/{SUCCESS_MARKER}")

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read the manifest rows for ``run_id``, or for all runs if it is omitted."""
        path = self.root if run_id is None else self._run_path(run_id)
        if not self._storage.exists(path):
            return literal_table(self.spark, [], MANIFEST)
        return read_csv(self.spark, path, MANIFEST, recursiveFileLookup="true").fillna(
            "", _REQUIRED_COLUMNS
        )

    def _run_path(self, run_id: str) -> str:
        return f"{self.root}/{validate_folder_name(run_id)}"
