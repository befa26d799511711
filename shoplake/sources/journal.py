"""Atomic commits on non-transactional storage."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.storage import Storage, TempFolder, TempTable

log = logging.getLogger(__name__)


class Journal:
    """Write-ahead journal that fully stages a change, marks it pending, then publishes it.

    A failure during staging leaves the target unchanged. A failure during publishing leaves the
    pending marker in place, and :meth:`recover` republishes the staged data. ``publish``, which
    receives the staging folder, must therefore be idempotent. Only one job may use a journal at a time.
    """

    def __init__(
        self, storage: Storage, folder: str, publish: Callable[[str, str], None]
    ) -> None:
        self._storage = storage
        self._folder = folder
        self._publish = publish

    def commit(self, stage: Callable[[str], None], label: str = "") -> None:
        """Call ``stage`` to populate a new staging folder, then publish it.

        A commit with the same ``label`` as the previous one is treated as a replay and skipped.
        """
        if self.has_applied(label):
            return
        staging_folder = TempFolder(self._storage, self._folder)
        try:
            stage(staging_folder.path)
        except BaseException:
            staging_folder.remove()
            raise
        self._write_note("pending", staging_folder.name, label)
        self._apply(staging_folder.name, label)
        staging_folder.remove()

    def has_applied(self, label: str) -> bool:
        """Recover any pending commit, then return whether the latest commit has this ``label``."""
        self.recover()
        published = self._read_note("published")
        return bool(label) and published is not None and published[1] == label

    def unpublished(self) -> str | None:
        """Return the folder of a commit that is fully staged but not fully published, if any."""
        pending = self._read_note("pending")
        if pending is None or pending == self._read_note("published"):
            return None
        return f"{self._folder}/{pending[0]}"

    def recover(self) -> None:
        """Publish any pending commit. Its folder belongs to another job, so it is left for manual cleanup."""
        folder = self.unpublished()
        if folder is not None:
            self._apply(*self._read_note("pending"))
            log.warning("finished an interrupted change; %s can be deleted", folder)

    def _apply(self, folder_name: str, label: str) -> None:
        self._publish(f"{self._folder}/{folder_name}", label)
        self._write_note("published", folder_name, label)

    def _write_note(self, state: str, folder_name: str, label: str) -> None:
        self._storage.write_note(f"{self._folder}/{state}", f"{folder_name} {label}")

    def _read_note(self, state: str) -> tuple[str, str] | None:
        """Return the folder name and label stored in the marker file for ``state``, if any."""
        marker = self._storage.read_note(f"{self._folder}/{state}")
        return None if marker is None else tuple(marker.split(" ", 1))


class TableJournal:
    """Write-ahead journal for rows that overwrite the table or partitions they were derived from.

    Every commit is staged at the same path, overwriting anything left by an interrupted job. This
    prevents stale copies of rows from accumulating where data erasure would miss them.
    """

    PENDING = "pending"

    def __init__(
        self, spark: SparkSession, folder: str, publish: Callable[[DataFrame], object]
    ) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self._rows = f"{folder}/rows"
        self._state = f"{folder}/state"
        self._publish = publish

    def commit(self, df: DataFrame) -> None:
        """Stage and publish ``df``, which must have been read after calling :meth:`recover`."""
        self.recover()
        staging_table = TempTable(self._storage, self._rows, df)
        self._storage.write_note(self._state, self.PENDING)
        self.recover()
        staging_table.remove()

    def unpublished(self) -> DataFrame | None:
        """Return the rows of a commit that is fully staged but not fully published, if any."""
        return (
            self._spark.read.parquet(self._rows)
            if self._storage.read_note(self._state) == self.PENDING
            else None
        )

    def has_staged_rows(self) -> bool:
        """Return whether an interrupted job left staged rows behind, published or not."""
        return self._storage.exists(self._rows)

    def recover(self) -> None:
        """Publish the pending commit, if any."""
        pending_df = self.unpublished()
        if pending_df is not None:
            self._publish(pending_df)
            self._storage.write_note(self._state, "published")
