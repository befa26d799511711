"""A merge-on-read table whose upsert cost scales with the size of the changes."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from shoplake.errors import LakeError
from shoplake.sources.storage import Storage
from shoplake.sources.tables import conform_to_schema, literal_table

COMMIT_MARKER = "_commit"

# Compact the newest runs once there are at least this many and the oldest of them is no larger than the rest combined.
RUNS_PER_COMPACTION = 4


class Commit(NamedTuple):
    """Commit metadata. ``runs`` holds the folder name and size of each active run, oldest first."""

    number: int = 0
    label: str = ""
    runs: Sequence[tuple[str, int]] = ()


class KeyedTable:
    """An LSM-style table of sorted runs (Parquet folders) that are merged by ``key`` on read.

    Each batch of changes is written as a new run without reading existing runs. Similarly sized runs
    are periodically compacted, so both write amplification and the run count stay logarithmic. A run
    becomes visible only once its commit marker, which lists the table's active runs, is fully
    written, so an interrupted write leaves the previous version intact. Folders that are no longer
    listed are overwritten by later runs.

    ``combine`` merges rows that share a key across runs and must be associative. By default, the
    latest rows for a key replace the earlier ones. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._combine = combine or self._newest
        self._storage = Storage(spark)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._merged(self._last_commit().runs)

    def read_near(self, changes_df: DataFrame) -> DataFrame:
        """Read rows in the leading-key range of ``changes_df``. Runs are sorted, which enables data skipping."""
        leading_key = col(self.key[0])
        return self.read().filter(
            leading_key.between(
                *changes_df.agg(F.min(leading_key), F.max(leading_key)).first()
            )
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._commit(self._last_commit(), df, "", keeping=0)

    def merge(self, changes_df: DataFrame, label: str = "") -> None:
        """Atomically upsert ``changes_df``. Retrying the latest merge with the same ``label`` is idempotent."""
        last_commit = self._last_commit()
        if not label or label != last_commit.label:
            last_commit = self._commit(
                last_commit, changes_df, label, keeping=len(last_commit.runs)
            )
        run_sizes = [size for _, size in last_commit.runs]
        for start in range(len(run_sizes) - RUNS_PER_COMPACTION + 1):
            if run_sizes[start] <= sum(run_sizes[start + 1 :]):
                self._commit(
                    last_commit,
                    self._merged(last_commit.runs[start:]).repartitionByRange(
                        *self.key
                    ),
                    label,
                    keeping=start,
                )
                break

    def has_applied(self, label: str) -> bool:
        """Return whether the latest merge has this ``label``."""
        return bool(label) and self._last_commit().label == label

    def _merged(self, runs: Sequence[tuple[str, int]]) -> DataFrame:
        """Merge ``runs``, combining only keys found in later runs. Other rows of the oldest run pass through."""
        reader = self.spark.read.schema(self.schema)
        run_dfs = [reader.parquet(f"{self.path}/{name}") for name, _ in runs]
        if len(run_dfs) < 2:
            return run_dfs[0] if run_dfs else literal_table(self.spark, [], self.schema)
        base_df, *delta_dfs = (
            run_df.withColumn("_run", lit(index))
            for index, run_df in enumerate(run_dfs)
        )
        changes_df = reduce(DataFrame.union, delta_dfs)
        changed_keys_df = changes_df.select(*self.key)
        combined_df = self._combine(
            base_df.join(changed_keys_df, self.key, "left_semi").unionByName(changes_df)
        )
        return conform_to_schema(combined_df, self.schema).unionByName(
            run_dfs[0].join(changed_keys_df, self.key, "left_anti")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = rank().over(Window.partitionBy(*self.key).orderBy(desc("_run")))
        return df.withColumn("_age", recency_rank).filter(col("_age") == 1)

    def _commit(
        self, last_commit: Commit, df: DataFrame, label: str, keeping: int
    ) -> Commit:
        """Commit a table version made up of the first ``keeping`` runs plus a new run containing ``df``."""
        run_name = next(
            name
            for name in map("run-{}".format, count())
            if name not in dict(last_commit.runs)
        )
        run_path = f"{self.path}/{run_name}"
        conform_to_schema(df, self.schema).sortWithinPartitions(*self.key).write.mode(
            "overwrite"
        ).parquet(run_path)
        commit = Commit(
            last_commit.number + 1,
            label,
            [*last_commit.runs[:keeping], (run_name, self._storage.size(run_path))],
        )
        self._storage.write_note(f"{run_path}/{COMMIT_MARKER}", json.dumps(commit))
        return commit

    def _last_commit(self) -> Commit:
        folders = [
            name
            for name in self._storage.names(self.path)
            if not name.startswith(("_", "."))
        ]
        if not all(name.startswith("run-") for name in folders):
            raise LakeError(
                f"{self.path} holds data that is not a run of this table, and would be overlooked"
            )
        markers = (
            self._storage.read_note(f"{self.path}/{name}/{COMMIT_MARKER}")
            for name in folders
        )
        return max(
            (Commit(*json.loads(marker)) for marker in markers if marker),
            default=Commit(),
        )
