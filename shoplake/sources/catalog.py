"""Manage tables and views in the session catalog."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from shoplake.sources.journal import TableJournal
from shoplake.sources.storage import Storage
from shoplake.sources.tables import literal_table, read_parquet


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are Parquet directories under ``location``.

    The tables are external, so their data persists across sessions even without a metastore.
    """

    spark: SparkSession
    name: str
    location: str

    def __post_init__(self) -> None:
        _require_identifier(self.name)

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.location}/{_require_identifier(table)}"

    def qualified(self, table: str) -> str:
        """Return the database-qualified name of ``table``."""
        return f"{self.name}.{_require_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the directory for ``table`` exists."""
        return Storage(self.spark).exists(self.path(table))

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read table ``name``, falling back to its directory if it is not in the session catalog.

        ``schema`` is required only when the directory has no files to infer it from.
        """
        unpublished_df = self._journal(name).unpublished()
        if unpublished_df is not None:
            return unpublished_df
        if self.spark.catalog.tableExists(self.qualified(name)):
            return self.spark.table(self.qualified(name))
        return read_parquet(self.spark, self.path(name), schema)

    def partitions(
        self,
        name: str,
        schema: StructType,
        partition_by: str,
        values: Collection[object],
    ) -> DataFrame:
        """Read the given partitions of a table without listing the others."""
        storage = Storage(self.spark)
        table_path = self.path(name)
        existing_paths = list(
            filter(
                storage.exists,
                (f"{table_path}/{partition_by}={value}" for value in values),
            )
        )
        if not existing_paths:
            return literal_table(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*existing_paths)
        )
        return df.filter(col(partition_by).cast("string").isin(*map(str, values)))

    def replace_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table from ``df`` and return it."""
        self._journal(name).recover()
        self._write(name, df, partition_by)
        return self.spark.table(self.qualified(name))

    def rewrite_table(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite an unpartitioned table by applying ``transform``. No rows are lost if interrupted."""
        journal = self._journal(name)
        journal.recover()
        journal.commit(transform(self.table(name)))

    def has_staged_rows(self, name: str) -> bool:
        """Return whether an interrupted :meth:`rewrite_table` left staged rows, which the next rewrite replaces."""
        return self._journal(name).has_staged_rows()

    def attach_table(self, name: str, path: str, schema: StructType) -> DataFrame:
        """Register existing Parquet data as an external table with ``schema``, without copying it."""
        self._create()
        return self.spark.catalog.createTable(
            self.qualified(name), path, "parquet", schema
        )

    def refresh_partitions(
        self,
        name: str,
        schema: StructType,
        partition_by: str,
        values: Collection[object],
    ) -> None:
        """Register partitions written directly to the table's directory, creating the catalog table if needed."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            if values:
                specs = " ".join(
                    f"PARTITION ({partition_by} = {to_sql_literal(str(value))})"
                    for value in values
                )
                self.spark.sql(
                    f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {specs}"
                )
            self.spark.catalog.refreshTable(self.qualified(name))
            return
        self._create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({to_ddl_columns(schema)}) USING parquet "
            f"PARTITIONED BY ({partition_by}) LOCATION {to_sql_literal(self.path(name))}"
        )
        self.spark.catalog.recoverPartitions(self.qualified(name))

    def replace_view(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace the temporary view ``<database>_<name>`` from ``df`` and return it."""
        view_name = f"{self.name}_{_require_identifier(name)}"
        df.createOrReplaceTempView(view_name)
        return self.spark.table(view_name)

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._create()
        writer = df.write.mode("overwrite").options(
            path=self.path(name), partitionOverwriteMode="static"
        )
        writer.saveAsTable(
            self.qualified(name), "parquet", partitionBy=list(partition_by) or None
        )

    def _journal(self, name: str) -> TableJournal:
        journal_path = f"{self.location}/_journal/{_require_identifier(name)}"
        return TableJournal(self.spark, journal_path, partial(self._write, name))

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {to_sql_literal(self.location)}"
        )


def table_counts(**tables: DataFrame) -> DataFrame:
    """Return one row per table with its ``table_name`` and row count (``rows``)."""
    count_dfs = [
        df.agg(lit(name).alias("table_name"), count("*").alias("rows"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def to_ddl_columns(schema: StructType) -> str:
    """Format ``schema`` as a ``CREATE TABLE`` column list, with every column nullable."""
    return schema.toNullable().toDDL()


def to_sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for DDL clauses that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _require_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} cannot name a database or table: use letters, digits and underscores"
        )
    return name
