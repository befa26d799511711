"""Data sources and helpers for reading tables by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

from shoplake.errors import MissingInputError
from shoplake.functions.columns import column
from shoplake.schemas import build_schema
from shoplake.sources.storage import Storage


class TableSource(Protocol):
    """Any object with a ``table`` method, such as the sources in this module, a ``Database`` or a ``SparkSession``."""

    def table(self, name: str) -> DataFrame:
        """Read the table ``name``."""


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, which may be a glob, or raise :class:`MissingInputError` if nothing matches it."""
    if not Storage(spark).matches(path):
        raise MissingInputError(f"{path} does not exist")
    return path


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder, which must exist. The folder may be empty if ``schema`` is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(require_path(spark, path))


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return read_parquet(spark, table_path(folder, name), schema)


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df``, then read it back."""
    df.write.mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python values, using Arrow so that scanning it needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def day_table(spark: SparkSession, days: Iterable[date], column_name: str) -> DataFrame:
    """Create a DataFrame from ``days`` with a single date column named ``column_name``."""
    return literal_table(
        spark, [(day,) for day in days], build_schema(**{column_name: DateType()})
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, casting each to its declared type."""
    return df.select(
        *(
            column(schema_field.name)
            .cast(schema_field.dataType)
            .alias(schema_field.name)
            for schema_field in schema
        )
    )


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one ``<name>.parquet`` file or folder per table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the table ``name``."""
        return read_table(self.spark, self.folder, name)


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed over JDBC.

    ``split_columns`` maps table names to integer partition columns. Those tables are read in parallel
    as ``connections`` range partitions. Spark pushes filters and projections down to each partition's query.
    """

    spark: SparkSession
    url: str = field(repr=False)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        """Read the table ``name``."""
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        partition_col = self.split_columns.get(name)
        if partition_col is not None:
            bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {name}) extent"
            lower_bound, upper_bound = self.spark.read.jdbc(
                self.url, bounds_query, properties=properties
            ).first()
            if lower_bound is not None:
                return self.spark.read.jdbc(
                    self.url,
                    name,
                    partition_col,
                    lower_bound,
                    upper_bound + 1,
                    self.connections,
                    properties=properties,
                )
        return self.spark.read.jdbc(self.url, name, properties=properties)
