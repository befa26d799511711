"""Read nested Parquet directories, including those written by other tools."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, substring_index
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shoplake.functions.dates import DATE_PART_COLUMNS
from shoplake.sources.tables import require_path
from shoplake.sources.task_storage import locate
from shoplake.tasks import Batches, map_batches

# Matches a file's three parent directories, either plain (2024/12/3/) or Hive-style (year=2025/month=01/day=09/).
_DATED_FILE_PATTERN = (
    r"/(?:year=)?([0-9]+)/(?:month=)?([0-9]+)/(?:day=)?([0-9]+)/[^/]*\z"
)


def read_dated_tree(
    spark: SparkSession, root: str, schema: StructType | None = None
) -> DataFrame:
    """Recursively read all ``*.parquet`` files under ``root``, adding ``year``, ``month`` and ``day``.

    Spark's partition discovery only supports Hive-style directories and rejects mixed layouts, so
    the date parts are parsed from each file's path. They are null if the path does not match. The
    remaining columns follow ``schema`` if given, and are otherwise inferred from the files.
    """
    reader = (
        _tree_reader(spark) if schema is None else _tree_reader(spark).schema(schema)
    )
    return reader.parquet(require_path(spark, root)).withColumns(
        date_parts_from_path(col("_metadata.file_path"))
    )


def list_parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path`` and size in ``bytes`` of each Parquet file under ``root`` without opening it."""
    files_df = _tree_reader(spark).format("binaryFile").load(require_path(spark, root))
    return files_df.select("path", col("length").alias("bytes"))


def read_file_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``path`` and footer schema (``layout``, as JSON) of each Parquet file under ``root``.

    Null-typed columns contain no values and are omitted.
    """
    return map_batches(
        list_parquet_files(spark, root), _read_footers, "path string, layout string"
    )


def date_parts_from_path(path: Column) -> dict[str, Column]:
    """Extract integer ``year``, ``month`` and ``day`` columns from a file's parent directories."""
    path_suffix = concat(lit("/"), substring_index(path, "/", -4))
    return {
        part: regexp_extract(path_suffix, _DATED_FILE_PATTERN, group).try_cast("int")
        for group, part in enumerate(DATE_PART_COLUMNS, start=1)
    }


def _read_footers(batches: Batches) -> Batches:
    def read_schema_json(uri: str) -> str:
        filesystem, path = locate(uri)
        typed_fields = [
            field
            for field in pq.read_schema(path, filesystem=filesystem)
            if field.type != pa.null()
        ]
        return (
            from_arrow_schema(pa.schema(typed_fields), prefer_timestamp_ntz=True)
            .toNullable()
            .json()
        )

    for batch in batches:
        yield pa.record_batch(
            {
                "path": batch["path"],
                "layout": list(map(read_schema_json, batch["path"].to_pylist())),
            }
        )


def _tree_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
