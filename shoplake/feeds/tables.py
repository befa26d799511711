"""Convert all feed files into one typed table per source, using schema inference."""

from __future__ import annotations

import hashlib
import logging
import math
import re
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_size,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from shoplake.feeds import table_files
from shoplake.feeds.parse import later_records, with_headers
from shoplake.functions.columns import (
    deduplicate_column_names,
    with_pushdown_barrier,
    sum_or_zero,
    integer_divide,
)
from shoplake.functions.files import byte_size
from shoplake.functions.values import (
    INFERRED_TYPES,
    inferred_type,
    type_rank,
    nullify_missing,
)
from shoplake.ingest.targets import landed_files
from shoplake.lake import Lake
from shoplake.schemas import build_schema
from shoplake.scratch import disposable_scratch, materialize
from shoplake.sources.storage import TempFolder
from shoplake.sources.tables import literal_table, replace_parquet
from shoplake.tasks import (
    map_batches,
    run_concurrently,
    register_pickle_by_value,
    repartition_across_cores,
)

log = logging.getLogger(__name__)

ROW_LINEAGE_SCHEMA = build_schema(out_path=StringType(), record_no=LongType())
CELL_VALUES_SCHEMA = build_schema(
    bigint_value=LongType(), double_value=DoubleType(), string_value=StringType()
)
CELL_SCHEMA = StructType(
    [
        *build_schema(column_name=StringType(), column_type=StringType()),
        *CELL_VALUES_SCHEMA,
    ]
)

# Approximate size of a table part, which one task holds in memory and writes as one file.
PART_BYTES = 32 << 20
# Number of consecutive records from a file that are assigned to the same part.
_RECORDS_PER_CHUNK = 1024

_COLUMN_SPECS_TYPE = ArrayType(
    build_schema(name=StringType(), stored=StringType(), type=StringType())
)
_WRITE_TASK_SCHEMA = build_schema(
    source_key=LongType(),
    path=StringType(),
    columns=_COLUMN_SPECS_TYPE,
    parts=LongType(),
)
_READ_TASK_SCHEMA = build_schema(
    source_id=StringType(), path=StringType(), columns=_COLUMN_SPECS_TYPE
)


@dataclass(frozen=True)
class FeedTable:
    """A source's output table and the inferred type of each column in its headers."""

    source_id: str | None
    path: str
    columns: dict[str, DataType]

    @property
    def stored_names(self) -> dict[str, str]:
        """Map header names to stored column names. Only names that are empty or ambiguous to Spark change."""
        return dict(
            zip(
                self.columns,
                deduplicate_column_names(self.columns, taken=ROW_LINEAGE_SCHEMA.names),
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with the ``out_path`` and ``record_no`` lineage columns, then the source's columns."""
        stored_types = {
            stored_name: self.columns[name]
            for name, stored_name in self.stored_names.items()
        }
        return spark.read.schema(
            StructType([*ROW_LINEAGE_SCHEMA, *build_schema(**stored_types)])
        ).parquet(self.path)


@dataclass(frozen=True)
class FeedTablesResult:
    """The output ``tables`` and load error counts, with per-file details in ``problems``."""

    tables: list[FeedTable]
    problems: DataFrame
    unreadable_files: int
    overlong_records: int


def load_feed_tables(lake: Lake, files: DataFrame | None = None) -> FeedTablesResult:
    """Overwrite the table of each source that has records, from the raw zone or a DataFrame of landed ``files``.

    Each table has the union of its files' columns, each with the narrowest type that fits all its values.
    Fields missing from a short record or its file are null; records with more fields than the header are
    dropped and counted. Files are parsed once, and a single job writes all the tables.
    """
    with disposable_scratch(lake.spark):
        parsed_df = materialize(
            _parse_csv_files(landed_files(lake) if files is None else files)
        )
        non_empty_df = parsed_df.where(array_size("records") > 0)
        tables = {
            key: FeedTable(source_id, _table_path(lake, source_id), column_types)
            for key, source_id, column_types in _infer_source_schemas(non_empty_df)
        }
        _overwrite_tables(lake, _plan_table_layouts(tables, non_empty_df), non_empty_df)

        file_status_df = parsed_df.select(
            "out_path",
            col("column_names").isNull().alias("unreadable"),
            "overlong_records",
        )
        malformed_df = file_status_df.where(
            col("unreadable") | (col("overlong_records") > 0)
        )
        quarantine_df = replace_parquet(
            malformed_df, lake.path("quarantine/feed_tables")
        )
    error_counts = quarantine_df.agg(
        count_if("unreadable"), sum_or_zero("overlong_records")
    ).first()
    log.info(
        "loaded %d sources; could not load %d files and %d records",
        len(tables),
        *error_counts,
    )
    return FeedTablesResult(list(tables.values()), quarantine_df, *error_counts)


def read_cells(spark: SparkSession, tables: list[FeedTable]) -> DataFrame:
    """Read all ``tables`` in long format: one row per cell, with source, lineage and ``CELL_SCHEMA`` columns."""
    output_schema = StructType(
        [*build_schema(source_id=StringType()), *ROW_LINEAGE_SCHEMA, *CELL_SCHEMA]
    )
    tables_df = literal_table(
        spark,
        [(table.source_id, table.path, _get_column_specs(table)) for table in tables],
        _READ_TASK_SCHEMA,
    )
    parts_df = map_batches(
        repartition_across_cores(tables_df),
        table_files.list_parts,
        StructType([*_READ_TASK_SCHEMA, *build_schema(part=LongType())]),
    )
    # Assign a large table's parts to tasks round-robin; random assignment would put several in one task.
    num_partitions = spark.sparkContext.defaultParallelism
    repartitioned_df = parts_df.repartitionById(
        num_partitions,
        pmod(F.hash("source_id") + col("part"), lit(num_partitions)).cast("int"),
    )
    return map_batches(
        repartitioned_df,
        partial(table_files.read_parts, to_arrow_schema(output_schema)),
        output_schema,
    )


def _parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse each CSV file into ``column_names`` and ``records``, dropping and counting records with extra fields."""
    return (
        with_headers(files)
        .withColumn(
            "later",
            with_pushdown_barrier(
                when(col("column_names").isNotNull(), later_records())
            ),
        )
        .withColumn(
            "records",
            F.filter("later", lambda fields: size(fields) <= size("column_names")),
        )
        .withColumn("overlong_records", array_size("later") - array_size("records"))
        .withColumn("source_key", xxhash64("source_id"))
        .withColumn("bytes", byte_size("text"))
        .select(
            "out_path",
            "source_id",
            "column_names",
            "records",
            "overlong_records",
            "source_key",
            "bytes",
        )
    )


def _infer_source_schemas(
    parsed_df: DataFrame,
) -> list[tuple[int, str | None, dict[str, DataType]]]:
    """Return each source's key, ID and inferred column types. Only schemas are collected, so the result is small."""

    def infer_column_rank(name: Column) -> Column:
        index = (array_position("column_names", name) - 1).cast("int")
        rank = array_max(
            transform("records", lambda fields: type_rank(get(fields, index)))
        )
        return struct(name.alias("name"), rank.alias("rank"))

    file_ranks_df = parsed_df.select(
        "source_key",
        "source_id",
        inline(transform(array_distinct("column_names"), infer_column_rank)),
    )
    max_ranks_df = file_ranks_df.groupBy("source_key", "source_id", "name").agg(
        F.max("rank").alias("rank")
    )
    schemas_df = max_ranks_df.groupBy("source_key", "source_id").agg(
        sort_array(collect_list(struct("name", "rank")))
    )
    # Cache the types, since constructing one requires a JVM call.
    get_data_type = cache(inferred_type)
    return [
        (key, source_id, {name: get_data_type(rank) for name, rank in ranks})
        for key, source_id, ranks in schemas_df.collect()
    ]


def _get_column_specs(table: FeedTable) -> list[tuple[str, str, str]]:
    return [
        (name, stored_name, table.columns[name].simpleString())
        for name, stored_name in table.stored_names.items()
    ]


def _plan_table_layouts(
    tables: dict[int, FeedTable], parsed_df: DataFrame
) -> DataFrame:
    """Return each table's ``source_key``, ``path``, ``columns`` and number of ``parts``, based on estimated size."""
    record_count = array_size("records")
    sizes_df = parsed_df.groupBy("source_key").agg(
        F.sum(record_count), F.sum(col("bytes") + record_count * byte_size("out_path"))
    )

    def plan_layout(key: int, row_count: int, text_bytes: int) -> tuple:
        table = tables[key]
        cell_count = row_count * (len(ROW_LINEAGE_SCHEMA) + len(table.columns))
        return (
            key,
            table.path,
            _get_column_specs(table),
            math.ceil((text_bytes + 8 * cell_count) / PART_BYTES),
        )

    return literal_table(
        parsed_df.sparkSession,
        (plan_layout(*row) for row in sizes_df.collect()),
        _WRITE_TASK_SCHEMA,
    )


def _build_typed_rows(layouts_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return each record's source key, ``part``, lineage and one value array per type, so all tables share a schema."""

    def get_field_indices(type_name: str) -> Column:
        matching_specs = F.filter("columns", lambda spec: spec["type"] == type_name)
        return transform(
            matching_specs,
            lambda spec: (array_position("column_names", spec["name"]) - 1).cast("int"),
        )

    def extract_typed_values(type_name: str) -> Column:
        return transform(
            type_name,
            lambda index: nullify_missing(get("fields", index)).cast(type_name),
        ).alias(type_name)

    joined_df = parsed_df.join(broadcast(layouts_df), "source_key")
    with_indices_df = joined_df.withColumns(
        {type_name: get_field_indices(type_name) for type_name in INFERRED_TYPES}
    )
    chunk_index = integer_divide(col("index"), _RECORDS_PER_CHUNK)
    return with_indices_df.select(
        "*", posexplode("records").alias("index", "fields")
    ).select(
        "source_key",
        pmod(xxhash64("out_path", chunk_index), col("parts")).alias("part"),
        "out_path",
        (col("index") + 1).cast("bigint").alias("record_no"),
        *map(extract_typed_values, INFERRED_TYPES),
    )


def _overwrite_tables(lake: Lake, layouts_df: DataFrame, parsed_df: DataFrame) -> None:
    """Overwrite tables, then mark them complete. Single-part tables are replaced by rename; others are truncated first."""
    tables_df = repartition_across_cores(layouts_df.select("path", "parts"))
    stale_tables = map_batches(
        tables_df, table_files.find_leftovers, "path string"
    ).collect()
    run_concurrently(
        lake.spark,
        (partial(_write_empty, lake.spark, path) for (path,) in stale_tables),
    )

    part_specs_df = layouts_df.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    cogrouped = part_specs_df.groupBy("source_key", "part").cogroup(
        _build_typed_rows(layouts_df, parsed_df).groupBy("source_key", "part")
    )
    register_pickle_by_value()
    with TempFolder(lake.storage, lake.path("runs/feed_tables")) as staging_dir:
        row_counts_df = cogrouped.applyInArrow(
            lambda part_spec, rows: table_files.write_part(
                staging_dir, part_spec, rows
            ),
            "rows bigint",
        )
        row_counts_df.write.format("noop").mode("append").save()
    map_batches(tables_df, table_files.mark_complete, "tables bigint").write.format(
        "noop"
    ).mode("append").save()


def _write_empty(spark: SparkSession, path: str) -> None:
    """Truncate the table at ``path``. A partitioned write of an empty DataFrame creates no files."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    writer = (
        literal_table(spark, [], ROW_LINEAGE_SCHEMA)
        .write.mode("overwrite")
        .options(**options)
    )
    writer.partitionBy("out_path").parquet(path)


def _table_path(lake: Lake, source_id: str | None) -> str:
    """Build the table path from the source ID if it is safe on all filesystems, or else from a sanitised ID plus a hash."""
    name = (
        re.sub("[^a-z0-9]+", "_", (source_id or "").lower())[:64].strip("_") or "source"
    )
    if name != source_id:
        name += f"-{hashlib.sha256(repr(source_id).encode()).hexdigest()[:16]}"
    return lake.path(f"bronze/feed_tables/{name}")
