"""The raw zone, which stores files byte for byte at paths derived from their URLs.

Spark's writers cannot control file names, and its ``binaryFile`` reader skips empty files and names
that start with an underscore or a dot. Tasks therefore do the I/O directly through Arrow file
systems (local, HDFS, S3, GCS), with the paths distributed across all cores.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Collection, Iterator
from datetime import timezone
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StringType

from shoplake.functions.files import is_safe_path
from shoplake.schemas import LANDED_FILES, build_schema
from shoplake.scratch import materialize
from shoplake.sources.storage import Storage, TempFolder
from shoplake.sources.tables import literal_table
from shoplake.sources.task_storage import locate
from shoplake.tasks import Batches, map_batches, repartition_across_cores

_ENTRIES = build_schema(out_path=StringType(), is_folder=BooleanType())
_TARGETS = build_schema(out_path=StringType(), bytes=LongType(), usable=BooleanType())

# Files are stored under files/<source>/<day>/. Each level is listed in a separate stage.
_FOLDER_LEVELS = 3

_BYTES_PER_BATCH = 32 << 20

COPIES_PER_BUCKET = 64


class RawZone:
    """Files under ``root``, addressed by their relative ``out_path``.

    ``staging`` is a folder outside the zone on the same file system. Files are written there and
    then renamed into place, so the zone never contains a partial file.
    """

    def __init__(self, spark: SparkSession, root: str, staging: str) -> None:
        self.spark = spark
        self._storage = Storage(spark)
        self.root = self._storage.qualify(root)
        self.staging = self._storage.qualify(staging)

    def write(self, files: DataFrame) -> None:
        """Write each row's ``content`` to its ``out_path``. Paths outside the zone raise an error."""
        self._write_in_order(
            repartition_across_cores(
                files.select(_validated_out_path(), "content"), "out_path"
            )
        )

    def write_copies(self, payloads_df: DataFrame, targets_df: DataFrame) -> None:
        """Write each payload's ``content`` to the ``out_path`` of every target with a matching ``checksum``."""
        self._write_in_order(
            distribute_payloads(
                payloads_df, targets_df.select("checksum", _validated_out_path())
            )
        )

    def inspect(self, paths_df: DataFrame) -> DataFrame:
        """Return the paths that are inside the zone, with the size in ``bytes`` of any existing file.

        ``usable`` is false if the path is an existing folder or one of its ancestors is a file.
        """
        return map_batches(
            self._inside(paths_df), partial(_inspect_targets, self.root), _TARGETS
        )

    def read(self, paths_df: DataFrame | None = None) -> DataFrame:
        """Read ``out_path``, ``modified_at`` (UTC) and ``content`` for the files in ``paths_df`` (default: all)."""
        safe_paths_df = self._inside(
            self.list_files() if paths_df is None else paths_df
        )
        return map_batches(safe_paths_df, partial(_read_files, self.root), LANDED_FILES)

    def list_files(self, folder: str = "") -> DataFrame:
        """Recursively list the ``out_path`` of every file under ``folder``."""
        entries_df = literal_table(self.spark, [(folder, True)], _ENTRIES)
        depth = len(folder.split("/")) if folder else 0
        for _ in range(depth, _FOLDER_LEVELS):
            entries_df = repartition_across_cores(
                map_batches(
                    entries_df, partial(_expand_folders, self.root, False), _ENTRIES
                ),
                "out_path",
            )
        entries_df = map_batches(
            entries_df, partial(_expand_folders, self.root, True), _ENTRIES
        )
        # Materialize the listing; otherwise Spark estimates its size from the single seed row.
        return materialize(entries_df.where(~col("is_folder")).select("out_path"))

    def _write_in_order(self, df: DataFrame) -> None:
        with TempFolder(self._storage, self.staging) as staging:
            write_counts_df = map_batches(
                df, partial(_write_files, self.root, staging), "files bigint"
            )
            write_counts_df.write.format("noop").mode("append").save()

    @staticmethod
    def _inside(paths_df: DataFrame) -> DataFrame:
        return repartition_across_cores(
            paths_df.select("out_path").where(is_safe_path(col("out_path"))), "out_path"
        )


def distribute_payloads(payloads_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Co-partition payloads and targets by ``checksum``, sorting each payload before its targets.

    A join would duplicate the content on every target row. Instead, each payload is shuffled once,
    or once per salt bucket if it has enough targets to split across tasks. Only the N most frequent
    checksums on N cores can exceed one core's share of the work, which bounds the hot key lookup.
    """
    num_cores = targets_df.sparkSession.sparkContext.defaultParallelism
    hot_keys_df = (
        targets_df.groupBy("checksum")
        .count()
        .orderBy(desc("count"), "checksum")
        .limit(num_cores)
    )
    num_buckets = least(
        ceil(coalesce("count", lit(1)) / COPIES_PER_BUCKET), lit(num_cores)
    )
    bucket_ids = when(
        col("out_path").isNull(), sequence(lit(0), num_buckets - 1)
    ).otherwise(array(pmod(xxhash64("out_path"), num_buckets)))
    combined_df = payloads_df.select("checksum", "content").unionByName(
        targets_df, allowMissingColumns=True
    )
    salted_df = combined_df.join(broadcast(hot_keys_df), "checksum", "left").withColumn(
        "lane", explode(bucket_ids)
    )
    partition_id = pmod(F.hash("checksum") + col("lane"), lit(num_cores)).cast("int")
    return salted_df.repartitionById(num_cores, partition_id).sortWithinPartitions(
        "checksum", asc_nulls_first("out_path")
    )


def _validated_out_path() -> Column:
    path = col("out_path")
    unsafe_path_error = raise_error(
        concat_ws(" ", lit("not a path inside the raw zone:"), path)
    )
    return when(is_safe_path(path), path).otherwise(unsafe_path_error).alias("out_path")


def _write_files(root: str, staging: str, batches: Batches) -> Batches:
    """Write each row that has an ``out_path``. If ``content`` is null, reuse the last payload with its ``checksum``."""
    filesystem, base_path = locate(root)
    temp_path = f"{locate(staging)[1]}/{uuid.uuid4().hex}"
    payload_cache = {}
    for batch in batches:
        paths = batch.column("out_path").to_pylist()
        for folder in {
            posixpath.dirname(f"{base_path}/{path}") for path in paths if path
        }:
            filesystem.create_dir(folder)
        checksums = (
            batch.column("checksum").to_pylist()
            if "checksum" in batch.column_names
            else paths
        )
        for path, checksum, content in zip(paths, checksums, batch.column("content")):
            if content.is_valid:
                payload_cache = {checksum: content.as_buffer()}
            if path:
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(payload_cache[checksum])
                filesystem.move(temp_path, f"{base_path}/{path}")
        yield pa.record_batch({"files": [len(paths)]})


def _look_up(
    filesystem: fs.FileSystem, base_path: str, paths: Collection[str]
) -> dict[str, fs.FileInfo]:
    return dict(
        zip(paths, filesystem.get_file_info([f"{base_path}/{path}" for path in paths]))
    )


def _parent_folders(path: str) -> Iterator[str]:
    return accumulate(path.split("/")[:-1], posixpath.join)


def _inspect_targets(root: str, batches: Batches) -> Batches:
    filesystem, base_path = locate(root)
    schema = to_arrow_schema(_TARGETS)
    for batch in batches:
        targets = _look_up(filesystem, base_path, batch.column("out_path").to_pylist())
        folders = _look_up(
            filesystem,
            base_path,
            {folder for path in targets for folder in _parent_folders(path)},
        )
        conflicting_paths = {folder for folder, info in folders.items() if info.is_file}
        sizes = [info.size if info.is_file else None for info in targets.values()]
        usable = [
            info.type != fs.FileType.Directory
            and conflicting_paths.isdisjoint(_parent_folders(path))
            for path, info in targets.items()
        ]
        yield pa.record_batch([list(targets), sizes, usable], schema)


def _read_files(root: str, batches: Batches) -> Batches:
    filesystem, base_path = locate(root)
    schema = to_arrow_schema(LANDED_FILES)
    files, buffered_bytes = [], 0
    for batch in batches:
        for path, info in _look_up(
            filesystem, base_path, batch.column("out_path").to_pylist()
        ).items():
            if not info.is_file:
                continue
            modified_at = info.mtime.astimezone(timezone.utc).replace(tzinfo=None)
            with filesystem.open_input_stream(info.path, compression=None) as stream:
                files.append(
                    {
                        "out_path": path,
                        "modified_at": modified_at,
                        "content": stream.read(),
                    }
                )
            buffered_bytes += info.size + len(path)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(files, schema)
                files, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(files, schema)


def _expand_folders(root: str, recursive: bool, batches: Batches) -> Batches:
    """Replace each folder entry with its contents, passing file entries through unchanged."""
    filesystem, base_path = locate(root)
    schema = to_arrow_schema(_ENTRIES)
    for batch in batches:
        entries = batch.to_pylist()
        yield pa.RecordBatch.from_pylist(
            [entry for entry in entries if not entry["is_folder"]], schema
        )
        for folder in (entry["out_path"] for entry in entries if entry["is_folder"]):
            selector = fs.FileSelector(
                f"{base_path}/{folder}".rstrip("/"),
                allow_not_found=True,
                recursive=recursive,
            )
            child_entries = [
                {
                    "out_path": info.path[len(base_path) + 1 :],
                    "is_folder": not info.is_file,
                }
                for info in filesystem.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_pylist(child_entries, schema)
