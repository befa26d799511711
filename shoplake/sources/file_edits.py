"""Remove byte ranges from stored files, leaving all other bytes unchanged."""

from __future__ import annotations

import posixpath
import shutil
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count

from shoplake.functions.columns import sum_or_zero
from shoplake.scratch import disposable_scratch, materialize
from shoplake.sources.task_storage import wrap_with_codec, locate, open_content
from shoplake.tasks import Batches, map_batches, iter_rows, file_task_weight

COPY_BYTES = 8 << 20


def cut_from_files(ranges_df: DataFrame) -> int:
    """Remove ``length`` bytes at each ``offset`` from the file at ``path``, and return the number of files.

    Ranges must not overlap, and ``file_bytes`` is the file's size when they were computed. Each file is
    rewritten to a temporary file in the same directory and renamed into place, so it is replaced
    atomically. Files whose size has changed are skipped, which makes task retries idempotent.
    """
    with disposable_scratch(ranges_df.sparkSession):
        ranges_df = materialize(
            ranges_df.select("path", "file_bytes", "offset", "length")
        )
        weights_df = ranges_df.groupBy("path").agg(
            file_task_weight(F.max("file_bytes")).alias("share")
        )
        file_count, min_tasks = weights_df.agg(
            count("*"), ceil(sum_or_zero("share"))
        ).first()
        num_tasks = max(
            min_tasks,
            min(file_count, ranges_df.sparkSession.sparkContext.defaultParallelism),
            1,
        )
        sorted_df = ranges_df.repartition(num_tasks, "path").sortWithinPartitions(
            "path", "offset"
        )
        map_batches(sorted_df, _remove_ranges_from_files, "path string").write.format(
            "noop"
        ).mode("append").save()
    return file_count


def _remove_ranges_from_files(batches: Batches) -> Batches:
    for (location, expected_size), byte_ranges in groupby(
        iter_rows(batches), key=itemgetter("path", "file_bytes")
    ):
        fs, path = locate(location)
        if fs.get_file_info(path).size == expected_size:
            _remove_byte_ranges(location, byte_ranges)
        yield pa.record_batch({"path": [location]})


def _remove_byte_ranges(location: str, byte_ranges: Iterable[dict]) -> None:
    fs, path = locate(location)
    directory, name = posixpath.split(path)
    # Use a deterministic name so that a retry overwrites the temporary file left by a failed attempt.
    temp_path = f"{directory}/.{name}.draft"
    with open_content(location) as source, fs.open_output_stream(
        temp_path, None, COPY_BYTES
    ) as output_stream:
        with wrap_with_codec(output_stream, name, "wb") as target:
            for byte_range in byte_ranges:
                while chunk := source.read(
                    min(byte_range["offset"] - source.tell(), COPY_BYTES)
                ):
                    target.write(chunk)
                source.seek(byte_range["offset"] + byte_range["length"])
            shutil.copyfileobj(source, target, COPY_BYTES)
    # Truncate the .crc file: Hadoop's local file system fails on stale checksums but ignores an empty checksum file.
    checksum_path = f"{directory}/.{name}.crc"
    if fs.get_file_info(checksum_path).is_file:
        fs.open_output_stream(checksum_path).close()
    fs.move(temp_path, path)
