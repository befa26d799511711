"""Streaming reads and writes of whole files from Spark tasks, on storage shared by all executors."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from shoplake.errors import UnsafePathError
from shoplake.sources.storage import Storage
from shoplake.sources.task_storage import locate


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must be new or empty, and return its fully qualified path."""
    storage = Storage(spark)
    if not storage.is_empty(folder):
        raise UnsafePathError(f"{folder} is not empty")
    storage.make_folder(folder)
    return storage.qualify(folder)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the ``path`` of each file under ``folder`` whose name matches ``pattern``, partitioned by file size."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def open_file(location: str) -> io.BufferedReader:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, path = locate(location)
    return io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), 1 << 20
    )


@contextmanager
def publish_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to ``name`` on success.

    A failed task leaves no partial file visible to readers, and a retried task overwrites its own output.
    """
    filesystem, path = locate(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")
