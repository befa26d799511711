"""Executor-side file access through Arrow file systems (local, HDFS, S3, GCS)."""

from __future__ import annotations

import bz2
import gzip
import io
import posixpath
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

# Maps file extensions to their compression modules.
COMPRESSION_CODECS = {".gz": gzip, ".bz2": bz2}


def locate(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to an Arrow file system and path."""
    uri_prefix, path = re.fullmatch(
        r"(\w+:(?://[^/]*)?)(/.*)", location, re.DOTALL
    ).groups()
    return FileSystem.from_uri(uri_prefix.replace("s3a:", "s3:") + quote(path))


@contextmanager
def open_content(location: str) -> Iterator[BinaryIO]:
    """Open a file as a decompressed binary stream. For compressed files, only forward seeks are cheap."""
    filesystem, path = locate(location)
    with io.BufferedReader(
        filesystem.open_input_file(path), 1 << 16
    ) as raw_stream, wrap_with_codec(raw_stream, path, "rb") as stream:
        yield stream


def wrap_with_codec(
    stream: BinaryIO, filename: str, mode: str
) -> AbstractContextManager[BinaryIO]:
    """Wrap ``stream`` for reading or writing with the codec for the extension of ``filename``, if any."""
    codec = COMPRESSION_CODECS.get(posixpath.splitext(filename)[1])
    return codec.open(stream, mode) if codec else nullcontext(stream)
