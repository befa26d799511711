"""Folder and marker file operations for any file system available to the Spark session.

Jobs overwrite their output through Spark's writers. The only thing this package deletes directly
is a :class:`TempFolder` created by the same job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shoplake.errors import UnsafePathError

SUCCESS_MARKER = "_SUCCESS"


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is a single safe path segment; otherwise raise :class:`UnsafePathError`."""
    if name in ("", ".", "..") or "/" in name:
        raise UnsafePathError(f"{name!r} cannot name a folder")
    return name


class Storage:
    """Thin wrapper around the Hadoop FileSystem API, which PySpark does not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.exists(hadoop_path)

    def matches(self, pattern: str) -> bool:
        """Return whether any file or folder matches the glob ``pattern``."""
        filesystem, hadoop_path = self._resolve(pattern)
        return bool(filesystem.globStatus(hadoop_path))

    def qualify(self, path: str) -> str:
        """Return ``path`` as an absolute path that includes the file system scheme."""
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def require_outside(self, source: str, target: str) -> None:
        """Raise :class:`UnsafePathError` if the output folder ``target`` equals or contains the input ``source``."""
        if f"{self.qualify(source)}/".startswith(
            f"{self.qualify(target).rstrip('/')}/"
        ):
            raise UnsafePathError(
                f"replacing {target} would destroy the input {source}"
            )

    def is_empty(self, folder: str) -> bool:
        """Return whether ``folder`` is missing or empty."""
        filesystem, hadoop_path = self._resolve(folder)
        return (
            not filesystem.exists(hadoop_path)
            or len(filesystem.listStatus(hadoop_path)) == 0
        )

    def names(self, folder: str) -> Iterator[str]:
        """Iterate over the entry names in ``folder``. A missing folder is treated as empty."""
        filesystem, hadoop_path = self._resolve(folder)
        return (
            status.getPath().getName()
            for status in (
                filesystem.listStatus(hadoop_path)
                if filesystem.exists(hadoop_path)
                else ()
            )
        )

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        filesystem, hadoop_path = self._resolve(folder)
        return filesystem.getContentSummary(hadoop_path).getLength()

    def make_folder(self, folder: str) -> None:
        """Create ``folder`` and its parents."""
        filesystem, hadoop_path = self._resolve(folder)
        filesystem.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        filesystem, hadoop_path = self._resolve(source)
        if self.exists(target) or not filesystem.rename(
            hadoop_path, self._path_class(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        filesystem, hadoop_path = self._resolve(path)
        if not filesystem.exists(hadoop_path):
            return ""
        stream = filesystem.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        """Create or overwrite a small text file."""
        filesystem, hadoop_path = self._resolve(path)
        stream = filesystem.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_note(self, path: str, line: str) -> None:
        """Create or overwrite a single-line marker file."""
        self.write_text(path, f"{line}\n")

    def read_note(self, path: str) -> str | None:
        """Return a marker file's line, or None if the file is missing or truncated (no trailing newline)."""
        text = self.read_text(path)
        return text[:-1] if text.endswith("\n") else None

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


class TempFolder:
    """A uniquely named temporary folder under ``parent``, removed on exit when used as a context manager."""

    def __init__(self, storage: Storage, parent: str) -> None:
        self._storage = storage
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        storage.make_folder(self.path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        filesystem, hadoop_path = self._storage._resolve(self.path)
        filesystem.delete(hadoop_path, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()


class TempTable(TempFolder):
    """A temporary folder created by writing ``rows`` as Parquet, overwriting any existing table at ``path``."""

    def __init__(self, storage: Storage, path: str, rows: DataFrame) -> None:
        self._storage = storage
        self.path = path
        rows.write.mode("overwrite").parquet(path)
