"""File listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths in `directory` that match a glob pattern."""
        matches = self._files.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in matches or [])

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under `path`."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def modified(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path(path)).getModificationTime()

    def remove_own(self, path: str) -> None:
        """Delete a directory recursively. Use only on directories created by the running job."""
        self._files.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str, start: int = 0, limit: int = 2**31 - 1) -> bytes:
        stream = self._files.open(self._path(path))
        try:
            stream.seek(start)
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._files.create(self._path(path))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` can be used as a literal pattern prefix."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
