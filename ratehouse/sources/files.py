"""Directory listings and marker files on any Hadoop-compatible file system or object store."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class TemporaryFolder(NamedTuple):
    """A temporary directory owned by this application, with a callback to delete it early."""

    path: str
    remove: Callable[[], None]


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString()

    def _at(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching ``pattern``; empty if the directory is missing."""
        statuses = self._fs.globStatus(self._at(pattern)) or []
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make(self, rel_path: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._fs.mkdirs(self._at(rel_path))

    def make_temporary(self, prefix: str) -> TemporaryFolder:
        """Create a randomly named subdirectory that is deleted when the application exits."""
        name = prefix + uuid4().hex
        self.make(name)
        self._fs.deleteOnExit(self._at(name))

        def remove() -> None:
            self.remove(name)
            self._fs.cancelDeleteOnExit(self._at(name))

        return TemporaryFolder(f"{self.path}/{name}", remove)

    def move(self, src: str, dst: str) -> None:
        """Rename a file or subdirectory. ``dst`` must not already exist."""
        self._fs.mkdirs(self._at(dst).getParent())
        if not self._fs.rename(self._at(src), self._at(dst)):
            raise OSError(f"could not move {self.path}/{src} to {dst}")

    def remove(self, rel_path: str) -> None:
        """Recursively delete a subdirectory created by this application."""
        self._fs.delete(self._at(rel_path), True)

    def size(self, rel_path: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._fs.getContentSummary(self._at(rel_path)).getLength()

    def read_text(self, rel_path: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{rel_path}.{uuid4().hex[:8]}.draft"
        stream = self._fs.create(self._at(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, rel_path)
