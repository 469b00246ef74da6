"""File utilities for the file system Spark is configured to use."""

from __future__ import annotations

import uuid
from pathlib import PurePosixPath

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made_here: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the scheme Spark would use."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        return self._system.getFileStatus(self._hadoop_path(self.path)).isFile()

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._system.exists(self._at(name))

    def list(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        directory = self._at(name)
        if not self._system.exists(directory):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(directory)
        )

    def make(self, name: str) -> None:
        """Create a subdirectory, raising ``FileExistsError`` if it already exists."""
        directory = self._at(name)
        if self._system.exists(directory):
            raise FileExistsError(f"{self.path}/{name} exists already")
        self._system.mkdirs(directory)
        self._made_here.add(name)

    def owns(self, name: str) -> bool:
        """Return whether ``name`` is at or under a subdirectory created by this instance."""
        path = PurePosixPath(name)
        return ".." not in path.parts and not self._made_here.isdisjoint(
            map(str, [path, *path.parents])
        )

    def remove_own(self, name: str) -> None:
        """Recursively delete a path this instance :meth:`owns`. Raise ``PermissionError`` for any other path."""
        if not self.owns(name):
            raise PermissionError(f"{self.path}/{name} was not made in this run")
        self._system.delete(self._at(name), True)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} exists already")
