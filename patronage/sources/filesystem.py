"""Paths on any file system the Spark session is configured for: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path wrapper with the file system operations needed to publish a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._path}/{child}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know the session's default file system."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. Raises ``FileExistsError`` if the path exists."""
        if self.exists():
            raise FileExistsError(self._path)
        self.make_folder()
        self._files.deleteOnExit(self._hadoop_path)

    @contextmanager
    def temporary_folder(self) -> Iterator[SharedPath]:
        """Create a folder that is deleted when the block exits. Raises ``FileExistsError`` if the path exists."""
        self.make_temporary_folder()
        try:
            yield self
        finally:
            self._files.delete(self._hadoop_path, True)
            self._files.cancelDeleteOnExit(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = SharedPath(self.spark, f"{self._path}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path._hadoop_path, self._hadoop_path):
            raise OSError(f"Could not create {self._path}")
