"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        return (
            self.exists(name)
            and self._system.getFileStatus(self._at(name)).isDirectory()
        )

    def list(self, name: str) -> list[str]:
        """Return the sorted names of the entries directly under the subfolder ``name``."""
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(name))
        )

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._at(name))
        self._system.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def borrowed(self, prefix: str) -> Iterator[str]:
        """Like :meth:`make_temporary`, but delete the subfolder as soon as the ``with`` block exits."""
        path = self.make_temporary(prefix)
        try:
            yield path
        finally:
            self._system.delete(self._new_path(path), True)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        """Write a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
