"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A path such as ``hdfs:///shop/model``, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Concatenate in the JVM, because fetching entries individually costs three Py4J calls each.
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file atomically by writing a staging file and renaming it."""
        staging_file = Location(self.spark, f"{self.path}.pending")
        staging_file.overwrite_text(text)
        staging_file._rename_to(self)

    def overwrite_text(self, text: str) -> None:
        """Overwrite this file in place. Concurrent readers may see a partial write."""
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def add_once(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Atomically create the subfolder ``name`` using ``write_fn(path)``, unless it exists."""
        if (self / name).exists():
            return
        staging_dir = ManagedFolder(self, f".pending-{uuid.uuid4().hex}")
        try:
            write_fn((staging_dir / name).path)
            (staging_dir / name)._rename_to(self / name)
        finally:
            staging_dir.remove()

    def _rename_to(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not create {target.path}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Location):
    """A folder created and owned by this object. Only owned folders can be deleted."""

    def __init__(self, parent: Location, name: str) -> None:
        super().__init__(parent.spark, (parent / name).path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
