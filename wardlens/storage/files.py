"""File system utilities for any storage that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

Location = str | os.PathLike

# Always write a `_SUCCESS` marker on commit, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def join_path(folder: Location, *parts: str) -> str:
    """Join path components. Unlike `pathlib`, this preserves a URI's double slash."""
    return posixpath.join(os.fspath(folder), *parts)


def exists(spark: SparkSession, location: Location) -> bool:
    """Return whether a file or folder exists at this location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: Location) -> bool:
    """Return whether an existing location is a folder."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def list_names(spark: SparkSession, folder: Location) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def qualify_path(spark: SparkSession, location: Location) -> str:
    """Return a fully qualified URI that resolves the same way on every executor."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


class TemporaryFolder:
    """A new, uniquely named folder that is deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: Location, prefix: str):
        self.path = join_path(parent, f"{prefix}-{os.urandom(16).hex()}")
        self._file_system, self._made = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


class TrackedTableWriter:
    """Writes tables to new folders and tracks them, so that cleanup deletes only its own output."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: set[str] = set()

    def write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write Parquet to a folder that must not exist yet."""
        writer = df.write.options(**SUCCESS_MARKER_OPTIONS).mode("errorifexists")
        writer.parquet(folder, partitionBy=list(partition_by) or None)
        self._made.add(folder)

    def release(self, folder: str) -> bool:
        """Delete a table or partition created by `write`. Return False for any other folder."""
        is_tracked = folder in self._made or posixpath.dirname(folder) in self._made
        if is_tracked:
            file_system, path = _get_filesystem_and_path(self.spark, folder)
            file_system.delete(path, True)
        return is_tracked


def _get_filesystem_and_path(spark: SparkSession, location: Location):
    path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
