"""Versioned Parquet tables that stay readable if a job fails mid-write."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from wardlens.session import create_small_dataframe
from wardlens.storage.files import (
    Location,
    TrackedTableWriter,
    join_path,
    exists,
    list_names,
)

log = logging.getLogger(__name__)

VERSION_NAME_PATTERN = re.compile(r"(\d{10})-(full|changes)(?:-batch(\d+))?")


class Version(NamedTuple):
    """A committed write. `batch_id` is its streaming batch ID or cache key hash, if any."""

    path: str
    is_full: bool
    batch_id: int | None


class VersionLog:
    """A log of table writes, each in a new numbered directory so that nothing is overwritten.

    A version is visible only once it has a `_SUCCESS` marker, so partial writes are never read.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = path
        self._own = TrackedTableWriter(spark)

    def finished(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for match in reversed(self._folders()):
            path = join_path(self.path, match[0])
            if exists(self.spark, join_path(path, "_SUCCESS")):
                yield Version(path, match[2] == "full", match[3] and int(match[3]))

    def add(
        self,
        df: DataFrame,
        kind: str,
        batch_id: int | None,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Write the next version. `kind` is `full` for a snapshot or `changes` for a delta."""
        next_number = 1 + max((int(match[1]) for match in self._folders()), default=0)
        name = f"{next_number:010d}-{kind}" + (
            "" if batch_id is None else f"-batch{batch_id}"
        )
        version = Version(join_path(self.path, name), kind == "full", batch_id)
        self._own.write(df, version.path, partition_by)
        return version

    def release(self, paths: Iterable[str]) -> list[str]:
        """Delete the given versions or subdirectories if `add` wrote them; return the rest."""
        return [path for path in paths if not self._own.release(path)]

    def _folders(self) -> list[re.Match]:
        matches = map(VERSION_NAME_PATTERN.fullmatch, list_names(self.spark, self.path))
        return [match for match in matches if match]


class VersionedTable:
    """A single-writer, merge-on-read table backed by a `VersionLog`.

    An upsert writes only the changed rows, and readers take the latest row per key. Files are
    sorted by the keys, so a filter on the first key can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        keys: Sequence[str] = (),
        schema: str | None = None,
        compact_after: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.compact_after = compact_after
        self._versions = VersionLog(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether the latest version has this batch ID, as on a replay after a restart."""
        latest = next(self._versions.finished(), None)
        return latest is not None and latest.batch_id == batch_id

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes.

        If a schema is set, a table with no committed versions reads as empty.
        """
        versions = self._live_versions()
        base = self._read(versions[-1:])
        if len(versions) <= 1:
            return base
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("_file"))
        changes = (
            self._read(versions[:-1])
            .withColumn("_file", col("_metadata.file_path"))
            .withColumn("_age", row_number().over(newest_first))
        )
        unchanged = base.join(changes, self.keys, "left_anti").select(base.columns)
        return unchanged.unionByName(
            changes.filter(col("_age") == 1).select(base.columns)
        )

    def all_writes(self) -> DataFrame:
        """Read all live versions without a shuffle. Equivalent to `read` for insert-only tables."""
        return self._read(self._live_versions())

    def read_or_build(
        self,
        build: Callable[[], DataFrame],
        refresh: bool = False,
        cache_key: str | None = None,
    ) -> DataFrame:
        """Read the table, calling `build` first if it does not exist or `refresh` is set.

        `cache_key` identifies the build inputs; a table stored under a different key is rebuilt.
        """
        key_hash = cache_key and int.from_bytes(
            hashlib.sha256(cache_key.encode()).digest()[:8]
        )
        if refresh or not (self.holds_batch(key_hash) if cache_key else self.exists()):
            self.replace(build(), key_hash)
        else:
            log.info("Reusing %s", self.path)
        return self.read()

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the contents of the table with `df`."""
        self._write(df, "full", batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Intended for append-only tables that are read with `all_writes`."""
        self._write(df, "changes", batch_id)

    def release_superseded(self) -> list[str]:
        """Delete superseded versions written by this instance, and return those from earlier runs.

        This invalidates any DataFrame that was read from a deleted version.
        """
        versions = list(self._versions.finished())
        return self._versions.release(
            old.path for old in versions[len(self._live_versions()) :]
        )

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Update rows with existing keys and insert the rest. Keys must be unique in `changes`."""
        versions = self._live_versions()
        if len(versions) > self.compact_after:
            self.replace(self.read(), versions[0].batch_id)
        self._write(changes, "changes" if versions else "full", batch_id)

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        if versions:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*(version.path for version in versions))
        if self.schema:
            return create_small_dataframe(self.spark, [], self.schema)
        raise FileNotFoundError(f"No finished table at {self.path}")

    def _write(self, df: DataFrame, kind: str, batch_id: int | None) -> None:
        df = df.sortWithinPartitions(*self.keys) if self.keys else df
        self._versions.add(df, kind, batch_id)

    def _live_versions(self) -> list[Version]:
        """Return the committed versions, newest first, ending with the latest full snapshot."""
        versions = []
        for version in self._versions.finished():
            versions.append(version)
            if version.is_full:
                break
        return versions
