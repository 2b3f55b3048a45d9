"""Materialize intermediate tables on shared storage so that results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlens.storage.files import TemporaryFolder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_folders: ContextVar[list[TemporaryFolder]] = ContextVar("temporary_folders")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that all executors can access and that is deleted on application exit."""
    return _create_temporary_folder(spark, purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to a scratch table and read it back.

    Unlike a cache, the table survives executor loss. Downstream queries also get column pruning and
    accurate size statistics for join planning.
    """
    folder = _create_temporary_folder(rows.sparkSession, "stage")
    _temporary_folders.get([]).append(folder)
    return _materialize_as_parquet(rows, folder.path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete all tables that this thread materialized inside the `with` block.

    Repeated work must use this to keep scratch tables from accumulating.
    """
    folders: list[TemporaryFolder] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpointing so that iterative algorithms can truncate their lineage.

    Uses a scratch folder if no checkpoint directory is set.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))


class ScratchWorkspace:
    """Context manager that tracks a multi-step job's scratch tables and deletes them on exit.

    Inside the `with` block, Spark also deletes each step's shuffle files as soon as it finishes, so
    peak disk usage depends on the largest step rather than the sum of all steps. Use `materialize`
    for results that must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: list[tuple[DataFrame, TemporaryFolder]] = []

    def __enter__(self) -> ScratchWorkspace:
        self._cleanup_before = self.spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        self.spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
        return self

    def __exit__(self, *exc_info) -> None:
        self.spark.conf.set(SHUFFLE_CLEANUP_SETTING, self._cleanup_before)
        self.release(*(table for table, _ in self._tables))

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame for the lifetime of this workspace."""
        folder = _create_temporary_folder(self.spark, "step")
        table = _materialize_as_parquet(rows, folder.path)
        self._tables.append((table, folder))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables early. Tables not returned by `store` are ignored."""
        for entry in list(self._tables):
            if any(entry[0] is table for table in tables):
                entry[1].remove()
                self._tables.remove(entry)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_temporary_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_shared_folder(spark), f"wardlens-{purpose}")


def _materialize_as_parquet(rows: DataFrame, folder: str) -> DataFrame:
    path = join_path(folder, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")
