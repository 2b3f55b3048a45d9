"""Spark session setup, partition sizing and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share most of their generated code, which is slow to warm up again once evicted.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. Results do not depend on any of the settings."""
    builder = SparkSession.builder.appName("wardlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return a partition count for small, compute-heavy data that AQE would otherwise coalesce."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def choose_partition_count(
    spark: SparkSession,
    n_rows: int,
    min_rows: int,
    max_rows: int,
    concurrent_jobs: int = 1,
) -> int:
    """Choose a partition count: one per core, subject to the bounds on rows per partition.

    The available cores are divided evenly among `concurrent_jobs` jobs.
    """
    target_partitions = min(
        spark.sparkContext.defaultParallelism // concurrent_jobs, n_rows // min_rows
    )
    return max(1, target_partitions, math.ceil(n_rows / max_rows))


def round_up_to_core_multiple(spark: SparkSession, n_tasks: int) -> int:
    """Round `n_tasks` up to a multiple of the core count, if there are more tasks than cores.

    This avoids idle cores in the last wave of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    return n_tasks if n_tasks <= cores else cores * math.ceil(n_tasks / cores)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Eagerly evaluate a join input and broadcast it if it has at most `max_rows` rows.

    Larger inputs are returned unchanged for a shuffle join.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if len(arrow_table) > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, with size statistics available to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
