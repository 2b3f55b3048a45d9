"""Spark task utilities for per-worker model caching, memory release and shared storage I/O."""

from __future__ import annotations

import pickle
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession


class WorkerCachedValue[Value]:
    """A value that is built once per Python worker and cached across tasks.

    `build` and everything it references are broadcast, so their size must be bounded.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Value]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Value:
        """Return this worker's cached value, building it on first access."""
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
        return cache["value"]


def release_memory() -> None:
    """Release unused Arrow memory to the OS; reused workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(
    func: Callable[..., Iterator], *args
) -> Callable[[Iterator], Iterator]:
    """Bind `args` like `partial`, releasing unused memory before each batch and at the end."""

    def iter_with_release(batches: Iterator) -> Iterator:
        for batch in batches:
            release_memory()
            yield batch

    def wrapper(batches: Iterator) -> Iterator:
        yield from func(*args, iter_with_release(batches))
        release_memory()

    return wrapper


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file on local or shared disk, HDFS or an object store for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def publish_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `uri` on success.

    This prevents readers from seeing a partial file if the task fails mid-write.
    """
    file_system, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    temp_path = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}")
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
