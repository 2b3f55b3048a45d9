"""Conversion of vector columns between Spark and NumPy, one Arrow batch at a time."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_ROWS = 2_048


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model to the executors. Its size depends on its architecture, not the data."""

    class PickleByValue:
        """Use cloudpickle, as a broadcast's plain pickle would need this package on executors."""

        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(PickleByValue())


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches of up to `max_rows`, regardless of the session's Arrow batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length, finite vectors to a matrix."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
    if (lengths != lengths[0]).any() or not np.isfinite(values).all():
        raise ValueError(
            "Model inputs must be vectors of one length, without missing values"
        )
    return values.reshape(len(vectors), -1)


def to_column(values: np.ndarray) -> pa.Array:
    """Convert a 1-D array to a numeric Arrow column, or a 2-D array to a list column."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def extended_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Return the schema of `passthrough_cols`, followed by the fields defined in `added_ddl`."""
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_ddl),
        ]
    )


def extend(
    batch: pa.RecordBatch, output_cols: Sequence[str], new_arrays: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Build a batch of `output_cols`: leading columns from `batch`, followed by `new_arrays`."""
    passthrough = [batch[name] for name in output_cols[: -len(new_arrays)]]
    return pa.record_batch(
        [*passthrough, *map(to_column, new_arrays)], names=list(output_cols)
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence[np.ndarray]],
    added_ddl: str,
    consumed_cols: Sequence[str] = (),
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Add columns computed from the `features` matrix of each batch, without a shuffle.

    Vector columns in `consumed_cols` are passed as additional matrices and dropped from the output.
    """
    schema = extended_schema(
        df, [name for name in df.columns if name not in consumed_cols], added_ddl
    )
    output_cols = schema.names
    input_cols = ["features", *consumed_cols]

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, batch_rows):
            yield extend(
                batch,
                output_cols,
                compute(*(to_matrix(batch[name]) for name in input_cols)),
            )

    return df.mapInArrow(add_columns, schema)
