"""Stream sorted steps through a sequence model.

Each task reads its steps as a stream of batches, advances all stays in a batch together, and
carries one state over to the next batch, so memory use does not grow with the length of a stay.

A run is a stay, or one segment of a stay, that is processed sequentially. It starts at step 1 from
the zero state, or at a later step whose optional `h` and `c` columns hold the state to resume from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag

from wardlens.models.batches import (
    broadcast_model,
    extend,
    extended_schema,
    slice_batches,
    to_matrix,
)
from wardlens.models.lstm import RecurrentModel, State
from wardlens.operators.sequences import SEGMENT
from wardlens.session import get_shuffle_partitions

STATE_SCHEMA = "h array<double>, c array<double>"


class ScannedBatch(NamedTuple):
    """A batch with its run boundaries, each run's initial state and the state after each step."""

    batch: pa.RecordBatch
    inputs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    opening: State
    after: State
    continues_last_batch: bool


EmitFn = Callable[
    [Iterable[ScannedBatch], RecurrentModel, list[str]], Iterator[pa.RecordBatch]
]


def scan(
    steps: DataFrame,
    model: RecurrentModel,
    key: str,
    emit: EmitFn,
    added_schema: str,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Run the model over the steps. `emit` outputs the retained columns plus `added_schema`."""
    model_broadcast = broadcast_model(steps.sparkSession, model)
    schema = extended_schema(
        steps, steps.drop(SEGMENT, *State._fields, *dropped).columns, added_schema
    )
    output_cols = schema.names

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return emit(
            _scan_batches(batches, model_broadcast.value),
            model_broadcast.value,
            output_cols,
        )

    run_keys = [key]
    if SEGMENT in steps.columns:
        run_keys = [key, SEGMENT]
        steps = steps.repartition(get_shuffle_partitions(steps.sparkSession), *run_keys)
    # The window forces Spark to keep each run in one partition. A bare `repartition` after a join
    # on the same key does not: it is optimized away, and a skewed join may then be split.
    previous_step = lag("step").over(Window.partitionBy(*run_keys).orderBy("step"))
    sorted_steps = steps.withColumn("_previous", previous_step).sortWithinPartitions(
        *run_keys, "step"
    )
    return sorted_steps.mapInArrow(scan_partition, schema)


def score_run_ends(
    steps: DataFrame, model: RecurrentModel, key: str, keep_state: bool
) -> DataFrame:
    """Return the last step of each run with its `score`, plus `h` and `c` if `keep_state`."""

    def emit(
        batches: Iterable[ScannedBatch], model: RecurrentModel, output_cols: list[str]
    ):
        pending = []
        for scanned in batches:
            if not scanned.continues_last_batch:
                yield from pending
            final_state = scanned.after.take(scanned.ends - 1)
            outputs = [model.score(final_state), *(final_state if keep_state else ())]
            last_steps = extend(
                scanned.batch.take(scanned.ends - 1), output_cols, outputs
            )
            yield last_steps.slice(0, len(last_steps) - 1)
            pending = [last_steps.slice(len(last_steps) - 1)]
        yield from pending

    added_schema = f"score double, {STATE_SCHEMA}" if keep_state else "score double"
    return scan(steps, model, key, emit, added_schema, dropped=["features"])


def _scan_batches(
    batches: Iterable[pa.RecordBatch], model: RecurrentModel
) -> Iterator[ScannedBatch]:
    carry_state = None
    for batch in slice_batches(batches):
        step = batch["step"].to_numpy()
        previous_step = batch["_previous"].fill_null(0).to_numpy()
        resume_rows = _rows_with_state(batch)
        if (
            previous_step[resume_rows].any()
            or np.delete(step != previous_step + 1, resume_rows).any()
        ):
            raise ValueError(
                "A stay's steps must run without gaps, from 1 or from a given state"
            )

        starts = np.union1d(0, np.flatnonzero(previous_step == 0))
        ends = np.append(starts[1:], len(step))
        initial_state = model.zero_state(len(starts))
        is_continuation = previous_step[0] != 0
        if is_continuation:
            initial_state.put(slice(1), carry_state)
        if resume_rows.size:
            resume_state = State(
                *(to_matrix(batch[name].take(resume_rows)) for name in State._fields)
            )
            initial_state.put(np.searchsorted(starts, resume_rows), resume_state)

        inputs = to_matrix(batch["features"])
        output_states = model.unroll(inputs, ends - starts, initial_state)
        yield ScannedBatch(
            batch, inputs, starts, ends, initial_state, output_states, is_continuation
        )
        carry_state = output_states.take(slice(-1, None))


def _rows_with_state(batch: pa.RecordBatch) -> np.ndarray:
    has_state_column = "h" in batch.schema.names
    return np.flatnonzero(
        batch["h"].is_valid().to_numpy(zero_copy_only=False) if has_state_column else []
    )
