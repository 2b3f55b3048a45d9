"""Score every suffix of every stay, starting each from the zero state.

Unlike prefixes, suffixes cannot be scored in one forward pass. Instead, each block of suffixes is
advanced together in a single scan of the stay's steps, vectorized with all other blocks in the
batch. The blocks of a long stay are distributed across tasks.

A block rarely has to run to the end of a long stay. Once the states of its suffixes converge, they
all have the same score as the first suffix of the next block. Only stays that do not converge are
rerun in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    max_by,
    nanvl,
    sequence,
)

from wardlens.models.batches import (
    broadcast_model,
    extend,
    extended_schema,
    slice_batches,
    to_matrix,
)
from wardlens.models.lstm import SAME_STATE, RecurrentModel, State
from wardlens.session import broadcast_if_small, get_shuffle_partitions
from wardlens.storage.scratch import materialize
from wardlens.vocabulary import STAY_KEY


def score_suffixes(
    steps: DataFrame, model: RecurrentModel, key: str = STAY_KEY, block_size: int = 512
) -> DataFrame:
    """Compute the `score` of each stay's last `k` steps, for every `k` up to the stay's length."""
    scored = materialize(_score_blocks(steps, model, key, block_size, stop_early=True))
    completed_suffixes = scored.filter(
        (col("length") > 2 * block_size) & ~isnan("score")
    )
    fill_scores = completed_suffixes.groupBy(key).agg(
        max_by("score", "k").alias("_same")
    )
    filled = scored.join(broadcast_if_small(fill_scores), key, "left")
    filled = filled.withColumn("score", nanvl("score", "_same")).drop("_same")
    unconverged_keys = broadcast_if_small(
        scored.filter(~col("_settled")).select(key).distinct()
    )
    if not unconverged_keys.isEmpty():
        unconverged_steps = steps.join(unconverged_keys, key, "left_semi")
        rescored = _score_blocks(
            unconverged_steps, model, key, block_size, stop_early=False
        )
        filled = filled.join(unconverged_keys, key, "left_anti").unionByName(rescored)
    return filled.drop("_settled")


def _score_blocks(
    steps: DataFrame, model: RecurrentModel, key: str, block_size: int, stop_early: bool
) -> DataFrame:
    """Run each block to the end of the stay, or to the end of the next block if `stop_early`.

    Suffixes that stop early score NaN. They are `_settled` if they converged with the next block.
    """
    model_broadcast = broadcast_model(steps.sparkSession, model)
    passthrough_cols = steps.drop("step", "features").columns
    schema = extended_schema(
        steps, passthrough_cols, "k int, score double, _settled boolean"
    )
    output_cols = schema.names

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_broadcast.value
        carryover = _SuffixStates(
            np.zeros(0, np.int32), np.zeros(0, bool), model.zero_state(0)
        )
        for batch in slice_batches(batches):
            step, length, stop, block = (
                batch[name].to_numpy() for name in ("step", "length", "_stop", "_block")
            )
            position = step - block * block_size
            suffixes, last_rows = _advance_suffixes(
                model, to_matrix(batch["features"]), position, block_size, carryover
            )
            is_finished = (step == stop)[last_rows]
            carryover = suffixes.take(~is_finished)
            output_indices = np.flatnonzero(
                is_finished & (suffixes.places <= block_size)
            )
            representatives = suffixes.stand_ins()[output_indices]
            rows = last_rows[output_indices]
            at_stay_end = stop[rows] == length[rows]
            k = (
                length[rows]
                - block[rows] * block_size
                - suffixes.places[output_indices]
                + 1
            )
            scores = np.where(
                at_stay_end, model.score(suffixes.states.take(representatives)), np.nan
            )
            is_resolved = at_stay_end | (suffixes.places[representatives] > block_size)
            yield extend(
                batch.take(rows), output_cols, [np.int32(k), scores, is_resolved]
            )

    current_block = floor((col("step") - 1) / block_size)
    first_block, stop = lit(0), col("length")
    if stop_early:
        first_block = greatest(first_block, current_block - 1)
        stop = least(stop, (col("_block") + 2) * block_size)
    return (
        steps.withColumn("_block", explode(sequence(first_block, current_block)))
        .withColumn("_stop", stop)
        .repartition(get_shuffle_partitions(steps.sparkSession), key, "_block")
        .sortWithinPartitions(key, "_block", "step")
        .mapInArrow(score_partition, schema)
    )


class _SuffixStates(NamedTuple):
    """Suffix states, ordered by block and then by start position (`places`), longest first.

    Once the states of two adjacent suffixes converge, all their later states match too, so only
    the shorter suffix remains `live`.
    """

    places: np.ndarray
    live: np.ndarray
    states: State

    def take(self, mask: np.ndarray) -> _SuffixStates:
        return _SuffixStates(self.places[mask], self.live[mask], self.states.take(mask))

    def stand_ins(self) -> np.ndarray:
        """Return, for each suffix, the index of the live suffix whose state it shares."""
        return np.flatnonzero(self.live)[np.cumsum(self.live) - self.live]


def _advance_suffixes(
    model: RecurrentModel,
    inputs: np.ndarray,
    position: np.ndarray,
    block_size: int,
    carryover: _SuffixStates,
) -> tuple[_SuffixStates, np.ndarray]:
    """Process a batch, starting a suffix at each of a block's first `block_size` + 1 positions.

    `carryover` holds the suffixes of a block continued from the previous batch. Returns all
    suffixes and the index of the last row in each suffix's block.
    """
    new_rows = np.flatnonzero(position <= block_size + 1)
    start_positions = np.concatenate([carryover.places, position[new_rows]])
    live = np.concatenate([carryover.live, np.ones(len(new_rows), bool)])
    states = State(
        *map(np.concatenate, zip(carryover.states, model.zero_state(len(new_rows))))
    )
    start_rows = np.concatenate([np.zeros(len(carryover.places), int), new_rows])
    boundaries = np.union1d([0, len(position)], np.flatnonzero(position == 1))
    block_ids = np.searchsorted(boundaries, start_rows, "right")
    block_starts = boundaries[block_ids - 1]
    block_ends = boundaries[block_ids]
    for t in range(np.diff(boundaries).max()):
        rows = block_starts + t
        active = np.flatnonzero(live & (start_rows <= rows) & (rows < block_ends))
        next_state = model.advance(inputs[rows[active]], states.take(active))
        states.put(active, next_state)
        max_diffs = np.abs(np.diff(np.hstack(next_state), axis=0)).max(axis=1)
        live[
            active[:-1][(max_diffs <= SAME_STATE) & (np.diff(block_ids[active]) == 0)]
        ] = False
    return _SuffixStates(start_positions, live, states), block_ends - 1
