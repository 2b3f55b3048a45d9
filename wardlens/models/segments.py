"""Parallelize very long stays across tasks, although each step depends on all previous steps.

Uses fixed-point iteration: each segment is run from a guessed state, then rerun from the previous
segment's final state. Once a pass leaves all final states unchanged, they are consistent from step
1 onwards and therefore correct. Two passes suffice if the effect of a wrong initial state decays
within one segment. Stays that do not converge are run sequentially; the rest remain segmented.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    struct,
    when,
    zip_with,
)

from wardlens.models.lstm import SAME_STATE, RecurrentModel, State
from wardlens.models.scan import score_run_ends
from wardlens.operators.sequences import SEGMENT
from wardlens.session import broadcast_if_small
from wardlens.storage.scratch import materialize

MAX_PASSES = 4


def with_segment_states(steps: DataFrame, model: RecurrentModel, key: str) -> DataFrame:
    """Set `h` and `c` on each segment's first step, merging the segments of unconverged stays."""
    if SEGMENT not in steps.columns:
        return steps
    null_state = lit(None).cast("array<double>")
    steps = steps.withColumns(
        {name: null_state for name in State._fields if name not in steps.columns}
    )
    steps = materialize(steps)
    segmented_keys = broadcast_if_small(
        steps.filter(_is_continuation_start()).select(key).distinct()
    )
    segmented_steps = steps.join(segmented_keys, key, "left_semi")

    def compute_end_states(initialized_steps: DataFrame) -> DataFrame:
        run_ends = score_run_ends(initialized_steps, model, key, keep_state=True)
        next_step = (col("step") + 1).alias("step")
        return materialize(
            run_ends.select(key, next_step, struct(*State._fields).alias("_state"))
        )

    def with_initial_states(df: DataFrame, end_states: DataFrame) -> DataFrame:
        return _fill_states(df.join(end_states, [key, "step"], "left")).select(
            steps.columns
        )

    zero_vectors = (
        array_repeat(lit(0.0), vector.size).alias(name)
        for name, vector in model.zero_state(1)._asdict().items()
    )
    initial_guess = when(_is_continuation_start(), struct(*zero_vectors))
    end_states = compute_end_states(
        _fill_states(segmented_steps.withColumn("_state", initial_guess))
    )
    for _ in range(MAX_PASSES - 1):
        previous_states, end_states = end_states, compute_end_states(
            with_initial_states(segmented_steps, end_states)
        )
        unconverged_keys = broadcast_if_small(
            _find_unconverged_keys(previous_states, end_states, key)
        )
        if unconverged_keys.isEmpty():
            return with_initial_states(steps, end_states)
    unsegmented_steps = steps.join(unconverged_keys, key, "left_semi").withColumn(
        SEGMENT, lit(1)
    )
    return with_initial_states(
        steps.join(unconverged_keys, key, "left_anti"), end_states
    ).unionByName(unsegmented_steps)


def _is_continuation_start() -> Column:
    return (col("step") == col(SEGMENT)) & (col("step") > 1)


def _fill_states(steps: DataFrame) -> DataFrame:
    state_cols = {name: coalesce(name, f"_state.{name}") for name in State._fields}
    return steps.withColumns(state_cols).drop("_state")


def _find_unconverged_keys(
    previous_states: DataFrame, current_states: DataFrame, key: str
) -> DataFrame:
    joined = current_states.join(
        previous_states.withColumnRenamed("_state", "_was"), [key, "step"]
    )
    current_vector, previous_vector = (
        concat(f"{state}.h", f"{state}.c") for state in ("_state", "_was")
    )
    max_diff = array_max(
        zip_with(current_vector, previous_vector, lambda a, b: F.abs(a - b))
    )
    return joined.filter(max_diff > SAME_STATE).select(key).distinct()
