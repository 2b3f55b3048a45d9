"""Score a DataFrame of steps with a sequence model."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from wardlens.models.batches import extend
from wardlens.models.lstm import RecurrentModel
from wardlens.models.scan import STATE_SCHEMA, ScannedBatch, score_run_ends, scan
from wardlens.models.segments import with_segment_states
from wardlens.operators.sequences import SEGMENT
from wardlens.vocabulary import STAY_KEY


def score_each_step(
    steps: DataFrame, model: RecurrentModel, key: str = STAY_KEY
) -> DataFrame:
    """Score each step in isolation (`stateless_score`) and with its history (`stateful_score`)."""

    def compute_scores(
        scanned: ScannedBatch, model: RecurrentModel
    ) -> Sequence[np.ndarray]:
        single_step_states = model.advance(
            scanned.inputs, model.zero_state(len(scanned.inputs))
        )
        return model.score(single_step_states), model.score(scanned.after)

    added_schema = "stateless_score double, stateful_score double"
    return _with_step_outputs(steps, model, key, compute_scores, added_schema)


def score_prefixes(
    steps: DataFrame,
    model: RecurrentModel,
    key: str = STAY_KEY,
    keep_features: bool = False,
) -> DataFrame:
    """Add the running `score` after each step. One pass scores every prefix of every stay."""

    def compute_scores(
        scanned: ScannedBatch, model: RecurrentModel
    ) -> Sequence[np.ndarray]:
        return [model.score(scanned.after)]

    return _with_step_outputs(
        steps, model, key, compute_scores, "score double", keep_features
    )


def with_incoming_state(
    steps: DataFrame, model: RecurrentModel, key: str = STAY_KEY
) -> DataFrame:
    """Add the state (`h`, `c`) before each step, so that steps can be processed independently."""

    def get_incoming_states(
        scanned: ScannedBatch, _: RecurrentModel
    ) -> Sequence[np.ndarray]:
        incoming_states = scanned.after.take(np.arange(len(scanned.inputs)) - 1)
        incoming_states.put(scanned.starts, scanned.opening)
        return incoming_states

    return _with_step_outputs(
        steps, model, key, get_incoming_states, STATE_SCHEMA, keep_features=True
    )


def score_stays(
    steps: DataFrame,
    model: RecurrentModel,
    key: str = STAY_KEY,
    keep_state: bool = False,
) -> DataFrame:
    """Return each stay's last step with its final `score`, plus `h` and `c` if `keep_state`.

    If a stay's first step has non-null `h` and `c` columns, the stay resumes from that state.
    """
    initialized_steps = with_segment_states(steps, model, key)
    run_ends = score_run_ends(initialized_steps, model, key, keep_state)
    if SEGMENT not in initialized_steps.columns:
        return run_ends
    reverse_rank = row_number().over(Window.partitionBy(key).orderBy(desc("step")))
    return (
        run_ends.withColumn("_from_last", reverse_rank)
        .filter("_from_last = 1")
        .drop("_from_last")
    )


def _with_step_outputs(
    steps: DataFrame,
    model: RecurrentModel,
    key: str,
    compute: Callable[[ScannedBatch, RecurrentModel], Sequence[np.ndarray]],
    added_schema: str,
    keep_features: bool = False,
) -> DataFrame:
    def emit(
        batches: Iterable[ScannedBatch], model: RecurrentModel, output_cols: list[str]
    ):
        return (
            extend(scanned.batch, output_cols, compute(scanned, model))
            for scanned in batches
        )

    dropped_cols = [] if keep_features else ["features"]
    return scan(
        with_segment_states(steps, model, key),
        model,
        key,
        emit,
        added_schema,
        dropped_cols,
    )
