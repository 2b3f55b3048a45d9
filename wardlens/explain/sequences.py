"""Per-step attributions for sequence models, with and without each stay's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    bool_and,
    broadcast,
    coalesce,
    col,
    lit,
    size,
    when,
    zip_with,
)

from wardlens.explain.kernel import KernelExplainer, explain_rows
from wardlens.explain.summaries import (
    explode_attributions,
    with_cumulative_attributions,
)
from wardlens.functions.numbers import array_sum
from wardlens.models.lstm import State
from wardlens.models.scoring import score_prefixes, with_incoming_state
from wardlens.models.store import SavedModel
from wardlens.operators.columns import union_labelled
from wardlens.operators.sequences import SEGMENT
from wardlens.session import get_shuffle_partitions
from wardlens.vocabulary import STAY_KEY

STATELESS, STATEFUL = METHODS = ("stateless", "stateful")

# Tolerances for the additivity check: |actual - expected| <= atol + rtol * |expected|.
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5


def attribution_total() -> Column:
    """Reconstruct the model output as the base value plus the sum of a row's attributions."""
    return col("base") + array_sum(col("phi"))


def explain_steps(
    steps: DataFrame,
    saved_model: SavedModel,
    method: str,
    key: str = STAY_KEY,
    only: Column | None = None,
) -> DataFrame:
    """Explain each step's score in isolation (stateless) or given its incoming state (stateful).

    States are computed in one cheap sequential pass. Rows are then repartitioned by key and step,
    so long stays do not skew the expensive attribution stage. `only` filters the steps to explain;
    excluded steps still update the state.
    """
    if method not in METHODS:
        raise ValueError(f"The method must be one of {METHODS}, not {method!r}")
    model, background = saved_model
    explainer = KernelExplainer(
        model.score_variants, background, sample_in_single_precision=True
    )
    if method == STATEFUL:
        steps = with_incoming_state(steps, model, key)
    if only is not None:
        steps = steps.filter(only)
    repartitioned = steps.drop(SEGMENT).repartition(
        get_shuffle_partitions(steps.sparkSession), key, "step"
    )
    return explain_rows(
        repartitioned, explainer, State._fields if method == STATEFUL else ()
    )


def step_attributions(
    steps: DataFrame, saved_model: SavedModel, method: str, key: str = STAY_KEY
) -> DataFrame:
    """Run `explain_steps` and explode the result to one row per step and feature."""
    explained = explain_steps(steps, saved_model, method, key)
    return explode_attributions(explained, saved_model.model.features, [key, "step"])


def explain_with_both_methods(
    steps: DataFrame,
    saved_model: SavedModel,
    key: str = STAY_KEY,
    only: Column | None = None,
) -> DataFrame:
    """Union the `explain_steps` results of both methods, labelled by a `method` column."""
    explained = {
        method: explain_steps(steps, saved_model, method, key, only)
        for method in METHODS
    }
    return union_labelled(explained, "method")


def compare_methods(explained: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Pivot each step's score and attribution total into `<method>_score` and `<method>_total`."""
    measures = {"score": col("score"), "total": attribution_total()}
    return explained.groupBy(*group_by).agg(
        *(
            F.max(when(col("method") == method, value)).alias(f"{method}_{name}")
            for name, value in measures.items()
            for method in METHODS
        )
    )


def cumulative_attributions_by_step(
    explained: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute running totals of each step's attributions, ordered by descending magnitude.

    `explained` is the output of `explain_with_both_methods`.
    """
    row_key = [STAY_KEY, "method", "step"]
    attributions = explode_attributions(explained, feature_names, [*row_key, "score"])
    return with_cumulative_attributions(
        attributions.select(*row_key, "feature", "value", "base", "score", "phi"),
        row_key,
    )


def to_attribution_deltas(stateful: DataFrame, key: str = STAY_KEY) -> DataFrame:
    """Replace `phi` with its delta from the previous step, and append that step's `phi` sum.

    A self-join on the step number avoids the skew of a window, which would process a whole stay
    in one task. `stateful` is read twice, so it should be materialized.
    """
    previous = stateful.select(
        key, (col("step") + 1).alias("step"), col("phi").alias("_was")
    )
    previous_phi = coalesce("_was", array_repeat(lit(0.0), size("phi")))
    deltas = zip_with("phi", previous_phi, lambda curr, prev: curr - prev)
    return (
        stateful.join(previous, [key, "step"], "left")
        .withColumn("phi", array_append(deltas, array_sum(previous_phi)))
        .drop("_was")
    )


def explain_with_history_term(
    steps: DataFrame, saved_model: SavedModel, key: str = STAY_KEY
) -> DataFrame:
    """Explain each running score as the step's stateless `phi` with a history term appended.

    Stateful attributions sum to the running score, so the term can be derived from that score
    without computing them.
    """
    prefix_scores = score_prefixes(steps, saved_model.model, key, keep_features=True)
    explained = explain_steps(
        prefix_scores.withColumnRenamed("score", "_running"),
        saved_model,
        STATELESS,
        key,
    )
    history_term = col("_running") - col("score")
    updated_columns = {
        "phi": array_append("phi", history_term),
        "score": col("_running"),
    }
    return explained.withColumns(updated_columns).drop("_running")


def check_additivity(
    last_steps: DataFrame, scores: DataFrame, key: str = STAY_KEY
) -> DataFrame:
    """Check, per method, that a stay's last-step attributions sum to its full-sequence score.

    Both inputs are read twice, so they should be materialized.
    """
    score = col("score")
    tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(score)
    checked = (
        last_steps.select(key, "method", "length", attribution_total().alias("total"))
        .join(scores.select(key, "score"), key)
        .withColumn("holds", F.abs(col("total") - score) <= tolerance)
    )
    per_method = checked.groupBy("method").agg(bool_and("holds").alias("holds_for_all"))
    return checked.join(broadcast(per_method), "method").select(
        key, "method", "length", "score", "total", "holds", "holds_for_all"
    )
