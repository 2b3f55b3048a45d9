"""Persistence for sequence model attributions, which cost far more to compute than to read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlens.explain.sequences import METHODS, step_attributions
from wardlens.explain.summaries import mean_attributions
from wardlens.models.store import ModelStore, SavedModel
from wardlens.operators.columns import union_labelled

IMPORTANCE_COLUMNS = (
    "model string, method string, feature string, n_steps bigint, mean_value double, base double,"
    " mean_phi double, mean_abs_phi double"
)


def store_attributions(
    store: ModelStore,
    model_name: str,
    saved_model: SavedModel,
    load_steps: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Return the stored attributions for both methods, computing them if needed.

    `load_steps` is called only when a method's attributions have to be computed.
    """

    def load_or_compute(method: str) -> DataFrame:
        return store.attributions(
            model_name,
            method,
            saved_model.background,
            lambda: step_attributions(load_steps(), saved_model, method),
            refresh,
        )

    attributions = union_labelled(
        {method: load_or_compute(method) for method in METHODS}, "method"
    )
    return attributions.select(lit(model_name).alias("model"), "*")


def compare_importance(attributions: DataFrame) -> DataFrame:
    """Average attributions by model, method and feature, with schema `IMPORTANCE_COLUMNS`."""
    return mean_attributions(attributions, ["model", "method"]).withColumnRenamed(
        "n", "n_steps"
    )
