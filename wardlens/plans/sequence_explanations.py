"""Compute daily stateful and stateless feature attributions for a saved sequence model.

`model` is a name in the `sequence_models` input table, or the path to a model saved by a study.
"""

from __future__ import annotations

import posixpath
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.explain import summaries
from wardlens.explain.background import cluster_features
from wardlens.explain.sequences import (
    METHODS,
    STATEFUL,
    STATELESS,
    to_attribution_deltas,
    check_additivity,
    compare_methods,
    explain_with_both_methods,
    explain_steps,
    explain_with_history_term,
    cumulative_attributions_by_step,
    step_attributions,
)
from wardlens.explain.stored import compare_importance, store_attributions
from wardlens.models.scoring import score_stays
from wardlens.models.store import find_sequence_model
from wardlens.operators.sequences import vector_to_columns, is_last_step
from wardlens.operators.splits import held_out
from wardlens.plans.datasets import (
    MORTALITY_MODEL,
    Registry,
    load_addition_steps,
    model_store,
    load_registry_model,
)
from wardlens.session import create_small_dataframe
from wardlens.sources.outputs import OutputFolder
from wardlens.sources.tables import read_table
from wardlens.storage.files import Location
from wardlens.storage.scratch import materialize
from wardlens.vocabulary import ADDITION_FEATURES, REGISTRY_FEATURES, STAY_KEY

STEP_KEY = (STAY_KEY, "step")


def background_summary(
    spark: SparkSession,
    input_dir: Location,
    points: int = 10,
    model: str = MORTALITY_MODEL,
) -> DataFrame:
    """Summarize registry test days as weighted k-means centroids and compute their base value."""
    lstm = load_registry_model(spark, input_dir, model).model
    clusters = cluster_features(
        Registry(spark, input_dir).test_steps, len(lstm.features), points
    )
    centroids, weights = clusters.background
    scores = lstm.score(lstm.advance(centroids, lstm.zero_state(len(centroids))))
    columns = (centroids, clusters.sizes, weights, clusters.costs, scores)
    total_steps = int(clusters.sizes.sum())
    base_value = float(weights @ scores)
    return create_small_dataframe(
        spark,
        (
            (cluster_id, centroid, size, total_steps, weight, cost, score, base_value)
            for cluster_id, (centroid, size, weight, cost, score) in enumerate(
                zip(*columns, strict=True)
            )
        ),
        "cluster int, centre array<double>, n_steps bigint, total_steps bigint, weight double,"
        " cost double, score double, base double",
    )


def stateless_shap(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Compute Shapley values for each test day's risk score, ignoring earlier days."""
    saved_model = load_registry_model(spark, input_dir, model)
    return step_attributions(
        Registry(spark, input_dir).test_steps, saved_model, STATELESS
    )


def stateful_shap(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Compute Shapley values for each test day's risk score, given the stay's observed history."""
    saved_model = load_registry_model(spark, input_dir, model)
    return step_attributions(
        Registry(spark, input_dir).test_steps, saved_model, STATEFUL
    )


def attribution_store(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    model_name: str = MORTALITY_MODEL,
    refresh: bool = False,
) -> DataFrame:
    """Store both methods' attributions, or reload completed ones, and compare feature importance.

    `model_name` is looked up first among the models saved by studies in the output folder.
    """
    store = model_store(OutputFolder(spark, output_dir))
    saved_model = load_registry_model(spark, input_dir, model_name, store)
    name = posixpath.basename(model_name.rstrip("/"))
    registry = Registry(spark, input_dir)
    if "/" in model_name and not store.keeps(model_name):
        # Add a checksum so external and stored models with the same name do not share results.
        name = f"{name}-{zlib.crc32(saved_model.model.weights.kernel.tobytes()):08x}"
    attributions = store_attributions(
        store, name, saved_model, lambda: registry.test_steps, refresh
    )
    return compare_importance(attributions)


def sequence_attribution_summary(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Summarize each feature's attribution distribution by feature value, for both methods."""
    attributions = summaries.explode_attributions(
        _compute_test_attributions(spark, input_dir, model),
        REGISTRY_FEATURES,
        ["method"],
    )
    return summaries.attribution_distribution_by_value(
        attributions, ["method", "feature"]
    ).withColumnRenamed("n", "n_steps")


def sequence_dependence_table(
    spark: SparkSession,
    input_dir: Location,
    feature: str = "age",
    partner: str | None = None,
    model: str = MORTALITY_MODEL,
) -> DataFrame:
    """Return one feature's value and attribution for every test day, for both methods."""
    attributions = _compute_test_attributions(spark, input_dir, model)
    key_columns = ["method", *STEP_KEY]
    return summaries.feature_dependence(
        attributions, REGISTRY_FEATURES, [(feature, partner)], key_columns
    )


def sequence_strongest_interactor(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Find the feature that best explains variation in each feature's attributions, per method."""
    return summaries.find_strongest_interactions(
        _compute_test_attributions(spark, input_dir, model),
        REGISTRY_FEATURES,
        ["method"],
    )


def risk_trajectory(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    length_rank: int = 2,
    model: str = MORTALITY_MODEL,
) -> DataFrame:
    """Compare a long test stay's stateless and stateful risk curves with their reconstructions.

    Writes the attributions used to reconstruct the curves.
    """
    saved_model = load_registry_model(spark, input_dir, model)
    attributions = explain_with_both_methods(
        Registry(spark, input_dir).long_test_stay(length_rank), saved_model
    )
    saved_attributions = OutputFolder(spark, output_dir).write_table(
        "trajectory_attributions", attributions
    )
    return compare_methods(saved_attributions, [*STEP_KEY, "day", "death"])


def local_explanation(
    spark: SparkSession,
    input_dir: Location,
    length_rank: int = 18,
    model: str = MORTALITY_MODEL,
) -> DataFrame:
    """Return daily feature attributions for one test stay, ordered by magnitude.

    The attributions accumulate from the base value to the risk score.
    """
    saved_model = load_registry_model(spark, input_dir, model)
    attributions = explain_with_both_methods(
        Registry(spark, input_dir).long_test_stay(length_rank), saved_model
    )
    return cumulative_attributions_by_step(attributions, REGISTRY_FEATURES)


def local_accuracy_audit(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    model: str = MORTALITY_MODEL,
) -> DataFrame:
    """Check whether each method's last-day attributions sum to a test stay's full-sequence score.

    Writes the audited attributions.
    """
    saved_model = load_registry_model(spark, input_dir, model)
    steps = materialize(Registry(spark, input_dir).test_steps)
    attributions = explain_with_both_methods(steps, saved_model, only=is_last_step())
    saved_attributions = OutputFolder(spark, output_dir).write_table(
        "last_step_attributions", attributions
    )
    return check_additivity(
        saved_attributions, materialize(score_stays(steps, saved_model.model))
    )


def attribution_deltas(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Compute each feature's day-over-day change in stateful attribution, and the `carry` term."""
    saved_model = load_registry_model(spark, input_dir, model)
    stateful = materialize(
        explain_steps(Registry(spark, input_dir).test_steps, saved_model, STATEFUL)
    )
    return summaries.explode_attributions(
        to_attribution_deltas(stateful), (*REGISTRY_FEATURES, "carry"), STEP_KEY
    )


def history_offset(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Decompose the stateful risk score into stateless attributions plus a `history` term."""
    saved_model = load_registry_model(spark, input_dir, model)
    attributions = explain_with_history_term(
        Registry(spark, input_dir).test_steps, saved_model
    )
    return summaries.explode_attributions(
        attributions, (*REGISTRY_FEATURES, "history"), STEP_KEY
    )


def addition_attributions(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Compute exact stateless, stateful, delta and history attributions for the addition model."""
    models = read_table(spark, input_dir, "sequence_models")
    saved_model = find_sequence_model(models, "adder", ADDITION_FEATURES)
    step_key = ["seq_id", "step"]
    steps = (
        load_addition_steps(spark, input_dir)
        .filter(held_out())
        .select(*step_key, "features")
    )
    attributions = materialize(
        explain_with_both_methods(steps, saved_model, key="seq_id")
    )
    stateless, stateful = (
        attributions.filter(col("method") == method) for method in METHODS
    )

    def select_method_columns(df: DataFrame, method: str) -> DataFrame:
        scored = df.select(*step_key, col("score").alias(f"{method}_score"), "phi")
        return vector_to_columns(
            scored, [f"{method}_{name}" for name in ADDITION_FEATURES], "phi"
        )

    deltas = vector_to_columns(
        to_attribution_deltas(stateful, "seq_id"),
        ["delta_digit", "delta_one", "carry"],
        "phi",
    )
    return (
        deltas.join(select_method_columns(stateless, STATELESS), step_key)
        .join(select_method_columns(stateful, STATEFUL), step_key)
        .select(
            *step_key,
            col("features")[0].cast("int").alias("digit"),
            "base",
            *(f"{method}_score" for method in METHODS),
            *(f"{method}_{name}" for method in METHODS for name in ADDITION_FEATURES),
            "delta_digit",
            "carry",
            (col("stateful_score") - col("stateless_score")).alias("history"),
        )
    )


def _compute_test_attributions(
    spark: SparkSession, input_dir: Location, model: str
) -> DataFrame:
    saved_model = load_registry_model(spark, input_dir, model)
    return materialize(
        explain_with_both_methods(Registry(spark, input_dir).test_steps, saved_model)
    )
