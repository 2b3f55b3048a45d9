"""Scoring and SHAP reports for saved boosted tree models, always using their training window.

The model defaults to the `boosted_trees` input table, which uses the last two days of each stay.
Set `model` to the path of a model saved by a study to use that instead. Set `cohort` to the path of
a stored cohort to skip reading the raw exports.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from wardlens.explain import summaries
from wardlens.explain.trees import (
    explain_trees,
    explode_interactions,
    pair_dependence,
    unordered_pairs,
)
from wardlens.models.trees import TreeEnsemble, score_with_trees
from wardlens.operators.columns import move_columns_first
from wardlens.operators.metrics import class_report, with_prediction
from wardlens.plans.datasets import Hospital, load_tree_model
from wardlens.session import get_shuffle_partitions
from wardlens.storage.files import Location
from wardlens.storage.scratch import materialize
from wardlens.vocabulary import HOSPITAL_FEATURES, STAY_KEY

DEPENDENCE_PAIRS = (("hr_day1", "age_day1"), ("sao2_day1", "hr_day1"))
INTERACTION_PAIRS = (
    ("creatinine_day2", "hco3_day2"),
    ("age_day1", "weight_kg_day1"),
    ("platelet_count_day1", "hco3_day1"),
)


def score_windows(
    spark: SparkSession,
    input_dir: Location,
    model: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """Return the log-odds, risk score and predicted class for each stay with a complete window."""
    tree_model = load_tree_model(spark, input_dir, model)
    windows = tree_model.windows(Hospital(spark, input_dir, cohort=cohort).steps)
    return with_prediction(
        score_with_trees(windows, tree_model.ensemble).drop("features")
    )


def classification_report(
    spark: SparkSession,
    input_dir: Location,
    model: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """Return precision, recall and F1 per class and split, with macro and weighted averages."""
    return class_report(score_windows(spark, input_dir, model, cohort))


def tree_shap(
    spark: SparkSession,
    input_dir: Location,
    model: str | None = None,
    cohort: Location | None = None,
    anchor: str | None = None,
    n_days: int | None = None,
) -> DataFrame:
    """Compute the exact SHAP value of each feature for each test prediction, in log-odds.

    Raises an error if `anchor` or `n_days` is given and does not match the model's window.
    """
    windows, ensemble = _load_test_windows(
        spark, input_dir, model, cohort, anchor, n_days
    )
    return summaries.explode_attributions(
        explain_trees(windows, ensemble), ensemble.inputs, [STAY_KEY]
    )


def tree_interactions(
    spark: SparkSession,
    input_dir: Location,
    model: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """Decompose each test prediction into main effects and all pairwise feature interactions."""
    windows, ensemble = _load_test_windows(spark, input_dir, model, cohort)
    return explode_interactions(
        windows, ensemble, list(product(ensemble.inputs, repeat=2)), [STAY_KEY]
    )


def feature_importance(
    spark: SparkSession,
    input_dir: Location,
    top: int = 23,
    model: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """Return the top features, ranked by mean absolute SHAP value on the test set."""
    ranked = summaries.rank_features(tree_shap(spark, input_dir, model, cohort), top)
    return ranked.withColumnRenamed("n", "n_stays")


def attribution_summary(
    spark: SparkSession,
    input_dir: Location,
    model: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """Summarise the distribution of each feature's SHAP values, binned by feature value."""
    attributions = materialize(tree_shap(spark, input_dir, model, cohort))
    return summaries.attribution_distribution_by_value(attributions).withColumnRenamed(
        "n", "n_stays"
    )


def dependence_table(
    spark: SparkSession,
    input_dir: Location,
    pairs: Sequence[tuple[str, str | None]] = DEPENDENCE_PAIRS,
    model: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """Return feature values and their SHAP values, optionally with a second feature's values."""
    windows, ensemble = _load_test_windows(spark, input_dir, model, cohort)
    return summaries.feature_dependence(
        explain_trees(windows, ensemble), ensemble.inputs, pairs, [STAY_KEY]
    )


def strongest_interactor(
    spark: SparkSession,
    input_dir: Location,
    model: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """For each feature, find the other feature that best explains variation in its SHAP values."""
    windows, ensemble = _load_test_windows(spark, input_dir, model, cohort)
    attributions = materialize(explain_trees(windows, ensemble))
    return summaries.find_strongest_interactions(attributions, ensemble.inputs)


def interaction_effects(
    spark: SparkSession,
    input_dir: Location,
    model: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """Summarise main effects and pairwise interactions over test stays to find the strongest."""
    windows, ensemble = _load_test_windows(spark, input_dir, model, cohort)
    interactions = explode_interactions(windows, ensemble, unordered_pairs(ensemble))
    return summaries.summarise_interactions(interactions)


def pair_interaction_table(
    spark: SparkSession,
    input_dir: Location,
    pairs: Sequence[tuple[str, str]] = INTERACTION_PAIRS,
    model: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """Return the interaction, feature values and main effects for each stay and feature pair."""
    df = pair_dependence(
        *_load_test_windows(spark, input_dir, model, cohort), pairs, [STAY_KEY, "death"]
    )
    return move_columns_first(df, STAY_KEY, "feature_a", "feature_b")


def cross_day_interaction(
    spark: SparkSession,
    input_dir: Location,
    model: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """Compute each feature's interaction between the last two days of the window.

    This shows whether the model captures trends.
    """
    windows, ensemble = _load_test_windows(spark, input_dir, model, cohort)
    n_features = len(HOSPITAL_FEATURES)
    if len(ensemble.inputs) == n_features:
        raise ValueError("The model reads a single day")
    pairs = list(
        zip(
            ensemble.inputs[-2 * n_features : -n_features],
            ensemble.inputs[-n_features:],
            strict=True,
        )
    )
    return pair_dependence(windows, ensemble, pairs, [STAY_KEY, "death"]).select(
        STAY_KEY,
        regexp_replace("feature_a", r"_day\d+$", "").alias("feature"),
        "death",
        col("value_a").alias("value_day1"),
        col("value_b").alias("value_day2"),
        "phi",
        col("main_a").alias("main_day1"),
        col("main_b").alias("main_day2"),
    )


def _load_test_windows(
    spark: SparkSession,
    input_dir: Location,
    model: str | None,
    cohort: Location | None,
    anchor: str | None = None,
    n_days: int | None = None,
) -> tuple[DataFrame, TreeEnsemble]:
    tree_model = load_tree_model(spark, input_dir, model).require_window(anchor, n_days)
    windows = tree_model.windows(Hospital(spark, input_dir, cohort=cohort).test_steps)
    return windows.repartition(get_shuffle_partitions(spark)), tree_model.ensemble
