"""Score the registry with a saved sequence model and evaluate its predictions.

`model` is a name in the `sequence_models` input table, or the path to a model saved by a study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.models import scoring
from wardlens.models.suffixes import score_suffixes
from wardlens.operators import metrics
from wardlens.plans.datasets import MORTALITY_MODEL, Registry, load_registry_model
from wardlens.storage.files import Location
from wardlens.vocabulary import STAY_KEY


def score_sequences(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Compute each registry stay's mortality risk and predicted class from its full sequence."""
    lstm = load_registry_model(spark, input_dir, model).model
    scored = scoring.score_stays(Registry(spark, input_dir).steps, lstm)
    return metrics.with_prediction(
        scored.select(STAY_KEY, "split", "length", "death", "score")
    )


def score_steps(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Score each registry day on its own (stateless) and with the stay's history (stateful)."""
    lstm = load_registry_model(spark, input_dir, model).model
    steps = Registry(spark, input_dir).steps.drop("row_id", "length", "death")
    return scoring.score_each_step(steps, lstm)


def score_metrics(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Compute accuracy, the always-survives baseline, exact ROC AUC and MSE per split."""
    metrics_df = metrics.evaluate(score_sequences(spark, input_dir, model))
    return metrics_df.drop(
        "true_positives", "false_positives", "f1_death", "f1_discharge"
    )


def ranked_predictions(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Rank test predictions by risk score and by true outcome for error analysis."""
    return metrics.rank_predictions(_score_test_stays(spark, input_dir, model))


def errors_by_length(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Count correct and incorrect test predictions by sequence length and outcome."""
    return metrics.count_errors_by_length(_score_test_stays(spark, input_dir, model))


def accuracy_by_prefix(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Compute test accuracy by the number of days observed since admission."""
    lstm = load_registry_model(spark, input_dir, model).model
    prefix_scores = scoring.score_prefixes(Registry(spark, input_dir).test_steps, lstm)
    return metrics.accuracy_by_observed_days(
        prefix_scores.withColumnRenamed("step", "k")
    ).drop("n_correct")


def accuracy_by_suffix(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Compute test accuracy on only the last `k` days to check if the model uses earlier ones."""
    lstm = load_registry_model(spark, input_dir, model).model
    suffix_scores = score_suffixes(Registry(spark, input_dir).test_steps, lstm)
    return metrics.accuracy_by_observed_days(suffix_scores).select(
        "k", "n_stays", "n_correct", "accuracy"
    )


def accuracy_by_lead_time(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Compute test accuracy by prediction lead time, withholding each stay's last `k` days."""
    lstm = load_registry_model(spark, input_dir, model).model
    prefix_scores = scoring.score_prefixes(Registry(spark, input_dir).test_steps, lstm)
    return metrics.accuracy_by_withheld_days(prefix_scores, lstm.empty_score)


def history_effect(
    spark: SparkSession, input_dir: Location, model: str = MORTALITY_MODEL
) -> DataFrame:
    """Measure how often, and by how much, stateful risk scores exceed stateless scores."""
    return metrics.compare_step_scores(score_steps(spark, input_dir, model))


def _score_test_stays(
    spark: SparkSession, input_dir: Location, model: str
) -> DataFrame:
    lstm = load_registry_model(spark, input_dir, model).model
    return scoring.score_stays(Registry(spark, input_dir).test_steps, lstm)
