"""Data profiling for the panel and cohorts: completeness, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.operators import counts, statistics
from wardlens.operators.cohort import clean_days, select_cohort
from wardlens.operators.columns import union_labelled
from wardlens.operators.registry import with_features
from wardlens.operators.sequences import DISCHARGE, vector_to_columns, flatten_windows
from wardlens.operators.splits import is_training_row
from wardlens.operators.stays import first_known_values
from wardlens.plans.datasets import Hospital, Registry
from wardlens.storage.files import Location
from wardlens.storage.scratch import materialize
from wardlens.vocabulary import HOSPITAL_FEATURES, REGISTRY_FEATURES


def class_balance(
    spark: SparkSession, input_dir: Location, panel: Location | None = None
) -> DataFrame:
    """Compute class proportions and stay lengths before and after cohort selection.

    The proportion of survivors is the baseline accuracy.
    """
    panel_df = materialize(Hospital(spark, input_dir, panel=panel).panel)
    cohort = select_cohort(panel_df)
    populations = {
        "panel_days": clean_days(panel_df),
        "snapshot_stays": first_known_values(panel_df),
        "cohort_days": cohort,
        "cohort_stays": first_known_values(cohort),
    }
    outcomes = {
        name: df.select("death", "days_to_disch") for name, df in populations.items()
    }
    return counts.outcome_shares(union_labelled(outcomes, "population"))


def non_null_counts(
    spark: SparkSession, input_dir: Location, panel: Location | None = None
) -> DataFrame:
    """Rank the columns of the cleaned panel and the snapshot by non-null count."""
    sources = _panel_and_snapshot(Hospital(spark, input_dir, panel=panel))
    return union_labelled(
        {name: counts.count_non_null(df) for name, df in sources.items()}, "source"
    )


def describe_features(
    spark: SparkSession, input_dir: Location, panel: Location | None = None
) -> DataFrame:
    """Compute summary statistics for each measurement column in the cleaned panel."""
    cleaned_panel = clean_days(Hospital(spark, input_dir, panel=panel).panel)
    return statistics.describe(
        cleaned_panel, statistics.measured_columns(cleaned_panel)
    )


def describe_registry_features(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Compute summary statistics for `day` and each feature in the registry training set."""
    steps = vector_to_columns(Registry(spark, input_dir).train_steps, REGISTRY_FEATURES)
    return statistics.describe(steps, ("day", *REGISTRY_FEATURES))


def feature_histogram(
    spark: SparkSession,
    input_dir: Location,
    bins: int = 22,
    deviations: float = 3.0,
    panel: Location | None = None,
) -> DataFrame:
    """Compute histograms of continuous features by outcome, excluding outliers.

    Covers both the daily panel and the admission snapshot.
    """
    value_counts = {
        name: statistics.count_values(df, statistics.measured_columns(df), ["death"])
        for name, df in _panel_and_snapshot(
            Hospital(spark, input_dir, panel=panel)
        ).items()
    }
    group_keys = ("source", "feature")
    trimmed = statistics.trim_outliers(
        materialize(union_labelled(value_counts, "source")), deviations, group_keys
    )
    return statistics.compute_histograms(trimmed, bins, group_keys)


def first_step_histogram(
    spark: SparkSession, input_dir: Location, bins: int = 19
) -> DataFrame:
    """Compute first-day histograms of continuous features by outcome on registry training data."""
    first_steps = Registry(spark, input_dir).train_steps.filter(col("step") == 1)
    features_df = vector_to_columns(first_steps, REGISTRY_FEATURES)
    value_counts = materialize(
        statistics.count_values(features_df, REGISTRY_FEATURES, ["death"])
    )
    histograms = statistics.drop_binary_features(
        statistics.compute_histograms(value_counts, bins)
    )
    return histograms.withColumnRenamed("n", "n_stays")


def day_histogram(
    spark: SparkSession, input_dir: Location, below: int = 50
) -> DataFrame:
    """Count registry training steps and stays per day since admission, for days under `below`."""
    return counts.count_by_day(
        Registry(spark, input_dir).train_steps.filter(col("day") < below)
    )


def outcomes_by_length(
    spark: SparkSession, input_dir: Location, below: int = 50
) -> DataFrame:
    """Count registry training stays, deaths and discharges for each length under `below`."""
    stays = Registry(spark, input_dir).stays
    return counts.count_by_length(
        stays.filter(is_training_row() & (col("length") < below))
    )


def correlation_matrix(
    spark: SparkSession, input_dir: Location, cohort: Location | None = None
) -> DataFrame:
    """Compute pairwise correlations of model features in the hospital and registry cohorts."""
    hospital = Hospital(spark, input_dir, cohort=cohort).cohort
    registry = with_features(Registry(spark, input_dir).cohort)
    matrices = {
        "hospital": statistics.compute_correlations(
            hospital, (*HOSPITAL_FEATURES, "death")
        ),
        "registry": statistics.compute_correlations(registry, REGISTRY_FEATURES),
    }
    return union_labelled(matrices, "cohort")


def trend_outcome_rate(
    spark: SparkSession, input_dir: Location, cohort: Location | None = None
) -> DataFrame:
    """Compute test set mortality by whether each feature fell or rose over the last two days."""
    windows = flatten_windows(
        Hospital(spark, input_dir, cohort=cohort).test_steps, 2, DISCHARGE
    )
    return statistics.trend_outcomes(windows, HOSPITAL_FEATURES)


def _panel_and_snapshot(hospital: Hospital) -> dict[str, DataFrame]:
    panel = materialize(hospital.panel)
    return {"panel": clean_days(panel), "snapshot": first_known_values(panel)}
