"""Build model inputs from the cohorts: splits, time steps, fixed windows and padded matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from wardlens.operators import sequences, splits
from wardlens.plans.datasets import Hospital, Registry, load_addition_steps
from wardlens.sources.tables import read_table
from wardlens.storage.files import Location
from wardlens.vocabulary import ADDITION_FEATURES, HOSPITAL_FEATURES, STAY_KEY


def split_by_stay(
    spark: SparkSession, input_dir: Location, cohort: Location | None = None
) -> DataFrame:
    """Return the hospital cohort's train/test split by stay, with class weights for training."""
    stays = splits.with_class_weights(Hospital(spark, input_dir, cohort=cohort).stays)
    return stays.select(STAY_KEY, "stay_no", "split", "length", "death", "weight")


def registry_steps(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Return ordered, numeric time steps for the registry cohort's training and test stays."""
    return Registry(spark, input_dir).steps.drop(sequences.SEGMENT)


def split_leakage_check(
    spark: SparkSession, input_dir: Location, cohort: Location | None = None
) -> DataFrame:
    """Count the rows whose stay or patient appears in both splits, e.g. due to readmissions."""
    hospital = Hospital(spark, input_dir, cohort=cohort)
    patient_steps = hospital.steps.join(
        read_table(spark, input_dir, "admissions"), STAY_KEY
    )
    return splits.check_leakage(
        {
            "registry_stay": (Registry(spark, input_dir).steps, STAY_KEY),
            "hospital_stay": (hospital.steps, STAY_KEY),
            "hospital_person": (patient_steps, "subject_id"),
        }
    )


def sequence_index(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Return each registry sequence's start offset, end offset and length rank within its split."""
    return sequences.index_sequences(Registry(spark, input_dir).stays)


def nth_longest_stay(
    spark: SparkSession, input_dir: Location, length_rank: int = 2
) -> DataFrame:
    """Return the time steps of the registry test stay at `length_rank`, for case review."""
    return (
        Registry(spark, input_dir).long_test_stay(length_rank).drop(sequences.SEGMENT)
    )


def padded_sequences(
    spark: SparkSession, input_dir: Location, min_length: int = 0
) -> DataFrame:
    """Build a steps-by-features matrix per registry stay, zero-padded to its split's max length."""
    registry = Registry(spark, input_dir)
    return sequences.pad_sequences(
        sequences.assemble_sequences(registry.steps), registry.stays, min_length
    )


def bucketed_sequences(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Build a matrix per registry stay, padded to the max length in its split and length bucket.

    Bucket widths double, so padding never doubles a stay's length, however long other stays are.
    """
    registry = Registry(spark, input_dir)
    matrices = sequences.with_length_band(sequences.assemble_sequences(registry.steps))
    padded_df = sequences.pad_sequences(
        matrices, sequences.with_length_band(registry.stays), by=["split", "band"]
    )
    return padded_df.select(
        *padded_df.drop("steps").columns, size("steps").alias("padded_length"), "steps"
    )


def sequence_slice_ranges(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Return `sequence_slices` as ranges over `registry_steps`, so output size grows linearly."""
    return sequences.slice_ranges(Registry(spark, input_dir).test_steps)


def sequence_slices(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Return every prefix and suffix of each test sequence, for early-prediction experiments."""
    return sequences.slice_sequences(
        sequences.assemble_sequences(Registry(spark, input_dir).test_steps)
    )


def first_n_days(
    spark: SparkSession,
    input_dir: Location,
    n_days: int = 2,
    cohort: Location | None = None,
) -> DataFrame:
    """Return the first `n_days` cohort days of each hospital stay, excluding shorter stays."""
    steps = Hospital(spark, input_dir, cohort=cohort).steps
    return sequences.take_window(steps, n_days, sequences.ADMISSION).drop(
        "day", "length"
    )


def last_days_window(
    spark: SparkSession,
    input_dir: Location,
    n_days: int = 2,
    cohort: Location | None = None,
) -> DataFrame:
    """Flatten each hospital stay's last `n_days` cohort days to a row, excluding shorter stays."""
    windows = sequences.flatten_windows(
        Hospital(spark, input_dir, cohort=cohort).steps, n_days, sequences.DISCHARGE
    )
    return sequences.vector_to_columns(
        windows, sequences.window_input_names(HOSPITAL_FEATURES, n_days)
    )


def explode_sequences(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Explode addition sequences to one row per non-padding step, with running and final totals."""
    steps = sequences.vector_to_columns(
        load_addition_steps(spark, input_dir), ADDITION_FEATURES
    )
    int_cols = (
        col(name).cast("int") for name in (*ADDITION_FEATURES, "running_total", "total")
    )
    return steps.select("seq_id", "step", "split", "length", *int_cols)
