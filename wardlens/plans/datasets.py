"""Lazily built DataFrames shared by the jobs, derived from one input directory.

Each property is built on first access and cached per instance, so a job reads only the inputs it
needs and never sees another job's results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.models.store import (
    ModelStore,
    SavedModel,
    find_sequence_model,
    load_from_folder,
    to_sequence_model,
)
from wardlens.models.trees import WindowTrees, load_window_trees
from wardlens.operators import (
    cohort,
    concepts,
    days,
    registry,
    sequences,
    splits,
    stays,
)
from wardlens.operators.coverage import take_first_events
from wardlens.operators.skew import find_hot_keys
from wardlens.sources.outputs import OutputFolder
from wardlens.sources.stored import read_cohort, read_panel
from wardlens.sources.tables import read_table, read_tables
from wardlens.storage.files import Location, join_path
from wardlens.vocabulary import HOSPITAL_FEATURES, REGISTRY_FEATURES

HOSPITAL_TABLES = (
    "chartevents",
    "concept_entries",
    "admissions",
    "patients",
    "diagnoses_icd",
    "procedureevents",
)
REGISTRY_TABLES = ("registry_patients", "registry_daily")

HOSPITAL_TEST_SHARE = 0.2
REGISTRY_TEST_SHARE = 0.3

MORTALITY_MODEL = "mortality"
HOSPITAL_MODEL = "icu_mortality"


def chart_readings(
    spark: SparkSession,
    input_dir: Location,
    converters: concepts.Converters | None = None,
) -> DataFrame:
    """Return numeric readings of mapped concepts, using only the chart log and dictionary."""
    events, entries = read_tables(spark, input_dir, "chartevents", "concept_entries")
    return concepts.convert_events(
        events, concepts.deduplicate_dictionary(entries), converters
    )


class Hospital:
    """Datasets derived from the ICU exports, from raw tables to model time steps.

    The full chart log is used unless `max_events` limits it for a trial run. Given the path of a
    stored `panel` or `cohort`, downstream datasets are built from it and the raw exports are not
    read.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: Location,
        max_events: int | None = None,
        panel: Location | None = None,
        cohort: Location | None = None,
    ):
        if max_events is not None and (panel or cohort):
            raise ValueError(
                "A stored panel or cohort cannot be cut to the log's first rows"
            )
        self.spark = spark
        self.input_dir = input_dir
        self.max_events = max_events
        self.stored_panel = panel
        self.stored_cohort = cohort

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The raw exports, keyed by table name."""
        raw_dfs = read_tables(self.spark, self.input_dir, *HOSPITAL_TABLES)
        tables = dict(zip(HOSPITAL_TABLES, raw_dfs, strict=True))
        if self.max_events is not None:
            tables["chartevents"] = take_first_events(
                tables["chartevents"], self.max_events
            )
        return tables

    @cached_property
    def readings(self) -> DataFrame:
        """Chart events mapped to concepts, with values converted to numbers."""
        dictionary = concepts.deduplicate_dictionary(self.tables["concept_entries"])
        return concepts.convert_events(self.tables["chartevents"], dictionary)

    @cached_property
    def details(self) -> DataFrame:
        """Length of stay, outcome, gender and age for each admission."""
        return stays.describe_admissions(
            self.tables["admissions"], self.tables["patients"]
        )

    @cached_property
    def flags(self) -> DataFrame:
        """Comorbidity flags for each stay."""
        return stays.flag_comorbidities(self.tables["diagnoses_icd"])

    @cached_property
    def procedures(self) -> DataFrame:
        """The first procedure of each type for each stay."""
        return stays.pivot_first_procedures(self.tables["procedureevents"])

    @property
    def side_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The stay-level tables joined into the panel: details, flags and procedures."""
        return self.details, self.flags, self.procedures

    def panel_of(self, daily_values: DataFrame) -> DataFrame:
        """Build the daily panel from already pivoted daily values."""
        return stays.build_daily_panel(
            days.with_derived_columns(daily_values), *self.side_tables
        )

    @cached_property
    def panel(self) -> DataFrame:
        """One row per stay and date, with daily measurements and stay-level attributes."""
        if self.stored_panel:
            return read_panel(self.spark, self.stored_panel)
        return self.panel_of(days.pivot_daily_values(self.readings))

    @cached_property
    def cohort(self) -> DataFrame:
        """The panel rows eligible for modelling."""
        if self.stored_cohort:
            return read_cohort(self.spark, self.stored_cohort)
        return cohort.select_cohort(self.panel)

    @cached_property
    def stays(self) -> DataFrame:
        """Cohort stays with a train/test split assigned by ascending stay ID."""
        return splits.assign_split(
            sequences.summarise_stays(self.cohort), HOSPITAL_TEST_SHARE
        )

    def steps_of(self, stays: DataFrame) -> DataFrame:
        """Build one model time step per cohort day for the given stays."""
        return sequences.build_daily_steps(
            self.cohort, stays, HOSPITAL_FEATURES, keep=["day"]
        )

    @cached_property
    def steps(self) -> DataFrame:
        """Time steps for both the training and test splits."""
        return self.steps_of(self.stays)

    @cached_property
    def test_steps(self) -> DataFrame:
        """Time steps for the test split; other stays are filtered out before step numbering."""
        return self.steps_of(self.stays.filter(splits.held_out()))


class Registry:
    """Datasets derived from the patient registry, from raw forms to model time steps."""

    def __init__(self, spark: SparkSession, input_dir: Location):
        self.patients, self.forms = read_tables(spark, input_dir, *REGISTRY_TABLES)

    @cached_property
    def hot_pins(self) -> list[str]:
        """Skewed `pin` keys with too many forms to process in a single task."""
        return find_hot_keys(self.forms, "pin")

    @cached_property
    def cohort(self) -> DataFrame:
        """The forms eligible for modelling, joined to their patient records."""
        return registry.select_forms(self.patients, self.forms, self.hot_pins)

    @cached_property
    def stays(self) -> DataFrame:
        """Cohort stays with a train/test split assigned in order of first appearance."""
        stay_stats = registry.cohort_stays(self.patients, self.forms)
        stay_stats = stay_stats.withColumn("length", col("n_forms").cast("int"))
        stays_df = stay_stats.drop(
            "n_forms", "last_date", "date_discharge", "date_outcome"
        )
        return splits.assign_split(
            stays_df, REGISTRY_TEST_SHARE, order_by="first_row_id"
        )

    def steps_of(self, stays: DataFrame) -> DataFrame:
        """Build model time steps for the given stays, segmented if any `pin` is a hot key."""
        steps = registry.model_steps(stays, self.forms, self.hot_pins)
        return sequences.assign_segments(steps) if self.hot_pins else steps

    @cached_property
    def steps(self) -> DataFrame:
        """Time steps for both the training and test splits."""
        return self.steps_of(self.stays)

    @cached_property
    def train_steps(self) -> DataFrame:
        """Time steps for the training split."""
        return self.steps_of(self.stays.filter(splits.is_training_row()))

    @cached_property
    def test_steps(self) -> DataFrame:
        """Time steps for the test split."""
        return self.steps_of(self.stays.filter(splits.held_out()))

    def long_test_stay(self, length_rank: int) -> DataFrame:
        """Return the time steps of the test stay at `length_rank`, where 0 is the longest."""
        return self.steps_of(
            sequences.nth_longest(self.stays.filter(splits.held_out()), length_rank)
        )


def load_registry_model(
    spark: SparkSession,
    input_dir: Location,
    model: str = MORTALITY_MODEL,
    store: ModelStore | None = None,
) -> SavedModel:
    """Load a sequence model that uses the registry features.

    `model` is either the path of a model saved by a study or a model name. Names are looked up
    first in `store`, if given, and then in the `sequence_models` input table.
    """
    if store and "/" not in model and store.holds(model):
        return store.load_sequence_model(model, REGISTRY_FEATURES)
    return _load_sequence_model(
        spark, input_dir, "sequence_models", model, REGISTRY_FEATURES
    )


def load_hospital_model(
    spark: SparkSession, input_dir: Location, model: str = HOSPITAL_MODEL
) -> SavedModel:
    """Load a hospital sequence model by its name in `hospital_models` or by its path."""
    return _load_sequence_model(
        spark, input_dir, "hospital_models", model, HOSPITAL_FEATURES
    )


def load_tree_model(
    spark: SparkSession, input_dir: Location, model: str | None = None
) -> WindowTrees:
    """Load a tree model from the path `model`, defaulting to the `boosted_trees` input table."""
    table = (
        load_from_folder(spark, model)
        if model
        else read_table(spark, input_dir, "boosted_trees")
    )
    return load_window_trees(table, HOSPITAL_FEATURES)


def load_addition_steps(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Load the non-padding time steps of the addition sequences, keyed by `seq_id`."""
    return sequences.unpad_sequences(read_table(spark, input_dir, "addition_sequences"))


def model_store(output: OutputFolder) -> ModelStore:
    """Return the model store shared by all jobs that use this output directory."""
    return ModelStore(output.spark, join_path(output.path, "models"))


def _load_sequence_model(
    spark: SparkSession,
    input_dir: Location,
    table: str,
    model: str,
    features: Sequence[str],
) -> SavedModel:
    if "/" in model:
        return to_sequence_model(load_from_folder(spark, model).first(), features)
    return find_sequence_model(read_table(spark, input_dir, table), model, features)
