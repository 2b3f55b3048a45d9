"""Build the hospital and registry cohorts and report attrition at each selection rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.functions.times import days_between_texts
from wardlens.operators import cohort, registry
from wardlens.operators.columns import select_and_rename
from wardlens.operators.concepts import convert_events, deduplicate_dictionary
from wardlens.operators.counts import count_stages
from wardlens.operators.days import (
    pivot_daily_with_counts,
    drop_empty_days,
    with_derived_columns,
)
from wardlens.operators.skew import join_lookup
from wardlens.plans.datasets import Hospital, Registry
from wardlens.sources.outputs import OutputFolder
from wardlens.sources.tables import read_table_staged, read_table
from wardlens.storage.files import Location
from wardlens.storage.scratch import materialize
from wardlens.vocabulary import STAY_KEY

STANDARD_PATIENT_COLUMNS = {
    "pin": STAY_KEY,
    "sex": "gender",
    "final_outcome_death": "death",
    "date_discharge": "discharge_date",
    "date_outcome": "outcome_date",
}


def model_cohort(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    max_events: int | None = None,
    panel: Location | None = None,
) -> DataFrame:
    """Build the hospital cohort: complete days of stays with final-day data, excluding outliers.

    Writes the cohort as Parquet and CSV (downstream jobs can read either), along with the row and
    stay counts after each rule. Reads the stored `panel` if given, and otherwise all chart events.
    Set `max_events` to read only the first events for a trial run.
    """
    output = OutputFolder(spark, output_dir)
    stages = cohort.cohort_stages(Hospital(spark, input_dir, max_events, panel).panel)
    stages["no_outliers"] = output.write_table("cohort", stages["no_outliers"])
    output.write_csv(cohort=stages["no_outliers"], cohort_counts=count_stages(stages))
    return stages["no_outliers"]


def clean_panel(
    spark: SparkSession, input_dir: Location, panel: Location | None = None
) -> DataFrame:
    """Fill body measurements across each stay, encode gender and drop rows with negative values."""
    return cohort.clean_days(Hospital(spark, input_dir, panel=panel).panel)


def cohort_funnel(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Count the rows and stays remaining at each stage from chart events to the hospital cohort.

    Event values are read only once; the raw row count scans just the stay key column.
    """
    hospital = Hospital(spark, input_dir)
    events = read_table_staged(spark, input_dir, "chartevents")
    readings = convert_events(
        events, deduplicate_dictionary(hospital.tables["concept_entries"])
    )
    daily_with_counts = materialize(pivot_daily_with_counts(readings))
    daily_values = drop_empty_days(daily_with_counts)
    panel = materialize(hospital.panel_of(daily_values))
    extraction_stages = {
        "raw_events": events,
        "concept_events": daily_with_counts,
        "day_blocks": daily_values,
        "panel": panel,
    }
    return count_stages(extraction_stages | cohort.cohort_stages(panel))


def final_day_rules(
    spark: SparkSession, input_dir: Location, panel: Location | None = None
) -> DataFrame:
    """Check each stay against the final-day rule and two stricter variants to compare attrition."""
    days = cohort.select_complete_days(clean_panel(spark, input_dir, panel))
    return cohort.compare_final_day_rules(days)


def registry_cohort(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    require_final_form: bool = False,
) -> DataFrame:
    """Build the registry cohort: complete post-admission forms for patients with a known outcome.

    Writes the cohort and its row and patient counts. `require_final_form` also drops patients
    whose last form date matches neither their outcome date nor their discharge date.
    """
    source = Registry(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    patients = source.patients
    if require_final_form:
        patients = registry.filter_by_final_form(patients, source.forms)
    forms = registry.select_forms(patients, source.forms, source.hot_pins)
    forms = output.write_table("registry_cohort", forms)
    output.write_csv(
        registry_cohort=forms, registry_counts=count_stages({"cohort": forms})
    )
    return forms


def registry_funnel(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Count the patients and daily forms remaining after each registry cohort rule."""
    source = Registry(spark, input_dir)
    eligible = registry.filter_eligible_patients(source.patients)
    matched = join_lookup(
        source.forms,
        eligible.select(col(STAY_KEY).alias("pin")),
        "pin",
        source.hot_pins,
    )
    stages = {
        "patients": source.patients,
        "known_outcome": registry.filter_known_outcome(source.patients),
        "complete_patients": eligible,
        "forms": source.forms,
        "matched_forms": matched,
        "complete_forms": registry.filter_complete_forms(matched),
        "cohort": registry.filter_eligible_forms(matched),
    }
    renamed_stages = {
        name: df.withColumnRenamed("pin", STAY_KEY) for name, df in stages.items()
    }
    return count_stages(renamed_stages).withColumnRenamed("n_stays", "n_patients")


def outcome_date_match(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Report whether each registry patient's last form matches their outcome or discharge date."""
    source = Registry(spark, input_dir)
    return registry.match_outcome_dates(
        registry.cohort_stays(source.patients, source.forms)
    )


def standardise_schema(
    spark: SparkSession,
    input_dir: Location,
    mapping: Mapping[str, str] = STANDARD_PATIENT_COLUMNS,
) -> DataFrame:
    """Map registry patients to standard column names and add the days from discharge to outcome."""
    patients = select_and_rename(
        read_table(spark, input_dir, "registry_patients"), mapping
    )
    derived_cols = {
        "days_to_outcome": (days_between_texts, ("discharge_date", "outcome_date"))
    }
    return with_derived_columns(patients, derived_cols)
