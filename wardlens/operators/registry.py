"""Build a cohort from registry patient and daily forms, using the hospital cohort's column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardlens.functions.text import indicator
from wardlens.operators.cleaning import drop_incomplete
from wardlens.operators.columns import feature_vector, select_and_rename
from wardlens.operators.skew import join_lookup, with_row_number
from wardlens.vocabulary import REGISTRY_FEATURES, STAY_KEY

# Registry columns to select, mapped to their cohort column names.
FORM_COLUMNS = {
    "row_id": "row_id",
    "pin": STAY_KEY,
    "date_daily": "date_daily",
    "day": "day",
    "serum_creatinine": "creatinine",
    "haemoglobin": "haemoglobin",
    "platelet_count": "platelet_count",
    "glucose": "glucose",
    "sao2": "sao2",
    "systolic_pressure": "systolic_pressure",
    "diastolic_pressure": "diastolic_pressure",
    "blood_urea_nitrogen": "blood_urea_nitrogen",
    "ph": "ph",
}
PATIENT_COLUMNS = {
    "pin": STAY_KEY,
    "weight": "weight_kg",
    "age_five_year_intervals": "age",
    "sex": "gender",
    "comorbidity_chronic_kidney_disease": "chronic_kidney_disease",
    "comorbidity_obesity": "obesity",
    "comorbidity_chronic_cardiac_disease": "heart_disease",
    "comorbidity_asthma": "asthma",
    "final_outcome_death": "death",
    "date_discharge": "date_discharge",
    "date_outcome": "date_outcome",
}


def filter_known_outcome(patients: DataFrame) -> DataFrame:
    """Drop patients flagged as having an unknown outcome. Rows with a null flag are kept."""
    return patients.filter(~col("final_outcome_unknown").eqNullSafe(1))


def filter_eligible_patients(patients: DataFrame) -> DataFrame:
    """Return patients with a known outcome and no missing values in the cohort columns."""
    return drop_incomplete(
        select_and_rename(filter_known_outcome(patients), PATIENT_COLUMNS)
    )


def filter_complete_forms(forms: DataFrame) -> DataFrame:
    """Return daily forms with no missing values in the cohort columns."""
    return drop_incomplete(select_and_rename(forms, FORM_COLUMNS))


def filter_eligible_forms(forms: DataFrame) -> DataFrame:
    """Return complete forms for the days after admission."""
    return filter_complete_forms(forms).filter(col("day") > 0)


def select_forms(
    patients: DataFrame, forms: DataFrame, hot_pins: Sequence[str] = ()
) -> DataFrame:
    """Build the cohort by joining eligible forms to eligible patients. `forms` may be a stream."""
    cohort = join_lookup(
        filter_eligible_forms(forms),
        filter_eligible_patients(patients),
        STAY_KEY,
        hot_pins,
    )
    return cohort.select(*(FORM_COLUMNS | PATIENT_COLUMNS).values())


def cohort_stays(patients: DataFrame, forms: DataFrame) -> DataFrame:
    """Return one row per cohort patient, with `n_forms`, `first_row_id` and `last_date`.

    Forms are aggregated before the join, so a pin with many forms does not skew it.
    """
    form_stats = (
        filter_eligible_forms(forms)
        .groupBy(STAY_KEY)
        .agg(
            count("*").alias("n_forms"),
            F.min("row_id").alias("first_row_id"),
            F.max("date_daily").alias("last_date"),
        )
    )
    return form_stats.join(filter_eligible_patients(patients), STAY_KEY)


def match_outcome_dates(stays: DataFrame) -> DataFrame:
    """Flag whether each stay's last form date equals its outcome or discharge date, as strings."""
    matches_outcome = col("last_date") == col("date_outcome")
    matches_discharge = col("last_date") == col("date_discharge")
    return stays.select(
        STAY_KEY,
        "n_forms",
        "last_date",
        "date_outcome",
        "date_discharge",
        matches_outcome.alias("matches_outcome"),
        matches_discharge.alias("matches_discharge"),
        (matches_outcome | matches_discharge).alias("kept"),
    )


def filter_by_final_form(patients: DataFrame, forms: DataFrame) -> DataFrame:
    """Drop patients whose last form date matches neither their outcome nor their discharge date."""
    mismatched_stays = match_outcome_dates(cohort_stays(patients, forms)).filter(
        ~col("kept")
    )
    return patients.join(
        mismatched_stays.select(col(STAY_KEY).alias("pin")), "pin", "left_anti"
    )


def with_features(cohort: DataFrame) -> DataFrame:
    """Add the unscaled `features` vector used as input to the registry models."""
    encoded = cohort.withColumn("gender", indicator(col("gender"), "Male"))
    return encoded.withColumn("features", feature_vector(REGISTRY_FEATURES))


def model_steps(
    stays: DataFrame, forms: DataFrame, hot_pins: Sequence[str] = ()
) -> DataFrame:
    """Convert forms to model steps ordered by `day`, then `row_id`. `stays` must have a `split`."""
    cohort = join_lookup(filter_eligible_forms(forms), stays, STAY_KEY, hot_pins)
    features_df = with_features(cohort).select(
        STAY_KEY, "row_id", "day", "split", "length", "death", "features"
    )
    steps = with_row_number(features_df, "step", STAY_KEY, ["day", "row_id"], hot_pins)
    return steps.select(STAY_KEY, "step", *features_df.drop(STAY_KEY).columns)
