"""DuckDB reference queries for the cohorts and funnels, used in tests to validate the Spark jobs."""

from wardlens.plans.extraction_sql import (
    CONCEPT_EVENTS,
    DAILY_FIRST_PIVOT,
    DAILY_TABLE,
    format_each,
)
from wardlens.vocabulary import BODY_MEASUREMENTS, COHORT_MEASUREMENTS, MODEL_FLAGS


def _funnel_sql(stages: dict[str, str], key: str, count_alias: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS n_rows,
                   count(DISTINCT {key}) AS {count_alias} FROM ({query})"""
        for stage_no, (stage, query) in enumerate(stages.items(), start=1)
    )


CLEAN_PANEL = f"""
WITH spread AS (
    SELECT * REPLACE (
        {format_each("arg_min({0}, chartdate) OVER (PARTITION BY hadm_id) AS {0}", BODY_MEASUREMENTS)},
        (gender IS NOT DISTINCT FROM 'M')::INT AS gender
    ) FROM ({DAILY_TABLE})
)
SELECT * FROM spread WHERE (COLUMNS(* EXCLUDE (chartdate, admittime, diagnosis)) < 0) IS NOT TRUE
"""

COMPLETE_DAYS = f"""
SELECT * FROM (
    SELECT hadm_id, chartdate, day, days_to_disch, age, gender, death,
           {", ".join(MODEL_FLAGS + COHORT_MEASUREMENTS)}
    FROM ({CLEAN_PANEL})
) WHERE COLUMNS(*) IS NOT NULL
"""

FINAL_DAY_STAYS = f"""
SELECT * FROM ({COMPLETE_DAYS}) QUALIFY max(day) OVER (PARTITION BY hadm_id) = days_to_disch
"""

_NO_OUTLIER = """(min({0}) OVER () = max({0}) OVER ()
    OR abs({0} - avg({0}) OVER ()) / stddev_samp({0}) OVER () < 4)"""

MODEL_COHORT = f"""
SELECT * FROM ({FINAL_DAY_STAYS}) QUALIFY {format_each(_NO_OUTLIER, COHORT_MEASUREMENTS, " AND ")}
"""

COHORT_FUNNEL = _funnel_sql(
    {
        "raw_events": "FROM chartevents",
        "concept_events": CONCEPT_EVENTS,
        "day_blocks": DAILY_FIRST_PIVOT,
        "panel": DAILY_TABLE,
        "non_negative": CLEAN_PANEL,
        "complete": COMPLETE_DAYS,
        "final_day": FINAL_DAY_STAYS,
        "no_outliers": MODEL_COHORT,
    },
    "hadm_id",
    "n_stays",
)

FINAL_DAY_RULES = f"""
SELECT *, last_day = days_to_disch AS ends_on_final_day,
       ends_on_final_day AND first_day = 0 AS from_day_zero,
       ends_on_final_day AND complete_days = last_day + 1 AS no_gaps
FROM (
    SELECT hadm_id, count(*)::INT AS complete_days, min(day) AS first_day, max(day) AS last_day,
           days_to_disch
    FROM ({COMPLETE_DAYS}) GROUP BY ALL
)
"""

_PATIENT_NUMBERS = (
    "weight",
    "age_five_year_intervals",
    "comorbidity_chronic_kidney_disease",
    "comorbidity_obesity",
    "comorbidity_chronic_cardiac_disease",
    "comorbidity_asthma",
    "final_outcome_death",
)
_FORM_NUMBERS = (
    "haemoglobin",
    "platelet_count",
    "glucose",
    "sao2",
    "systolic_pressure",
    "diastolic_pressure",
    "blood_urea_nitrogen",
    "ph",
)

KNOWN_OUTCOME = "FROM registry_patients WHERE final_outcome_unknown IS DISTINCT FROM 1"

COMPLETE_PATIENTS = f"""
{KNOWN_OUTCOME} AND {format_each("isfinite({0}::DOUBLE)", _PATIENT_NUMBERS, " AND ")}
AND pin <> '' AND sex <> '' AND date_discharge <> '' AND date_outcome <> ''
"""

MATCHED_FORMS = f"FROM registry_daily JOIN ({COMPLETE_PATIENTS}) USING (pin)"

COMPLETE_FORMS = f"""
{MATCHED_FORMS} WHERE date_daily <> '' AND day IS NOT NULL AND isfinite(serum_creatinine)
AND {format_each("isfinite({0})", _FORM_NUMBERS, " AND ")}
"""

REGISTRY_COHORT = f"""
SELECT row_id, pin AS hadm_id, date_daily, day, serum_creatinine AS creatinine,
       {", ".join(_FORM_NUMBERS)}, weight AS weight_kg, age_five_year_intervals AS age,
       sex AS gender, comorbidity_chronic_kidney_disease AS chronic_kidney_disease,
       comorbidity_obesity AS obesity, comorbidity_chronic_cardiac_disease AS heart_disease,
       comorbidity_asthma AS asthma, final_outcome_death AS death, date_discharge, date_outcome
{COMPLETE_FORMS} AND day > 0
"""

REGISTRY_FUNNEL = _funnel_sql(
    {
        "patients": "FROM registry_patients",
        "known_outcome": KNOWN_OUTCOME,
        "complete_patients": COMPLETE_PATIENTS,
        "forms": "FROM registry_daily",
        "matched_forms": MATCHED_FORMS,
        "complete_forms": COMPLETE_FORMS,
        "cohort": f"{COMPLETE_FORMS} AND day > 0",
    },
    "pin",
    "n_patients",
)

OUTCOME_DATE_MATCH = f"""
SELECT *, last_date = date_outcome AS matches_outcome,
       last_date = date_discharge AS matches_discharge, matches_outcome OR matches_discharge AS kept
FROM (
    SELECT hadm_id, count(*) AS n_forms, max(date_daily) AS last_date, date_outcome, date_discharge
    FROM ({REGISTRY_COHORT}) GROUP BY ALL
)
"""

_DATE = r"""if(regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') AND {0} >= '0001',
    TRY_CAST({0} AS DATE), NULL)"""

STANDARDISE_SCHEMA = f"""
SELECT pin AS hadm_id, sex AS gender, final_outcome_death AS death,
       date_discharge AS discharge_date, date_outcome AS outcome_date,
       ({format_each(_DATE, ("date_outcome", "date_discharge"), " - ")})::INT AS days_to_outcome
FROM registry_patients
"""
