"""Derive stay-level attributes and join them to the daily panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, min_by, struct, when

from wardlens.functions.clinical import capped_age, death_flag
from wardlens.functions.numbers import finite
from wardlens.functions.text import null_if_empty
from wardlens.functions.times import calendar_days_between, elapsed_days
from wardlens.operators.columns import move_columns_first, quoted
from wardlens.vocabulary import (
    COMORBIDITY_CODES,
    PROCEDURE_ITEMS,
    STAY_KEY,
    STAY_DAY_KEYS,
)


def describe_admissions(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Return length of stay, outcome, gender and age for each admission with a matching patient.

    Both tables scale with hospital size and are far larger in memory than on disk, so neither is
    broadcast. Nothing downstream groups by patient, so Spark's skew join can split a patient with
    many stays across tasks.
    """
    admit_time = col("admittime")
    return admissions.join(patients.hint("merge"), "subject_id").select(
        STAY_KEY,
        "subject_id",
        "admittime",
        null_if_empty(col("diagnosis")).alias("diagnosis"),
        elapsed_days(admit_time, col("dischtime")).alias("days_to_disch"),
        elapsed_days(admit_time, col("deathtime")).alias("days_to_death"),
        death_flag(col("deathtime")).alias("death"),
        null_if_empty(col("gender")).alias("gender"),
        capped_age(col("dob"), admit_time).alias("age"),
    )


def pivot_first_procedures(
    events: DataFrame, items: Mapping[str, int] = PROCEDURE_ITEMS
) -> DataFrame:
    """Return each procedure's earliest `<name>_starttime` and first finite `<name>_value` per stay."""
    start = col("starttime")
    value = finite(col("value"))
    nulls_last_key = struct(start.isNull(), start, "row_id")
    agg_exprs = []
    for name, itemid in items.items():
        is_item = col("itemid") == itemid
        sort_key = when(is_item & value.isNotNull(), nulls_last_key)
        agg_exprs.append(F.min(when(is_item, start)).alias(f"{name}_starttime"))
        agg_exprs.append(min_by(value, sort_key).alias(f"{name}_value"))
    return (
        events.filter(col("itemid").isin(*items.values()))
        .groupBy(STAY_KEY)
        .agg(*agg_exprs)
    )


def flag_comorbidities(
    diagnoses: DataFrame, code_groups: Mapping[str, Sequence[str]] = COMORBIDITY_CODES
) -> DataFrame:
    """Return a 0/1 column per diagnosis code group, for stays with at least one matching code."""
    icd9_code = col("icd9_code")
    return (
        diagnoses.filter(
            icd9_code.isin([code for codes in code_groups.values() for code in codes])
        )
        .groupBy(STAY_KEY)
        .agg(
            *(
                F.max(icd9_code.isin(*codes).cast("int")).alias(name)
                for name, codes in code_groups.items()
            )
        )
    )


def count_flags(flags: DataFrame) -> DataFrame:
    """Count the stays with each comorbidity, including zero counts."""
    flag_cols = flags.drop(STAY_KEY).columns
    counts = flags.agg(*(count_if(col(name) == 1).alias(name) for name in flag_cols))
    return counts.unpivot([], flag_cols, "comorbidity", "n_stays")


def build_daily_panel(
    daily_values: DataFrame,
    admissions: DataFrame,
    flags: DataFrame,
    procedures: DataFrame,
) -> DataFrame:
    """Join each admission's attributes to its daily values and add `day`, the days since admission.

    The stay-level tables have one row per stay and are joined first, so the daily rows are
    shuffled only once.
    """
    admit_time = col("admittime")
    start_cols = [name for name in procedures.columns if name.endswith("_starttime")]
    stays = (
        admissions.join(flags, STAY_KEY, "left")
        .fillna(0, flags.drop(STAY_KEY).columns)
        .join(procedures, STAY_KEY, "left")
        .withColumns(
            {name: calendar_days_between(admit_time, col(name)) for name in start_cols}
        )
        .withColumnsRenamed(
            {name: name.removesuffix("_starttime") + "_daysto" for name in start_cols}
        )
    )
    panel = daily_values.join(stays, STAY_KEY).withColumn(
        "day", calendar_days_between(admit_time, col("chartdate"))
    )
    return move_columns_first(panel, *STAY_DAY_KEYS, "day")


def first_known_values(
    df: DataFrame, key: str = STAY_KEY, order_by: str = "chartdate"
) -> DataFrame:
    """Return each column's first non-null value per key. Values may come from different dates."""
    agg_exprs = (
        expr(
            f"min_by({name}, {quoted(order_by)}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in map(quoted, df.drop(key).columns)
    )
    return df.groupBy(key).agg(*agg_exprs)
