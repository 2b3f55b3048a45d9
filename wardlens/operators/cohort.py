"""Build the hospital cohort from the daily panel.

The panel has one row per stay and date, so each per-stay window partition is bounded by the number
of days in the stay, regardless of how many chart events it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first

from wardlens.functions.text import indicator
from wardlens.operators.cleaning import (
    drop_incomplete,
    drop_negative_rows,
    drop_outliers,
)
from wardlens.storage.scratch import materialize
from wardlens.vocabulary import (
    BODY_MEASUREMENTS,
    COHORT_MEASUREMENTS,
    MODEL_FLAGS,
    STAY_KEY,
    STAY_DAY_KEYS,
)

COHORT_COLUMNS = (
    *STAY_DAY_KEYS,
    "day",
    "days_to_disch",
    "age",
    "gender",
    "death",
    *MODEL_FLAGS,
    *COHORT_MEASUREMENTS,
)


def broadcast_first_values_to_days(
    panel: DataFrame, columns: Sequence[str] = BODY_MEASUREMENTS
) -> DataFrame:
    """Set each column to the stay's first non-null value on all dates, including earlier ones."""
    stay_window = (
        Window.partitionBy(STAY_KEY)
        .orderBy("chartdate")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return panel.withColumns(
        {name: first(name, ignorenulls=True).over(stay_window) for name in columns}
    )


def clean_days(panel: DataFrame) -> DataFrame:
    """Fill body measurements across each stay, encode gender, then drop rows with negatives."""
    encoded = broadcast_first_values_to_days(panel).withColumn(
        "gender", indicator(col("gender"), "M")
    )
    return drop_negative_rows(encoded)


def select_complete_days(cleaned: DataFrame) -> DataFrame:
    """Select the cohort columns and drop rows with missing values."""
    return drop_incomplete(cleaned.selectExpr(*COHORT_COLUMNS))


def keep_final_day_stays(days: DataFrame) -> DataFrame:
    """Keep stays whose last observed day is their discharge day.

    `day` counts calendar days, while `days_to_disch` counts 24-hour periods. The cohort definition
    still requires them to be equal, so a stay that ends at an earlier time of day than it began
    may be dropped.
    """
    last_day = F.max("day").over(Window.partitionBy(STAY_KEY))
    with_last_day = days.withColumn("_last_day", last_day)
    return with_last_day.filter(col("_last_day") == col("days_to_disch")).drop(
        "_last_day"
    )


def compare_final_day_rules(days: DataFrame) -> DataFrame:
    """Flag stays that meet the final-day rule and its stricter variants: from day 0, no gaps."""
    stays = days.groupBy(STAY_KEY).agg(
        count("*").cast("int").alias("complete_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("days_to_disch").alias("days_to_disch"),
    )
    ends_on_final_day = col("last_day") == col("days_to_disch")
    return stays.withColumns(
        {
            "ends_on_final_day": ends_on_final_day,
            "from_day_zero": ends_on_final_day & (col("first_day") == 0),
            "no_gaps": ends_on_final_day
            & (col("complete_days") == col("last_day") + 1),
        }
    )


def select_cohort(panel: DataFrame) -> DataFrame:
    """Return the complete days of stays observed on their final day, excluding outliers.

    Filter order is part of the cohort definition: outlier removal can drop a stay's final day.
    """
    final_day_stays = keep_final_day_stays(select_complete_days(clean_days(panel)))
    return drop_outliers(materialize(final_day_stays), COHORT_MEASUREMENTS)


def cohort_stages(panel: DataFrame) -> dict[str, DataFrame]:
    """Return the output of each `select_cohort` filter, computing the panel only once."""
    cleaned = materialize(clean_days(panel).select(*COHORT_COLUMNS))
    complete = select_complete_days(cleaned)
    final_day_stays = materialize(keep_final_day_stays(complete))
    return {
        "non_negative": cleaned,
        "complete": complete,
        "final_day": final_day_stays,
        "no_outliers": drop_outliers(final_day_stays, COHORT_MEASUREMENTS),
    }
