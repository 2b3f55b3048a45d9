"""Aggregate readings to one value per stay, date and concept.

Spark partially aggregates these before the shuffle, so a stay with high-frequency monitor data
does not skew the reducers. After aggregation it has one row per date, like any other stay.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, min_by, when

from wardlens.functions.clinical import (
    body_mass_index,
    oxygenation_ratio,
    respiratory_compliance,
)
from wardlens.operators.columns import quoted
from wardlens.vocabulary import PANEL_CONCEPTS, STAY_DAY_KEYS

Formulas = Mapping[str, tuple[Callable[..., Column], Sequence[str]]]

# Maps each derived column to its formula and input columns.
DERIVED_COLUMNS: Formulas = {
    "bmi": (body_mass_index, ("weight_kg", "height_inches")),
    "pao2_fio2": (oxygenation_ratio, ("pao2", "fio2")),
    "rsc": (
        respiratory_compliance,
        ("tidal_ml", "plateau_pressure_cmh2o", "total_peep_cmh2o"),
    ),
}

DAILY_CONCEPT_KEY = (*STAY_DAY_KEYS, "concept")


def pivot_daily_values(
    readings: DataFrame,
    concepts: Sequence[str] = PANEL_CONCEPTS,
    order_by: str = "row_id",
    keep_sources: bool = False,
) -> DataFrame:
    """Pivot to one row per non-empty stay-day, with each concept's first value as a column.

    `order_by` should have no ties. With `keep_sources`, `<concept>_source` holds the `order_by`
    value of the selected reading. Filtered aggregates need one shuffle, whereas `pivot` needs two.
    """
    # Filter after aggregating so Spark does not parse each string twice (filter and projection).
    return drop_empty_days(
        pivot_daily_with_counts(readings, concepts, order_by, keep_sources), concepts
    )


def pivot_daily_with_counts(
    readings: DataFrame,
    concepts: Sequence[str] = PANEL_CONCEPTS,
    order_by: str = "row_id",
    keep_sources: bool = False,
) -> DataFrame:
    """Pivot to one row per stay-day with its reading count in `n_rows`, keeping all-null days."""
    with_sort_key = readings.withColumn(
        "_order", when(isnotnull("value"), col(order_by))
    )
    filters = {name: f"FILTER (WHERE concept = {name!r})" for name in concepts}
    aggs = [
        f"min_by(value, _order) {filters[name]} AS {quoted(name)}" for name in concepts
    ]
    if keep_sources:
        aggs += [
            f"min(_order) {filters[name]} AS {quoted(name + '_source')}"
            for name in concepts
        ]
    return with_sort_key.groupBy(*STAY_DAY_KEYS).agg(
        *map(expr, aggs), count("*").alias("n_rows")
    )


def drop_empty_days(
    daily_df: DataFrame, concepts: Sequence[str] = PANEL_CONCEPTS
) -> DataFrame:
    """Drop all-null days and the `n_rows` column from the output of `pivot_daily_with_counts`."""
    return daily_df.dropna(how="all", subset=list(concepts)).drop("n_rows")


def get_first_readings(readings: DataFrame) -> DataFrame:
    """Return the first daily values in long format, with source row IDs and reading counts."""
    return (
        readings.filter(isnotnull("value"))
        .groupBy(*DAILY_CONCEPT_KEY)
        .agg(
            min_by("value", "row_id").alias("value"),
            F.min("row_id").alias("source_row_id"),
            count("*").alias("n_readings"),
        )
    )


def get_earliest_readings(readings: DataFrame) -> DataFrame:
    """Return the earliest daily readings by `charttime`, alongside the first in file order."""
    # Two aggregations on primitive columns allow hash aggregation; one on a struct needs a sort.
    per_timestamp = (
        readings.filter(isnotnull("value"))
        .groupBy(*DAILY_CONCEPT_KEY, "charttime")
        .agg(
            min_by("value", "row_id").alias("value"),
            F.min("row_id").alias("row_id"),
            count("*").alias("n_readings"),
        )
    )
    earliest_value = min_by("value", "charttime")
    file_order_value = min_by("value", "row_id")
    return per_timestamp.groupBy(*DAILY_CONCEPT_KEY).agg(
        F.min("charttime").alias("charttime"),
        earliest_value.alias("value"),
        file_order_value.alias("file_order_value"),
        (earliest_value != file_order_value).alias("differs"),
        F.sum("n_readings").alias("n_readings"),
    )


def with_derived_columns(
    daily_df: DataFrame, formulas: Formulas = DERIVED_COLUMNS
) -> DataFrame:
    """Add derived columns, skipping any formula whose input columns are missing."""
    existing_columns = set(daily_df.columns)
    return daily_df.withColumns(
        {
            name: formula(*map(col, inputs))
            for name, (formula, inputs) in formulas.items()
            if existing_columns.issuperset(inputs)
        }
    )
