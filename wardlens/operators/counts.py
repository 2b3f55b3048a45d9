"""Count rows, keys, non-null values and outcomes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from wardlens.operators.columns import column, numeric_columns, text_array, union_all
from wardlens.session import create_small_dataframe
from wardlens.vocabulary import STAY_KEY


def count_stages(stages: Mapping[str, DataFrame], key: str = STAY_KEY) -> DataFrame:
    """Count rows and distinct non-null keys per pipeline stage, reporting zeros for empty stages.

    A pre-aggregated stage provides an `n_rows` column with the number of source rows that each row
    represents.
    """

    def get_row_weight(rows: DataFrame) -> Column:
        return (col("n_rows") if "n_rows" in rows.columns else lit(1)).cast("bigint")

    stage_dfs = [
        rows.select(
            lit(stage_no).alias("stage_no"), key, get_row_weight(rows).alias("n_rows")
        )
        for stage_no, rows in enumerate(stages.values(), start=1)
    ]
    placeholders = create_small_dataframe(
        stage_dfs[0].sparkSession,
        [(stage_no, None, 0) for stage_no in range(1, len(stages) + 1)],
        ", ".join(map(" ".join, stage_dfs[0].dtypes)),
    )
    return (
        union_all([*stage_dfs, placeholders])
        .groupBy("stage_no", key)
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy(
            "stage_no", element_at(text_array(stages), col("stage_no")).alias("stage")
        )
        .agg(F.sum("n_rows").alias("n_rows"), count(key).alias("n_stays"))
        .orderBy("stage_no")
    )


def count_non_null(rows: DataFrame) -> DataFrame:
    """Count non-null values per column and rank by descending count, breaking ties by name."""
    totals = rows.agg(
        array(*(-count(column(name)) for name in rows.columns)).alias("negated"),
        text_array(rows.columns).alias("name"),
        count("*").alias("n_rows"),
    )
    ranked = totals.select(
        "n_rows",
        posexplode(sort_array(arrays_zip("negated", "name"))).alias("place", "entry"),
    )
    return ranked.select(
        col("entry.name").alias("column_name"),
        (-col("entry.negated")).alias("non_null"),
        "n_rows",
        (col("place") + 1).alias("fill_rank"),
    )


def count_distinct_values(rows: DataFrame) -> DataFrame:
    """Return each column's data type and its row, non-null and distinct counts."""
    return _aggregate_per_column(
        rows,
        (
            struct(
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                count("*").alias("n_rows"),
                count(column(name)).alias("n_filled"),
                count_distinct(column(name)).alias("n_distinct"),
            )
            for name, data_type in rows.dtypes
        ),
    )


def profile_numeric_columns(rows: DataFrame) -> DataFrame:
    """Return each column's numeric flag and non-null count, plus min, max and sum if numeric."""
    numeric_names = set(numeric_columns(rows))

    def profile_column(name: str) -> Column:
        value = (column(name) if name in numeric_names else lit(None)).cast("double")
        return struct(
            lit(name).alias("column_name"),
            lit(name in numeric_names).alias("is_numeric"),
            count("*").alias("n_rows"),
            count(column(name)).alias("n_filled"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(value).alias("total"),
        )

    return _aggregate_per_column(rows, map(profile_column, rows.columns))


def outcome_shares(rows: DataFrame, population_col: str = "population") -> DataFrame:
    """Compute each outcome's count, share and mean length of stay within its population."""
    outcomes = rows.groupBy(population_col, "death").agg(
        count("*").alias("n"), avg("days_to_disch").alias("mean_days_to_disch")
    )
    share = col("n") / F.sum("n").over(Window.partitionBy(population_col))
    return outcomes.select(
        population_col, "death", "n", share.alias("share"), "mean_days_to_disch"
    )


def count_by_day(steps: DataFrame) -> DataFrame:
    """Count time steps and distinct stays per day since admission."""
    return steps.groupBy("day").agg(
        count("*").alias("n_steps"), count_distinct(STAY_KEY).alias("n_stays")
    )


def count_by_length(stays: DataFrame) -> DataFrame:
    """Count stays, deaths and discharges per sequence length."""
    return stays.groupBy("length", (col("length") - 1).alias("last_step_index")).agg(
        count("*").alias("n_stays"),
        count_if(col("death") == 1).alias("deaths"),
        count_if(col("death") == 0).alias("discharges"),
    )


def _aggregate_per_column(rows: DataFrame, summaries: Iterable[Column]) -> DataFrame:
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
