"""Skew-tolerant joins for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from wardlens.operators.skew import HOT_KEY_ROWS, MAX_HOT_KEYS, join_lookup
from wardlens.storage.scratch import ScratchWorkspace


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    df: DataFrame, lookup: DataFrame, keys: dict[str, Column], name: str
) -> DataFrame:
    """Left join a materialized lookup table with one row per key, as the struct column `name`.

    `keys` maps each key column of `lookup` to an expression over `df`. The join is null-safe.
    """
    lookup_structs = lookup.select(struct("*").alias(name))
    join_conditions = [value.eqNullSafe(col(name)[key]) for key, value in keys.items()]
    return df.join(lookup_structs, join_conditions, "left")


def find_hot_keys(groups: DataFrame, key: str) -> list:
    """Return the hot keys in `groups`, based on its precomputed `size` column."""
    largest = (
        groups.filter(col("size") > HOT_KEY_ROWS)
        .orderBy(desc("size"))
        .limit(MAX_HOT_KEYS)
    )
    return [row[key] for row in largest.select(key).collect()]


def skew_join_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join `df` with the materialized `groups`. Rows with hot keys are not shuffled."""
    return join_lookup(df, groups, key, find_hot_keys(groups, key))


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Add `before`: the last non-null value among the preceding rows with the same keys.

    This is the core of an as-of join. Rows are range-partitioned evenly, regardless of key
    boundaries. When a key spans partitions, its last value is carried forward to the later ones.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "range", spark_partition_id()
    )
    materialized = workspace.store(partitioned)
    last_in_partition = max_by(value, when(isnotnull(value), struct(*order)))
    carried_values = (
        materialized.groupBy(*keys, "range")
        .agg(last_in_partition.alias(value))
        .select(
            *keys, "range", _previous_non_null(value, keys, ["range"]).alias("before")
        )
        .filter(isnotnull("before"))
    )
    return materialized.join(carried_values, [*keys, "range"], "left").select(
        *df.columns,
        coalesce(_previous_non_null(value, [*keys, "range"], order), "before").alias(
            "before"
        ),
    )


def _previous_non_null(value: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value, ignorenulls=True).over(preceding_window)
