"""Skew-aware joins and row numbering, for data where a few hot keys hold many of the rows.

Regular keys use the cheapest plan, a single shuffle by key. Hot keys use a separate plan that
never shuffles all of a key's rows to one task. Both plans give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnotnull

from wardlens.operators.ordering import Order, with_rank

# Below this row count, processing a key in a single task is faster than the hot-key plan.
HOT_KEY_ROWS = 100_000

# Any key outside the 1,000 largest holds under 0.1% of the rows, too few to count as skew.
MAX_HOT_KEYS = 1_000


def find_hot_keys(df: DataFrame, key: str, threshold: int | None = None) -> list:
    """Return non-null keys with over `threshold` rows (default `HOT_KEY_ROWS`), largest first."""
    threshold = HOT_KEY_ROWS if threshold is None else threshold
    counts = (
        df.filter(isnotnull(key)).groupBy(key).count().filter(col("count") > threshold)
    )
    return [
        row[key]
        for row in counts.orderBy(desc("count"), key).limit(MAX_HOT_KEYS).collect()
    ]


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: Sequence
) -> DataFrame:
    """Inner join with a lookup table that has one row per key.

    Only the lookup rows for hot keys are broadcast, which is at most `len(hot_keys)` rows.
    """
    if not hot_keys:
        return df.join(lookup, key)
    is_hot_key = _is_hot(key, hot_keys)
    hot_joined = df.filter(is_hot_key).join(broadcast(lookup.filter(is_hot_key)), key)
    return df.filter(~is_hot_key).join(lookup, key).unionByName(hot_joined)


def with_row_number(
    df: DataFrame, name: str, key: str, order_by: Order, hot_keys: Sequence
) -> DataFrame:
    """Add a 1-based row number within each key. `order_by` must have no ties."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    if not hot_keys:
        return df.withColumn(name, row_number)
    is_hot_key = _is_hot(key, hot_keys)
    hot_ranked = with_rank(df.filter(is_hot_key), name, order_by, group_by=[key])
    regular_ranked = df.filter(~is_hot_key).withColumn(name, row_number)
    return regular_ranked.unionByName(
        hot_ranked.withColumn(name, col(name).cast("int"))
    )


def _is_hot(key: str, hot_keys: Sequence) -> Column:
    return isnotnull(key) & col(key).isin(list(hot_keys))
