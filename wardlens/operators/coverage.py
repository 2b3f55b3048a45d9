"""Measure chart item frequency and coverage to guide feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from wardlens.functions.times import chart_date
from wardlens.operators.columns import move_columns_first
from wardlens.operators.ordering import nth_smallest_ids, with_rank
from wardlens.session import create_small_dataframe
from wardlens.vocabulary import STAY_KEY, STAY_DAY_KEYS

ITEM_DAY = ("itemid", *STAY_DAY_KEYS)

# Usable bits per bigint word of an item bitset, leaving room to add 1 without overflow.
WORD_BITS = 62


def is_stay_day() -> Column:
    """Return whether a row has a non-null stay key and chart date."""
    return isnotnull(STAY_KEY) & isnotnull("chartdate")


def count_item_days(events: DataFrame) -> DataFrame:
    """Count events per item, stay and date, including groups with null keys."""
    return _with_chart_date(events).groupBy(*ITEM_DAY).agg(count("*").alias("n_events"))


def count_items(events: DataFrame) -> DataFrame:
    """Count events and distinct stay-days per item."""
    return sum_item_days(count_item_days(events))


def sum_item_days(daily_counts: DataFrame) -> DataFrame:
    """Roll up the output of `count_item_days` to event and stay-day counts per item."""
    return daily_counts.groupBy("itemid").agg(
        F.sum("n_events").alias("n_events"), count_if(is_stay_day()).alias("stay_days")
    )


def estimate_item_coverage(events: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct stays and stay-days per item, shuffling only HyperLogLog sketches.

    A sketch has 2^`precision` registers; 13 gives a standard error of about 1%.
    """

    def estimate_distinct(values: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(values, precision))

    return (
        _with_chart_date(events)
        .groupBy("itemid")
        .agg(
            count("*").alias("n_events"),
            estimate_distinct(col(STAY_KEY)).alias("approx_stays"),
            estimate_distinct(when(is_stay_day(), xxhash64(*STAY_DAY_KEYS))).alias(
                "approx_stay_days"
            ),
        )
    )


def with_labels(items: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a `label` column after `itemid`; unmatched items get null."""
    labelled = items.join(labels.select("itemid", "label"), "itemid", "left")
    return move_columns_first(labelled, "itemid", "label")


def select_top_items(counts: DataFrame, top_n: int) -> DataFrame:
    """Return items ranked within `top_n` by event or stay-day count, with both ranks."""
    measures = counts.unpivot("itemid", ["n_events", "stay_days"], "measure", "amount")
    ranked = with_rank(
        measures, "rank", [desc("amount"), "itemid"], group_by=["measure"]
    )

    def pivot_measure(measure: str, value_col: str) -> Column:
        return F.max(when(col("measure") == measure, col(value_col)))

    items = ranked.groupBy("itemid").agg(
        pivot_measure("n_events", "amount").alias("n_events"),
        pivot_measure("stay_days", "amount").alias("stay_days"),
        pivot_measure("n_events", "rank").cast("int").alias("events_rank"),
        pivot_measure("stay_days", "rank").cast("int").alias("coverage_rank"),
    )
    return items.filter(least("events_rank", "coverage_rank") <= top_n)


def with_log_totals(
    items: DataFrame, events: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add the event log's total event, stay and item counts to every row."""
    return items.withColumns(
        {
            "total_events": counts.agg(F.sum("n_events")).scalar(),
            "total_stays": events.agg(count_distinct(STAY_KEY)).scalar(),
            "total_items": counts.agg(count("*")).scalar(),
        }
    )


def compute_completeness(
    events: DataFrame, counts: DataFrame, points: int = 100
) -> DataFrame:
    """For each k below `points`, count the stay-days that have all top-k items by coverage.

    Each stay-day is aggregated to a bitset of its items, ordered by rank. The number of trailing
    ones is the largest k it satisfies, so a single pass covers every k. `events` may be the raw
    event log or the output of `count_item_days`.
    """
    spark = events.sparkSession
    top_items = counts.orderBy(desc("stay_days"), "itemid").limit(points - 1)
    top_ids = [item.itemid for item in top_items.collect()]
    item_bits = create_small_dataframe(
        spark,
        [
            (itemid, rank // WORD_BITS, 1 << rank % WORD_BITS)
            for rank, itemid in enumerate(top_ids)
        ],
        "itemid bigint, word int, bit bigint",
    )
    prefix_length = lit(0)
    for word in reversed(range(len(top_ids) // WORD_BITS + 1)):
        bitmask = bit_or(when(col("word") == word, col("bit")).otherwise(0))
        trailing_ones = bit_count(bitmask.bitwiseXOR(bitmask + 1)) - 1
        prefix_length = trailing_ones + when(
            trailing_ones == WORD_BITS, prefix_length
        ).otherwise(0)
    complete_counts = (
        _with_chart_date(events)
        .filter(is_stay_day())
        .join(broadcast(item_bits), "itemid", "left")
        .groupBy(*STAY_DAY_KEYS)
        .agg(prefix_length.alias("depth"))
        .groupBy("depth")
        .count()
        .withColumn("required", explode(sequence(lit(0), "depth")))
        .groupBy("required")
        .agg(F.sum("count").alias("stay_days"))
    )
    itemid_by_rank = dict(enumerate(top_ids, start=1))
    curve = create_small_dataframe(
        spark,
        [(k, itemid_by_rank.get(k), min(k, len(top_ids))) for k in range(points)],
        "k int, added_itemid bigint, required int",
    )
    return curve.join(broadcast(complete_counts), "required", "left").select(
        "k", "added_itemid", zeroifnull("stay_days").alias("stay_days")
    )


def take_first_events(events: DataFrame, cap: int) -> DataFrame:
    """Return the first `cap` events in file order, for a trial run."""
    if cap < 1:
        raise ValueError(f"A cap must keep at least one row, not {cap}")
    cutoffs = nth_smallest_ids(events, "row_id", [cap])
    return events.filter(col("row_id") <= cutoffs[cap]) if cutoffs else events


def compare_caps(events: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Count the events, stays and items that `take_first_events` would retain under each cap."""
    caps = sorted(set(caps))
    cutoffs = nth_smallest_ids(events, "row_id", caps)
    smallest_cap = coalesce(
        *(when(col("row_id") <= cutoffs.get(cap, col("row_id")), cap) for cap in caps)
    )
    capped_events = events.withColumn("first_cap", smallest_cap)
    if caps[-1] in cutoffs:
        capped_events = capped_events.filter(col("row_id") <= cutoffs[caps[-1]])

    def count_new_keys(key: str, output_col: str) -> DataFrame:
        keys = capped_events.groupBy(key).agg(F.min("first_cap").alias("first_cap"))
        return keys.groupBy("first_cap").agg(count(key).alias(output_col))

    incremental_counts = (
        capped_events.groupBy("first_cap")
        .agg(count("*").alias("n_events"), F.max("row_id").alias("last_row_id"))
        .unionByName(count_new_keys(STAY_KEY, "n_stays"), allowMissingColumns=True)
        .unionByName(count_new_keys("itemid", "n_items"), allowMissingColumns=True)
    )
    cap_pairs = create_small_dataframe(
        events.sparkSession,
        [(cap, first_cap) for cap in caps for first_cap in caps if first_cap <= cap],
        "cap bigint, first_cap bigint",
    )
    return (
        cap_pairs.join(broadcast(incremental_counts), "first_cap", "left")
        .groupBy("cap")
        .agg(
            zeroifnull(F.sum("n_events")).alias("n_events"),
            F.max("last_row_id").alias("last_row_id"),
            zeroifnull(F.sum("n_stays")).alias("n_stays"),
            zeroifnull(F.sum("n_items")).alias("n_items"),
        )
    )


def _with_chart_date(events: DataFrame) -> DataFrame:
    if "chartdate" in events.columns:
        return events
    return events.withColumn("chartdate", chart_date(col("charttime")))
