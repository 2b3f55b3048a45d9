"""Reshape stays into steps, fixed-length windows and full-sequence matrices.

Sequences are stored in long format: one row per step, with the stay key, a 1-based `step`, the
stay's `split`, `length` and `death`, and a `features` vector. This format supports stays of any
length and is the input to the models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from wardlens.functions.numbers import array_sum, is_padding
from wardlens.operators.columns import feature_vector
from wardlens.operators.ordering import with_rank, with_running_totals
from wardlens.session import broadcast_if_small, get_shuffle_partitions
from wardlens.vocabulary import STAY_KEY

ADMISSION, DISCHARGE = "admission", "discharge"

# Optional column in a steps table: the first step of the segment that the row belongs to.
SEGMENT = "segment"


def is_last_step() -> Column:
    """Return a predicate that matches the last step of a sequence."""
    return col("step") == col("length")


def assign_segments(steps: DataFrame, size: int = 512) -> DataFrame:
    """Split stays into segments so that a model can distribute a very long stay across tasks."""
    return steps.withColumn(SEGMENT, col("step") - (col("step") - 1) % size)


def summarise_stays(days: DataFrame) -> DataFrame:
    """Aggregate to one row per stay, with its day count (`length`) and outcome."""
    return days.groupBy(STAY_KEY).agg(
        count("*").cast("int").alias("length"), F.max("death").alias("death")
    )


def build_daily_steps(
    days: DataFrame, stays: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert daily rows to model steps ordered by date. `stays` must have a `split`.

    Window partitions are bounded at one row per calendar day. The sort-merge join shares the
    window's shuffle. Without the hint, Spark would estimate the size of `days` from its compressed
    files and broadcast it, even though the feature vectors are many times larger.
    """
    step = row_number().over(Window.partitionBy(STAY_KEY).orderBy("chartdate"))
    vectors = days.select(
        STAY_KEY, "chartdate", *keep, feature_vector(features).alias("features")
    )
    return (
        vectors.hint("merge")
        .join(stays, STAY_KEY)
        .select(
            STAY_KEY,
            step.alias("step"),
            "chartdate",
            *keep,
            "split",
            "length",
            "death",
            "features",
        )
    )


def take_window(steps: DataFrame, n_days: int, anchor: str) -> DataFrame:
    """Return each stay's first or last `n_days` steps, renumbered from 1. Drop shorter stays."""
    if anchor not in (ADMISSION, DISCHARGE):
        raise ValueError(
            f"The anchor must be {ADMISSION!r} or {DISCHARGE!r}, not {anchor!r}"
        )
    if n_days < 1:
        raise ValueError(f"A window needs at least one day, not {n_days}")
    offset = col("length") - n_days if anchor == DISCHARGE else lit(0)
    return (
        steps.filter(col("length") >= n_days)
        .withColumns({"step": col("step") - offset, "length": lit(n_days)})
        .filter(col("step").between(1, n_days))
        .drop(SEGMENT)
    )


def flatten_windows(steps: DataFrame, n_days: int, anchor: str) -> DataFrame:
    """Return one row per stay, with the window's daily vectors concatenated into `features`."""
    grouped = take_window(steps, n_days, anchor).groupBy(STAY_KEY, "split", "death")
    return grouped.agg(flatten(_collect_ordered_features()).alias("features"))


def window_input_names(features: Sequence[str], n_days: int) -> list[str]:
    """Return the feature names of a flattened window. Single-day windows have no day suffix."""
    if n_days == 1:
        return list(features)
    return [f"{name}_day{day}" for day in range(1, n_days + 1) for name in features]


def vector_to_columns(
    df: DataFrame, names: Sequence[str], vector_col: str = "features"
) -> DataFrame:
    """Replace a vector column with one named column per element."""
    element_cols = {
        name: col(vector_col)[position] for position, name in enumerate(names)
    }
    return df.withColumns(element_cols).drop(vector_col)


def index_sequences(stays: DataFrame) -> DataFrame:
    """Compute each stay's 0-based index, step offsets and length rank within its split."""
    counts = stays.select(STAY_KEY, "split", "length", "stay_no", lit(1).alias("stays"))
    indexed = with_running_totals(
        counts, ["stays", "length"], ["stay_no"], ["split"]
    ).select(
        STAY_KEY,
        "split",
        "length",
        col("stays_before").alias("seq_no"),
        col("length_before").alias("start_offset"),
        (col("length_before") + col("length")).alias("end_offset"),
    )
    ranked = with_rank(indexed, "length_rank", [desc("length"), "seq_no"], ["split"])
    return ranked.withColumn("length_rank", col("length_rank") - 1)


def nth_longest(stays: DataFrame, length_rank: int) -> DataFrame:
    """Return the nth longest stay (0-based), or the shortest if `length_rank` is out of range."""
    longest = stays.orderBy(desc("length"), "stay_no").limit(length_rank + 1)
    return longest.orderBy("length", desc("stay_no")).limit(1)


def assemble_sequences(steps: DataFrame) -> DataFrame:
    """Collect each stay's vectors into a `steps` matrix, for tools that expect tensors.

    Each stay must fit in a single row, so the models in this package do not use this format.
    """
    return steps.groupBy(STAY_KEY, "split", "length", "death").agg(
        _collect_ordered_features().alias("steps")
    )


def pad_sequences(
    sequences: DataFrame,
    stays: DataFrame,
    min_length: int = 0,
    by: Sequence[str] = ("split",),
) -> DataFrame:
    """Right-pad sequences with zeros to their group's longest stay, or `min_length` if greater."""
    max_lengths = broadcast_if_small(
        stays.groupBy(*by).agg(F.max("length").alias("longest"))
    )
    pad_length = greatest("longest", lit(min_length)) - col("length")
    zero_step = array_repeat(lit(0.0), F.size(col("steps")[0]))
    return (
        sequences.join(max_lengths, list(by))
        .withColumn("steps", concat("steps", array_repeat(zero_step, pad_length)))
        .select(sequences.columns)
    )


def with_length_band(stays: DataFrame) -> DataFrame:
    """Add `band`, the smallest power of two that is at least the stay's length."""
    n_bits = when(col("length") > 1, F.length(F.bin(col("length") - 1))).otherwise(0)
    return stays.withColumn("band", F.pow(2, n_bits).cast("int"))


def slice_ranges(steps: DataFrame) -> DataFrame:
    """Return the slices of `slice_sequences` as step ranges, with one compact row per slice.

    Ranges run from `first_step` to `last_step` inclusive, and are empty if `last_step` is smaller.
    """
    k, length = col("step"), col("length")
    slice_bounds = {
        "first_k": (1, k),
        "last_k": (length - k + 1, length),
        "without_last_k": (1, length - k),
    }
    slices = (
        struct(
            lit(kind).alias("slice"),
            lit(first).alias("first_step"),
            last.alias("last_step"),
        )
        for kind, (first, last) in slice_bounds.items()
    )
    return steps.select(
        STAY_KEY, k.alias("k"), "length", "death", inline(array(*slices))
    )


def slice_sequences(sequences: DataFrame, slices_per_block: int = 64) -> DataFrame:
    """Return the first k, last k and all but the last k steps, for each k up to a stay's length.

    Output size is quadratic in stay length, so blocks of k values are repartitioned across tasks.
    """
    k, length = col("k"), col("length")
    block_starts = explode(sequence(lit(1), length, lit(slices_per_block)))
    blocks = sequences.withColumn("k", block_starts)
    repartitioned = blocks.repartition(
        get_shuffle_partitions(sequences.sparkSession), STAY_KEY, "k"
    )
    k_values = explode(sequence(k, least(k + slices_per_block - 1, length)))
    return repartitioned.withColumn("k", k_values).select(
        STAY_KEY,
        "k",
        "length",
        "death",
        F.slice("steps", 1, k).alias("first_k"),
        F.slice("steps", -k, k).alias("last_k"),
        F.slice("steps", 1, length - k).alias("without_last_k"),
    )


def unpad_sequences(sequences: DataFrame) -> DataFrame:
    """Remove padding and explode `steps` to one row per step, with running and overall totals."""
    unpadded = sequences.withColumn(
        "steps", F.filter("steps", lambda step: ~is_padding(step))
    )
    steps = unpadded.withColumns(
        {"length": F.size("steps"), "total": array_sum(flatten("steps"))}
    )
    step = col("position") + 1
    return (
        steps.select("*", posexplode("steps").alias("position", "features"))
        .withColumns(
            {
                "step": step,
                "features": col("features").cast("array<double>"),
                "running_total": array_sum(flatten(F.slice("steps", 1, step))),
            }
        )
        .drop("steps", "position")
    )


def _collect_ordered_features() -> Column:
    return sort_array(collect_list(struct("step", "features")))["features"]
