"""Distributed ranks and running totals over groups of any size, up to a whole table.

A window function processes each group in a single task. These operators range-partition the rows
instead. Each partition is processed independently and then offset by the totals of the preceding
partitions, so only one summary row per partition and group needs to be combined.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from wardlens.session import broadcast_if_small, create_small_dataframe
from wardlens.storage.scratch import materialize

Order = Sequence[Column | str]

RANGE_KEY = ["_group", "_range"]
ID_BLOCK_BITS = 16


def with_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Order,
    group_by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must have no ties.

    If `size` is given, a column of that name holds the number of rows in the group.
    """
    partitioned = materialize(
        _range_partition(df, order_by, group_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumn("_position", monotonically_increasing_id())
    )
    range_stats = partitioned.groupBy(*RANGE_KEY).agg(
        count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    new_cols = [
        (col("_rows_before") + col("_position") - col("_first") + 1).alias(rank_col)
    ]
    if size:
        new_cols.append(col("_rows_total").alias(size))
    return partitioned.join(
        _compute_range_offsets(range_stats, ["_rows"]), RANGE_KEY
    ).select(*df.columns, *new_cols)


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Order,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add per-group running totals for each of `value_cols`. `order_by` must have no ties.

    Adds `<column>_before`, which excludes the current row, and the group's `<column>_total`.
    """
    partitioned = materialize(_range_partition(df, order_by, group_by))
    range_stats = partitioned.groupBy(*RANGE_KEY).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    range_window = Window.partitionBy(*RANGE_KEY).orderBy(*order_by)
    running_totals = {
        f"{name}_before": col(f"{name}_before")
        + _exclusive_running_sum(name, range_window)
        for name in value_cols
    }
    return (
        partitioned.join(_compute_range_offsets(range_stats, value_cols), RANGE_KEY)
        .withColumns(running_totals)
        .drop(*RANGE_KEY)
    )


def nth_smallest_ids(
    df: DataFrame, id_column: str, positions: Iterable[int]
) -> dict[int, int]:
    """Return the ID at each 1-based position in ascending order, omitting out-of-range positions.

    IDs must be unique integers. To avoid a global sort, they are counted in blocks of consecutive
    values, whose size is bounded by uniqueness. Only blocks with a requested position are sorted.
    """
    ids = df.select(
        col(id_column).alias("id"), shiftright(id_column, ID_BLOCK_BITS).alias("block")
    )
    blocks = with_running_totals(ids.groupBy("block").count(), ["count"], ["block"])
    targets = (
        blocks.withColumn("position", explode(lit(sorted(set(positions)))))
        .withColumn("place", col("position") - col("count_before"))
        .filter(col("place").between(1, col("count")))
        .select("block", "place", "position")
        .collect()
    )
    targets_df = create_small_dataframe(
        df.sparkSession, targets, "block bigint, place bigint, position bigint"
    )
    matched_df = (
        ids.filter(col("block").isin([target.block for target in targets]))
        .withColumn(
            "place", row_number().over(Window.partitionBy("block").orderBy("id"))
        )
        .join(targets_df, ["block", "place"])
    )
    return dict(matched_df.select("position", "id").collect())


def _range_partition(
    df: DataFrame, order_by: Order, group_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows. Spark samples the bounds, so materialize the result before use."""
    group_key = struct(*group_by) if group_by else lit(0)
    return df.repartitionByRange(*group_by, *order_by).withColumns(
        {"_group": group_key, "_range": spark_partition_id()}
    )


def _compute_range_offsets(
    range_stats: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy("_group").orderBy("_range")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range_stats.select(
        *range_stats.drop(*value_cols).columns,
        *(
            _exclusive_running_sum(name, window).alias(f"{name}_before")
            for name in value_cols
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"{name}_total")
            for name in value_cols
        ),
    )
    return broadcast_if_small(offsets)


def _exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value_col).over(cumulative_window) - col(value_col)
