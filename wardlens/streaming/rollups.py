"""Incremental daily aggregates of chart events, updated without reprocessing history.

Readings are accepted however late they arrive, so no watermark can finalize a day and streaming
state would grow without bound. The stored table serves as the state instead. New rows are
aggregated and merged into the affected date partitions. No other partition is read or written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from wardlens.operators.columns import quoted
from wardlens.operators.coverage import ITEM_DAY, is_stay_day, count_item_days
from wardlens.operators.days import pivot_daily_values, get_first_readings
from wardlens.session import choose_partition_count
from wardlens.storage.dated import DateVersionedTable
from wardlens.storage.files import Location, join_path
from wardlens.storage.scratch import cached
from wardlens.storage.versioned import VersionedTable
from wardlens.vocabulary import PANEL_CONCEPTS, STAY_KEY, STAY_DAY_KEYS

CELL_COLUMNS = (
    "hadm_id bigint, chartdate date, concept string, value double, source_row_id bigint,"
    " n_readings bigint"
)

# Minimum and maximum number of cells (one row per stay, date and concept) per task.
CELLS_PER_TASK = (5_000, 500_000)


def repartition_by_date_range(df: DataFrame, date_col: str = "chartdate") -> DataFrame:
    """Range-partition by date and stay, choosing the partition count from the row count.

    Aggregating by stay and date and then calling `DateVersionedTable.put` needs no further shuffle.
    A date with many rows spans several partitions.
    """
    n_partitions = choose_partition_count(df.sparkSession, df.count(), *CELLS_PER_TASK)
    return df.repartitionByRange(n_partitions, date_col, STAY_KEY)


def merge_first_readings(
    stored: DataFrame, incoming: DataFrame, date_col: str = "chartdate"
) -> DataFrame:
    """Merge two `get_first_readings` results into the result for their combined readings.

    The output is partitioned by `repartition_by_date_range`.
    """
    cells = repartition_by_date_range(stored.unionByName(incoming), date_col)
    return cells.groupBy(
        cells.drop("value", "source_row_id", "n_readings").columns
    ).agg(
        min_by("value", "source_row_id").alias("value"),
        F.min("source_row_id").alias("source_row_id"),
        F.sum("n_readings").alias("n_readings"),
    )


class DailyValues(DateVersionedTable):
    """Maintains the first value and reading count per stay, date and concept."""

    def __init__(self, spark: SparkSession, path: Location):
        super().__init__(spark, path, CELL_COLUMNS)

    def add_batch(self, readings: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of readings. A batch replayed after a restart is ignored."""
        if self.holds_batch(batch_id):
            return
        with cached(get_first_readings(readings)) as incoming:
            self.put(
                merge_first_readings(self.read(self.dates_of(incoming)), incoming),
                batch_id,
            )


class ItemCoverage:
    """Maintains the chart event count and exact distinct stay-day count per item."""

    def __init__(self, spark: SparkSession, path: Location):
        self.counts = VersionedTable(
            spark,
            join_path(path, "counts"),
            ["itemid"],
            "itemid long, n_events long, stay_days long",
        )
        self.seen = DateVersionedTable(
            spark,
            join_path(path, "seen"),
            "chartdate date, hadm_id long, itemid long, batch_id long",
        )

    def add_batch(self, events: DataFrame, batch_id: int) -> None:
        """Count one micro-batch of chart events. A replay completes any interrupted write."""
        if self.counts.holds_batch(batch_id):
            return
        with cached(count_item_days(events)) as incoming:
            stay_days = incoming.filter(is_stay_day())
            dates = self.seen.dates_of(stay_days)
            if not self.seen.holds_batch(batch_id):
                batch_item_days = stay_days.select(
                    *ITEM_DAY, lit(batch_id).alias("batch_id")
                )
                item_days = repartition_by_date_range(
                    self.seen.read(dates).unionByName(batch_item_days)
                )
                earliest = item_days.groupBy(*ITEM_DAY).agg(
                    F.min("batch_id").alias("batch_id")
                )
                self.seen.put(earliest, batch_id)
            first_seen = self.seen.read(dates).filter(col("batch_id") == batch_id)
            new_days = first_seen.select("itemid", lit(0), lit(1))
            new_events = incoming.select("itemid", "n_events", lit(0))
            by_item = (
                self.counts.read().union(new_events).union(new_days).groupBy("itemid")
            )
            totals = by_item.agg(
                *(F.sum(name).alias(name) for name in ("n_events", "stay_days"))
            )
            self.counts.replace(totals, batch_id)

    def read(self) -> DataFrame:
        """Return the counts as of the last committed batch."""
        return self.counts.read()

    def release_superseded(self) -> list[str]:
        """See `DateVersionedTable.release_superseded`."""
        return self.counts.release_superseded() + self.seen.release_superseded()


class DayBlocks:
    """Maintains a wide table of daily values, with one row per stay and date.

    Each value's source row ID is stored to resolve conflicts with late readings. `change` records
    whether a merge has inserted or updated the row since the table was built.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        concepts: Sequence[str] = PANEL_CONCEPTS,
    ):
        fields = (
            f"{quoted(name)} double, {quoted(name + '_source')} bigint"
            for name in concepts
        )
        schema = f"hadm_id bigint, chartdate date, {', '.join(fields)}, change string"
        self.table = DateVersionedTable(spark, path, schema)
        self.concepts = concepts

    def build(self, readings: DataFrame) -> None:
        """Rebuild the whole table from the given readings."""
        self.table.replace_all(
            self._blocks(readings).withColumn("change", lit("unchanged"))
        )

    def merge(self, readings: DataFrame) -> None:
        """Upsert late readings, filling nulls and replacing values with a higher source row ID.

        The merge is idempotent.
        """
        with cached(self._blocks(readings)) as incoming:
            dates = self.table.dates_of(incoming)
            stored = self.table.read(dates)
            stored_structs = stored.select(*STAY_DAY_KEYS, struct("*").alias("held"))
            updates, change_conditions = {}, []
            for name in self.concepts:
                source_col = f"{name}_source"
                use_incoming = ~least(source_col, f"held.{source_col}").eqNullSafe(
                    col(f"held.{source_col}")
                )
                updates[name] = when(use_incoming, col(name)).otherwise(
                    col(f"held.{name}")
                )
                updates[source_col] = least(source_col, f"held.{source_col}")
                change_conditions.append(
                    use_incoming & ~col(name).eqNullSafe(col(f"held.{name}"))
                )
            updates["change"] = (
                when(isnull("held") | (col("held.change") == "inserted"), "inserted")
                .when(_any_of(change_conditions), "updated")
                .otherwise(col("held.change"))
            )
            joined = incoming.join(stored_structs, list(STAY_DAY_KEYS), "left")
            merged = joined.withColumns(updates).drop("held")
            unchanged = stored.join(incoming, list(STAY_DAY_KEYS), "left_anti")
            self.table.replace(unchanged.unionByName(merged), dates)

    def read(self) -> DataFrame:
        """Return the wide daily values as of the last committed merge."""
        return self.table.read().select(*STAY_DAY_KEYS, *self.concepts, "change")

    def _blocks(self, readings: DataFrame) -> DataFrame:
        return pivot_daily_values(readings, self.concepts, keep_sources=True)


def _any_of(conditions: Sequence[Column]) -> Column:
    return greatest(lit(False), *conditions)
