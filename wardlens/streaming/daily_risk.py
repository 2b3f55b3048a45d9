"""Mortality risk per hospital stay and date, updated from chart events, including late ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, first, forall, row_number, zeroifnull

from wardlens.functions.text import indicator
from wardlens.functions.times import calendar_days_between, chart_date
from wardlens.models.lstm import SequenceModel
from wardlens.models.scoring import score_prefixes
from wardlens.operators.columns import feature_vector
from wardlens.operators.days import get_first_readings
from wardlens.session import choose_partition_count
from wardlens.storage.dated import DateVersionedTable
from wardlens.storage.files import Location, join_path
from wardlens.storage.scratch import materialize, temporary_tables
from wardlens.streaming.rollups import (
    CELL_COLUMNS,
    CELLS_PER_TASK,
    merge_first_readings,
)
from wardlens.vocabulary import (
    COHORT_MEASUREMENTS,
    HOSPITAL_FEATURES,
    MODEL_FLAGS,
    STAY_KEY,
    STAY_DAY_KEYS,
)

RISK_COLUMNS = "hadm_id bigint, chartdate date, day int, step int, features array<double>, risk double"


class DailyRisk:
    """Maintains each stay's daily values, which are its only state, and the derived risk scores.

    A date is scored at the end of the batch that completes its features. A late reading may change
    it or add an earlier date, so every stay in a batch is rescored from its stored values. Both
    tables are partitioned by admission date, which keeps each stay in one partition and avoids
    rewriting partitions that have no new readings.
    """

    def __init__(
        self, path: Location, details: DataFrame, flags: DataFrame, model: SequenceModel
    ):
        self.values, self.risks = (
            DateVersionedTable(
                details.sparkSession,
                join_path(path, name),
                f"{schema}, admitted date",
                "admitted",
            )
            for name, schema in (("values", CELL_COLUMNS), ("risks", RISK_COLUMNS))
        )
        self.stays = materialize(
            details.join(flags, STAY_KEY, "left").select(
                STAY_KEY,
                chart_date(col("admittime")).alias("admitted"),
                "age",
                indicator(col("gender"), "M").alias("gender"),
                *(zeroifnull(flag).alias(flag) for flag in MODEL_FLAGS),
            )
        )
        self.model = model

    def add_batch(self, readings: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of readings. A replay completes any interrupted write."""
        if self.risks.holds_batch(batch_id):
            return
        cells = get_first_readings(
            readings.filter(col("concept").isin(*COHORT_MEASUREMENTS))
        )
        with temporary_tables():
            incoming = materialize(
                cells.join(self.stays.select(STAY_KEY, "admitted"), STAY_KEY)
            )
            dates = self.values.dates_of(incoming)
            if not self.values.holds_batch(batch_id):
                self.values.put(
                    merge_first_readings(self.values.read(dates), incoming, "admitted"),
                    batch_id,
                )
            # All scoring operations are per stay, so one shuffle sized to the data covers them all.
            stored = self.values.read(dates)
            n_partitions = choose_partition_count(
                stored.sparkSession, stored.count(), *CELLS_PER_TASK
            )
            affected_stays = (
                incoming.select(STAY_KEY).distinct().repartition(n_partitions, STAY_KEY)
            )
            rescored = self._score(
                stored.repartition(n_partitions, STAY_KEY).join(
                    affected_stays, STAY_KEY
                )
            )
            unchanged = self.risks.read(dates).join(
                affected_stays, STAY_KEY, "left_anti"
            )
            self.risks.replace(unchanged.unionByName(rescored), dates, batch_id)

    def read(self) -> DataFrame:
        """Return the risk scores as of the last committed batch."""
        return self.risks.read().drop("admitted")

    def release_superseded(self) -> list[str]:
        """See `DateVersionedTable.release_superseded`."""
        return self.values.release_superseded() + self.risks.release_superseded()

    def _score(self, cells: DataFrame) -> DataFrame:
        """Score dates with complete, non-negative features, using each stay's first weight."""
        stay_window = Window.partitionBy(STAY_KEY).orderBy("chartdate")
        daily_features = (
            cells.groupBy(*STAY_DAY_KEYS)
            .pivot("concept", list(COHORT_MEASUREMENTS))
            .max("value")
            .withColumn(
                "weight_kg", first("weight_kg", ignorenulls=True).over(stay_window)
            )
            .join(self.stays, STAY_KEY)
            .select(
                *STAY_DAY_KEYS,
                "admitted",
                calendar_days_between(col("admitted"), col("chartdate")).alias("day"),
                feature_vector(HOSPITAL_FEATURES).alias("features"),
            )
            .filter((col("day") >= 0) & forall("features", lambda value: value >= 0))
            .withColumn("step", row_number().over(stay_window))
        )
        scored = score_prefixes(daily_features, self.model, keep_features=True)
        return scored.withColumnRenamed("score", "risk")
