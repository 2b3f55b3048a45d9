"""Mortality risk per patient, updated from the stored recurrent state as daily forms arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from wardlens.models.lstm import SequenceModel, State
from wardlens.models.scan import STATE_SCHEMA
from wardlens.models.scoring import score_prefixes, score_stays
from wardlens.operators.sequences import assign_segments
from wardlens.operators.skew import find_hot_keys, with_row_number
from wardlens.storage.files import Location, join_path
from wardlens.storage.scratch import materialize, temporary_tables
from wardlens.storage.versioned import VersionedTable
from wardlens.vocabulary import STAY_KEY

RISK_COLUMNS = (
    "row_id bigint, hadm_id string, day int, is_late boolean, step int, risk double"
)
LAST_STEP_COLUMNS = (
    f"hadm_id string, step int, row_id bigint, day int, score double, {STATE_SCHEMA}"
)


class RecurrentStateStore:
    """Stores each stay's latest step with its form ID, score and resulting recurrent state."""

    def __init__(self, spark: SparkSession, path: Location, model: SequenceModel):
        self.table = VersionedTable(spark, path, [STAY_KEY], LAST_STEP_COLUMNS)
        self.model = model

    def advance(self, steps: DataFrame) -> DataFrame:
        """Process a batch of steps, skipping those already processed, and return all states.

        A late form renumbers the steps after it, so the last stored step maps to a different form.
        Such a stay is rescored from its first step, so `steps` must include its full history.
        """
        states = self.table.read()
        forms = steps.select(STAY_KEY, "step", col("row_id").alias("now"))
        renumbered = forms.join(states, [STAY_KEY, "step"]).filter(
            col("now") != col("row_id")
        )
        states = states.join(renumbered, STAY_KEY, "left_anti")
        new_steps = (
            steps.join(
                states.select(STAY_KEY, col("step").alias("seen")), STAY_KEY, "left"
            )
            .filter(col("step") > zeroifnull("seen"))
            .drop("seen")
        )
        self.store_ends(attach_initial_states(states, new_steps))
        return self.table.read()

    def store_ends(self, steps: DataFrame, batch_id: int | None = None) -> None:
        """Score steps from their attached initial states and upsert each stay's final state."""
        final_states = score_stays(steps, self.model, keep_state=True)
        self.table.upsert(
            final_states.select(
                STAY_KEY, "step", "row_id", "day", "score", *State._fields
            ),
            batch_id,
        )


class RunningRisk:
    """Maintains an append-only table of per-form risk scores, one micro-batch at a time.

    State is stored in a table rather than on the executors. Patients in a micro-batch are scored
    together, as in batch scoring. Hot keys (patients with very many forms) are numbered by range
    and scored in segments.
    """

    def __init__(self, spark: SparkSession, path: Location, model: SequenceModel):
        self.risks = VersionedTable(
            spark, join_path(path, "risks"), schema=RISK_COLUMNS
        )
        self.states = RecurrentStateStore(spark, join_path(path, "states"), model)

    def add_batch(self, forms: DataFrame, batch_id: int) -> None:
        """Score a micro-batch of forms, which must have `features` and arrive in `row_id` order.

        A form is late if a later day has already been seen. The model cannot roll back, so late
        forms get no score and leave the state unchanged. A replay completes any interrupted write.
        """
        if self.states.table.holds_batch(batch_id):
            return
        with temporary_tables():
            forms = materialize(forms.select("row_id", STAY_KEY, "day", "features"))
            states = materialize(
                self.states.table.read().join(forms, STAY_KEY, "left_semi")
            )
            flagged = materialize(_flag_late_forms(forms, states))
            hot_keys = find_hot_keys(forms, STAY_KEY)
            steps = with_row_number(
                flagged.filter(~col("is_late")), "step", STAY_KEY, ["row_id"], hot_keys
            )
            steps = attach_initial_states(
                states, steps.withColumn("step", col("step") + col("seen"))
            )
            steps = assign_segments(steps) if hot_keys else steps
            if not self.risks.holds_batch(batch_id):
                scored = score_prefixes(steps, self.states.model).withColumnRenamed(
                    "score", "risk"
                )
                results = scored.unionByName(
                    flagged.filter("is_late"), allowMissingColumns=True
                )
                self.risks.append(results.drop("seen", "features"), batch_id)
            self.states.store_ends(steps, batch_id)

    def read(self) -> DataFrame:
        """Return the risk scores as of the last committed batch."""
        return self.risks.all_writes()

    def release_superseded(self) -> list[str]:
        """See `VersionedTable.release_superseded`."""
        return self.states.table.release_superseded()


def attach_initial_states(states: DataFrame, steps: DataFrame) -> DataFrame:
    """Join each stay's stored `h` and `c` to its next step as the initial state."""
    initial_states = states.select(
        STAY_KEY, (col("step") + 1).alias("step"), *State._fields
    )
    return steps.join(initial_states, [STAY_KEY, "step"], "left")


def compare_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each stay's step count and score between two snapshots of the state table."""
    baseline = before.select(
        STAY_KEY, col("step").alias("seen"), col("score").alias("score_first")
    )
    return after.join(baseline, STAY_KEY, "left").select(
        STAY_KEY,
        zeroifnull("seen").alias("steps_first"),
        (col("step") - zeroifnull("seen")).alias("steps_second"),
        "score_first",
        "score",
        *State._fields,
    )


def _flag_late_forms(forms: DataFrame, states: DataFrame) -> DataFrame:
    """Add `is_late` and `seen`, the number of steps already processed.

    The window runs over each patient's distinct days rather than individual forms.
    """
    days_desc = Window.partitionBy(STAY_KEY).orderBy(desc("day"))
    min_later_row_id = F.min("first").over(
        days_desc.rowsBetween(Window.unboundedPreceding, -1)
    )
    days = (
        forms.groupBy(STAY_KEY, "day")
        .agg(F.min("row_id").alias("first"))
        .withColumn("overtaken_at", min_later_row_id)
        .join(
            states.select(STAY_KEY, "step", col("day").alias("last_day")),
            STAY_KEY,
            "left",
        )
    )
    is_late = (col("overtaken_at") < col("row_id")) | (col("day") < col("last_day"))
    return forms.join(days, [STAY_KEY, "day"]).select(
        *forms.columns,
        is_late.eqNullSafe(True).alias("is_late"),
        zeroifnull("step").alias("seen"),
    )
