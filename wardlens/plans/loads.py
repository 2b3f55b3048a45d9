"""Incremental load jobs. Each run updates a table stored in `output_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.datasets import (
    MORTALITY_MODEL,
    Registry,
    chart_readings,
    load_registry_model,
)
from wardlens.storage.files import Location, join_path
from wardlens.streaming.risk import RecurrentStateStore
from wardlens.streaming.rollups import DayBlocks


def merge_chart_load(
    spark: SparkSession, input_dir: Location, output_dir: Location
) -> DataFrame:
    """Merge a chart event batch into the stored daily values without rereading earlier batches."""
    daily_store = DayBlocks(spark, join_path(output_dir, "merged_day_blocks"))
    write_batch = daily_store.merge if daily_store.table.exists() else daily_store.build
    write_batch(chart_readings(spark, input_dir))
    return daily_store.read()


def advance_registry_states(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location,
    model: str = MORTALITY_MODEL,
) -> DataFrame:
    """Score the registry days added since the last run, resuming from each stay's saved state.

    A stay with a late-arriving form for an earlier day is rescored from the start. Use a new output
    directory after editing a form in place or when switching models.
    """
    saved_model = load_registry_model(spark, input_dir, model)
    state_store = RecurrentStateStore(
        spark, join_path(output_dir, "registry_states"), saved_model.model
    )
    return state_store.advance(Registry(spark, input_dir).steps)
