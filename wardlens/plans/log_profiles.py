"""Profile the full chart log to support feature selection before a cohort is built."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import coverage
from wardlens.operators.statistics import approximate_quartiles
from wardlens.plans.datasets import chart_readings
from wardlens.session import run_concurrently
from wardlens.sources.outputs import OutputFolder
from wardlens.sources.tables import read_table_staged, read_table
from wardlens.storage.files import Location
from wardlens.storage.scratch import materialize

TRIAL_CAPS = (1_000, 100_000, 10_000_000, 100_000_000)


def item_profile(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    top: int = 300,
) -> DataFrame:
    """Return the top chart items by frequency or coverage, with labels and chart log totals.

    Writes this profile and the completeness curve from a single scan of the log.
    """
    labels = read_table(spark, input_dir, "d_items")
    item_days = materialize(
        coverage.count_item_days(read_table(spark, input_dir, "chartevents"))
    )
    output = OutputFolder(spark, output_dir)
    counts = materialize(coverage.sum_item_days(item_days))

    def publish_profile() -> DataFrame:
        top_items = coverage.with_labels(coverage.select_top_items(counts, top), labels)
        return output.publish(
            "item_profile", coverage.with_log_totals(top_items, item_days, counts)
        )

    def publish_curve() -> None:
        output.write_csv(
            completeness_curve=coverage.compute_completeness(item_days, counts)
        )

    profile, _ = run_concurrently(spark, [publish_profile, publish_curve])
    return profile


def completeness_curve(
    spark: SparkSession, input_dir: Location, points: int = 100
) -> DataFrame:
    """Count the stay-days that remain complete as more top-coverage items are required."""
    item_days = materialize(
        coverage.count_item_days(read_table(spark, input_dir, "chartevents"))
    )
    return coverage.compute_completeness(
        item_days, coverage.sum_item_days(item_days), points
    )


def limit_events(
    spark: SparkSession, input_dir: Location, caps: Sequence[int] = TRIAL_CAPS
) -> DataFrame:
    """Count the rows, stays and items in the chart log's first N rows, for each N in `caps`."""
    return coverage.compare_caps(
        read_table_staged(spark, input_dir, "chartevents"), caps
    )


def approx_item_coverage(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Estimate the distinct stay and stay-day counts per item in a single pass."""
    return coverage.estimate_item_coverage(read_table(spark, input_dir, "chartevents"))


def approx_concept_quartiles(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Compute each concept's value range and approximate quartiles to help detect mixed units."""
    return approximate_quartiles(chart_readings(spark, input_dir), "value", ["concept"])
