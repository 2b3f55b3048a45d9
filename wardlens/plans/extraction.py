"""Extract the daily panel from the raw hospital exports, end to end or one stage at a time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import concepts, days, stays
from wardlens.operators.counts import count_stages
from wardlens.plans.datasets import Hospital, chart_readings
from wardlens.session import run_concurrently
from wardlens.sources.outputs import OutputFolder
from wardlens.sources.tables import read_table, read_tables
from wardlens.storage.files import Location, join_path, qualify_path
from wardlens.storage.scratch import materialize
from wardlens.storage.versioned import VersionedTable
from wardlens.vocabulary import PROCEDURE_ITEMS, STAY_DAY_KEYS

CSV_DECIMALS = 5
SIDE_TABLES = ("admission_details", "comorbidity_flags", "first_procedures")


def daily_table(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Extract the panel: measurements, outcome, comorbidities and procedures per stay and date.

    Writes the panel, its intermediate tables, and the row and stay counts per stage.
    The converted chart log is also persisted, and later runs on the same input directory reuse it
    unless `refresh` is set. Downstream jobs can start from `daily_panel.parquet`.
    """
    hospital = Hospital(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    side_tables = dict(zip(SIDE_TABLES, hospital.side_tables, strict=True))

    def count_and_pivot() -> DataFrame:
        readings = concept_events(spark, input_dir, output.path, refresh)
        return materialize(days.pivot_daily_with_counts(readings))

    write_tasks = (partial(output.write_table, *table) for table in side_tables.items())
    pivoted_df, *side_dfs = run_concurrently(spark, [count_and_pivot, *write_tasks])
    daily_values = days.drop_empty_days(pivoted_df)
    panel = stays.build_daily_panel(days.with_derived_columns(daily_values), *side_dfs)
    panel = output.write_table("daily_panel", panel)
    tables = {
        "day_blocks": daily_values,
        **dict(zip(SIDE_TABLES, side_dfs)),
        "daily_panel": panel,
    }
    counts = count_stages({"concept_events": pivoted_df, **tables})
    output.write_csv(CSV_DECIMALS, **tables, stage_counts=counts)
    return panel


def stay_snapshot(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Run the full extraction and publish each panel column's first non-null value per stay."""
    output = OutputFolder(spark, output_dir)
    panel = daily_table(spark, input_dir, output.path, refresh)
    return output.publish(
        "stay_snapshot", stays.first_known_values(panel), CSV_DECIMALS
    )


def concept_dictionary(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Deduplicate the manually maintained dictionary to one concept per chart item, for review."""
    entries = read_table(spark, input_dir, "concept_entries")
    return concepts.with_sibling_items(concepts.deduplicate_dictionary(entries))


def concept_events(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    refresh: bool = False,
    converters: concepts.Converters | None = None,
) -> DataFrame:
    """Return numeric readings of mapped concepts, persisted so later runs skip the chart log scan.

    The table is rebuilt when the input path or the converters change. Set `refresh` if files have
    changed within the same input directory.
    """
    table = VersionedTable(
        spark, join_path(OutputFolder(spark, output_dir).path, "concept_events")
    )
    cache_key = qualify_path(spark, input_dir) + concepts.fingerprint_converters(
        converters
    )
    return table.read_or_build(
        partial(chart_readings, spark, input_dir, converters), refresh, cache_key
    )


def daily_first_pivot(
    spark: SparkSession, input_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Pivot and publish each concept's first value in file order, per stay and date."""
    daily_values = days.pivot_daily_values(chart_readings(spark, input_dir))
    return OutputFolder(spark, output_dir).publish(
        "day_blocks", daily_values, CSV_DECIMALS
    )


def daily_earliest_values(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Return each day's earliest readings by timestamp, flagging mismatches with file order."""
    return days.get_earliest_readings(chart_readings(spark, input_dir))


def derive_columns(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Compute body mass index, oxygenation ratio and respiratory compliance per stay and date."""
    daily_values = days.pivot_daily_values(chart_readings(spark, input_dir))
    return days.with_derived_columns(daily_values).select(
        *STAY_DAY_KEYS, *days.DERIVED_COLUMNS
    )


def admission_details(
    spark: SparkSession, input_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Publish the length of stay, outcome, gender and age for each hospital admission."""
    details = stays.describe_admissions(
        *read_tables(spark, input_dir, "admissions", "patients")
    )
    return OutputFolder(spark, output_dir).publish("admission_details", details)


def procedure_pivot(
    spark: SparkSession, input_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Publish each stay's first intubation, invasive and non-invasive ventilation, and ECMO."""
    events = read_table(spark, input_dir, "procedureevents")
    procedures = stays.pivot_first_procedures(
        events, dict(sorted(PROCEDURE_ITEMS.items()))
    )
    return OutputFolder(spark, output_dir).publish(
        "first_procedures", procedures, CSV_DECIMALS
    )


def comorbidity_flags(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Return five comorbidity flags for each stay with at least one matching billing code."""
    return stays.flag_comorbidities(read_table(spark, input_dir, "diagnoses_icd"))


def flag_prevalence(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Count the stays with each comorbidity."""
    return stays.count_flags(comorbidity_flags(spark, input_dir))
