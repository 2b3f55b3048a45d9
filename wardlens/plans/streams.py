"""Streaming jobs that read Parquet files from `arrivals_dir` and static tables from `input_dir`.

Each run resumes from the checkpoint in `output_dir`, processes all available files and returns
the current result table. If `interval` is set, the job runs continuously instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.concepts import convert_events, deduplicate_dictionary
from wardlens.operators.coverage import with_labels
from wardlens.operators.registry import select_forms, with_features
from wardlens.operators.stays import describe_admissions, flag_comorbidities
from wardlens.plans.datasets import (
    HOSPITAL_MODEL,
    MORTALITY_MODEL,
    load_hospital_model,
    load_registry_model,
)
from wardlens.sources.tables import read_table, read_tables
from wardlens.storage.files import Location, join_path
from wardlens.streaming.daily_risk import DailyRisk
from wardlens.streaming.feeds import process_stream, read_file_stream, run_stream
from wardlens.streaming.landing import LandingZone
from wardlens.streaming.risk import RunningRisk
from wardlens.streaming.rollups import DailyValues, ItemCoverage

CHART_BATCH_BYTES = 16 << 30
FORM_BATCH_BYTES = 64 << 20


def land_chart_rows(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location,
    arrivals_dir: Location,
    batch_bytes: int = CHART_BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Convert new chart events, write valid rows to the landing zone and quarantine the rest."""
    dictionary = deduplicate_dictionary(read_table(spark, input_dir, "concept_entries"))
    events = read_file_stream(spark, arrivals_dir, "chartevents", batch_bytes)
    zone = LandingZone(spark, join_path(output_dir, "readings"))
    run_stream(
        zone.writer(events, dictionary),
        _checkpoint_path(output_dir, "readings"),
        interval,
    )
    return zone.summary()


def track_daily_values(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location,
    arrivals_dir: Location,
    batch_bytes: int = CHART_BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each stay's daily concept values, with no cutoff for late events."""
    dictionary = deduplicate_dictionary(read_table(spark, input_dir, "concept_entries"))
    readings = convert_events(
        read_file_stream(spark, arrivals_dir, "chartevents", batch_bytes), dictionary
    )
    daily_values = DailyValues(spark, join_path(output_dir, "daily_values"))
    return process_stream(
        readings, daily_values, _checkpoint_path(output_dir, "daily_values"), interval
    )


def track_daily_risk(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location,
    arrivals_dir: Location,
    batch_bytes: int = CHART_BATCH_BYTES,
    interval: str | None = None,
    model: str = HOSPITAL_MODEL,
) -> DataFrame:
    """Maintain mortality risk per hospital stay and date, rescoring when late events arrive."""
    entries, admissions, patients, diagnoses = read_tables(
        spark, input_dir, "concept_entries", "admissions", "patients", "diagnoses_icd"
    )
    risk = DailyRisk(
        join_path(output_dir, "daily_risk"),
        describe_admissions(admissions, patients),
        flag_comorbidities(diagnoses),
        load_hospital_model(spark, input_dir, model).model,
    )
    events = read_file_stream(spark, arrivals_dir, "chartevents", batch_bytes)
    readings = convert_events(events, deduplicate_dictionary(entries))
    return process_stream(
        readings, risk, _checkpoint_path(output_dir, "daily_risk"), interval
    )


def track_item_coverage(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location,
    arrivals_dir: Location,
    batch_bytes: int = CHART_BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each item's event count and stay-day coverage as chart events arrive."""
    labels = read_table(spark, input_dir, "d_items")
    raw_events = read_file_stream(spark, arrivals_dir, "chartevents", batch_bytes)
    events = raw_events.select("itemid", "hadm_id", "charttime")
    coverage = ItemCoverage(spark, join_path(output_dir, "item_coverage"))
    counts = process_stream(
        events, coverage, _checkpoint_path(output_dir, "item_coverage"), interval
    )
    return with_labels(counts, labels)


def track_running_risk(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location,
    arrivals_dir: Location,
    batch_bytes: int = FORM_BATCH_BYTES,
    interval: str | None = None,
    model: str = MORTALITY_MODEL,
) -> DataFrame:
    """Append one mortality risk score per incoming registry form; scores are never updated."""
    lstm = load_registry_model(spark, input_dir, model).model
    patients = read_table(spark, input_dir, "registry_patients")
    forms = select_forms(
        patients, read_file_stream(spark, arrivals_dir, "registry_daily", batch_bytes)
    )
    risk = RunningRisk(spark, join_path(output_dir, "running_risk"), lstm)
    return process_stream(
        with_features(forms),
        risk,
        _checkpoint_path(output_dir, "running_risk"),
        interval,
    )


def _checkpoint_path(output_dir: Location, stream_name: str) -> str:
    return join_path(output_dir, "checkpoints", stream_name)
