"""Tests for extracting the daily panel from raw rows. All patients and readings are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import length, lit

from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    read_csv_lines,
    make_input_df,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)
from wardlens.operators import concepts, days, stays
from wardlens.plans import extraction, extraction_sql
from wardlens.plans.datasets import HOSPITAL_TABLES
from wardlens.plans.open_panel import dictionary_panel
from wardlens.session import create_small_dataframe
from wardlens.sources.csv_files import write_export
from wardlens.sources.tables import read_table

ENTRIES = [
    dict(zip(("line_no", "name", "itemid", "linksto"), entry, strict=True))
    for entry in [
        (7, "rr", 3, "chartevents"),
        (1, "hr", 1, "chartevents"),
        (2, "hr", 2, "chartevents"),
        (3, "hr", 2, "chartevents"),
        (4, "hr", 3, "chartevents"),
        (5, "smoker", 225108, "chartevents"),
        (8, None, 3, "chartevents"),
        (9, "other", 1, "ChartEvents"),
        (10, "mood", 4, "chartevents"),
    ]
]
EVENTS = [
    dict(zip(("row_id", "hadm_id", "itemid", "charttime", "value"), event, strict=True))
    for event in [
        (30, 1, 2, datetime(2201, 1, 1, 8), "70"),
        (10, 1, 1, datetime(2201, 1, 1, 7), "bad"),
        (20, 1, 1, datetime(2201, 1, 1, 12), "90"),
        (31, 1, 1, datetime(2201, 1, 1, 8), "75"),
        (40, 1, 1, datetime(2201, 1, 2), "98F"),
        (41, 1, 4, datetime(2201, 1, 2), "5"),
        (50, 1, 227687, datetime(2201, 1, 3, 23, 59, 59), "Never used"),
        (60, None, 1, datetime(2201, 1, 1), "1"),
        (61, 1, 1, None, "1"),
        (62, 1, 1, datetime(2201, 1, 4), ""),
        (63, 1, 99, datetime(2201, 1, 4), "1"),
    ]
]


@pytest.fixture
def dictionary(spark):
    return concepts.deduplicate_dictionary(
        make_input_df(spark, "concept_entries", ENTRIES)
    )


@pytest.fixture
def readings(spark, dictionary):
    return concepts.convert_events(
        make_input_df(spark, "chartevents", EVENTS), dictionary
    )


def test_dictionary_keeps_last_entry_per_item(dictionary):
    assert collect_sorted_rows(concepts.with_sibling_items(dictionary)) == [
        (1, "hr", 1, 1, [1, 2]),
        (2, "hr", 3, 1, [1, 2]),
        (3, "rr", 7, 2, [3]),
        (4, "mood", 10, 1, [4]),
        (225108, "smoker", 5, 2, [225108]),
        (227687, "tobacco", None, 1, [227687]),
    ]


def test_convert_events_nulls_unparseable_values_and_drops_incomplete_rows(readings):
    expected = {10: None, 20: 90, 30: 70, 31: 75, 40: None, 41: 5, 50: 0}
    assert dict(collect_sorted_rows(readings, "row_id", "value")) == expected


def test_salted_dictionary_join_matches_broadcast_join(spark, dictionary):
    events_df = make_input_df(spark, "chartevents", EVENTS)
    salted_df = concepts.join_concepts(events_df, dictionary, max_broadcast_items=2)
    assert "_salt" in physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        concepts.join_concepts(events_df, dictionary)
    )


def test_daily_pivot_takes_first_non_null_value_in_file_order(readings):
    daily_rows = collect_sorted_rows(
        days.pivot_daily_values(readings), "chartdate", "hr", "tobacco", "sodium"
    )
    assert daily_rows == [
        (date(2201, 1, 1), 90, None, None),
        (date(2201, 1, 3), None, 0, None),
    ]


def test_earliest_reading_can_differ_from_first_in_file_order(readings):
    earliest = collect_by_key(days.get_earliest_readings(readings), "concept")["hr"]
    assert earliest[3:] == (datetime(2201, 1, 1, 8), 70, 90, True, 3)


def test_skips_derived_columns_with_missing_inputs(spark):
    daily_df = create_small_dataframe(
        spark, [(90.0, 0.5, 70.0)], "pao2 double, fio2 double, weight_kg double"
    )
    assert days.with_derived_columns(daily_df).columns == [
        *daily_df.columns,
        "pao2_fio2",
    ]


def test_procedure_value_and_start_time_can_come_from_different_rows(spark):
    early = datetime(2201, 1, 1)
    late = datetime(2201, 1, 2)
    events = [
        (1, 1, None, 7.0),
        (2, 1, early, math.nan),
        (4, 1, late, 9.0),
        (3, 1, late, 8.0),
    ]
    events += [(5, 2, None, math.inf), (6, 3, None, 4.0)]
    events_df = create_small_dataframe(
        spark,
        events,
        "row_id long, hadm_id long, starttime timestamp_ntz, value double",
    )
    pivoted_df = stays.pivot_first_procedures(
        events_df.withColumn("itemid", lit(5)), {"tube": 5, "pump": 6}
    )
    assert collect_sorted_rows(pivoted_df) == [
        (1, early, 8, None, None),
        (2, *[None] * 4),
        (3, None, 4, None, None),
    ]


def test_diagnosis_codes_must_match_exactly(spark):
    codes = [
        (1, "5851"),
        (1, "5851"),
        (1, "5852"),
        (1, "V3000"),
        (2, "07290"),
        (2, "7290 "),
        (3, None),
    ]
    flags_df = stays.flag_comorbidities(
        create_small_dataframe(spark, codes, "hadm_id long, icd9_code string")
    )
    assert collect_sorted_rows(flags_df) == [(1, 1, 0, 0, 0, 0)]
    assert [
        n for _, n in collect_sorted_rows(stays.count_flags(flags_df.limit(0)))
    ] == [0] * 5


def test_snapshot_takes_earliest_non_null_value_per_column(spark):
    rows = [
        (1, 3, 80.0, 71.0),
        (1, 1, 70.0, None),
        (1, 2, None, 70.0),
        (2, 1, None, None),
    ]
    panel_df = create_small_dataframe(
        spark, rows, "hadm_id int, chartdate int, weight double, height double"
    )
    assert collect_sorted_rows(stays.first_known_values(panel_df)) == [
        (1, 1, 70, 70),
        (2, 1, None, None),
    ]


def test_cached_readings_are_reused_until_config_change_or_refresh(spark, tmp_path):
    def run_extraction(input_dir="in", **options):
        return extraction.concept_events(
            spark, tmp_path / input_dir, tmp_path / "out", **options
        )

    for input_dir, events in (("in", EVENTS), ("other", [])):
        write_inputs(tmp_path / input_dir, chartevents=events, concept_entries=ENTRIES)
    assert run_extraction("other").isEmpty()
    for factor in (1, 2):
        converted_df = run_extraction(
            converters={"hr": lambda text: factor * length(text)}
        )
        assert collect_by_key(converted_df, "row_id")[10].value == factor * len("bad")
    initial_rows = collect_sorted_rows(run_extraction())
    write_inputs(tmp_path / "in", chartevents=[])
    assert initial_rows and collect_sorted_rows(run_extraction()) == initial_rows
    assert run_extraction(refresh=True).isEmpty()


def test_dictionary_panel_supports_arbitrary_concept_names(spark, tiny_dir, tmp_path):
    dictionary = extraction.concept_dictionary(spark, tiny_dir).collect()
    renames = {
        "fio2": "O2 / insp. (%)",
        "sodium": "HR",
        "rr": "day",
        "lactate": "it's `odd` ",
    }
    extra_entries = [
        (row.itemid, renames[row.concept])
        for row in dictionary
        if row.concept in renames
    ]
    panel_rows = collect_by_key(
        dictionary_panel(spark, tiny_dir, tmp_path, extra_entries),
        "hadm_id",
        "chartdate",
        "concept",
    )
    panel_concepts = {concept for *_, concept in panel_rows}
    assert panel_concepts == {
        renames.get(row.concept, row.concept) for row in dictionary
    }
    for row in run_sql(extraction_sql.DAILY_TABLE, tiny_dir).to_pylist():
        for concept in ("hr", "tobacco", *renames):
            panel_row = panel_rows[
                row["hadm_id"], row["chartdate"], renames.get(concept, concept)
            ]
            assert (panel_row.day, panel_row.value) == (row["day"], row[concept])
    header = read_csv_lines(tmp_path / "dictionary_panel.csv")[0]
    assert header == read_csv_lines(tmp_path / "dictionary_snapshot.csv")[0]
    assert {"O2 / insp. (%)", "hr", "HR_2", "day_2", "bmi"} <= set(header.split(","))
    assert "pao2_fio2" not in header


def test_extraction_reads_csv_exports_and_writes_every_stage(spark, tiny_dir, tmp_path):
    for table in HOSPITAL_TABLES:
        write_export(
            read_table(spark, tiny_dir, table), tmp_path / f"{table.upper()}.csv.gz"
        )
    output_dir = tmp_path / "new" / "folder"
    extraction.stay_snapshot(spark, tmp_path, output_dir)
    panel_df = spark.read.parquet(str(output_dir / "daily_panel.parquet"))
    assert_matches_sql(panel_df, extraction_sql.DAILY_TABLE, tiny_dir)

    row_counts = {
        line.split(",")[1]: line.split(",")[2]
        for line in read_csv_lines(output_dir / "stage_counts.csv")[1]
    }
    for stage in row_counts.keys() - {"concept_events"}:
        stage_df = spark.read.csv(
            str(output_dir / f"{stage}.csv"), header=True, multiLine=True, escape='"'
        )
        assert stage_df.columns[0] == "hadm_id" and stage_df.count() == int(
            row_counts[stage]
        )
    assert len(row_counts) == 6 and read_csv_lines(output_dir / "stay_snapshot.csv")[
        0
    ] == ",".join(panel_df.columns)


def test_admissions_join_patients_without_broadcast(spark):
    admissions = [
        {
            "hadm_id": hadm_id,
            "subject_id": subject_id,
            "admittime": datetime(2101, 3, hadm_id),
        }
        for hadm_id, subject_id in [(1, 7), (2, 7), (3, 8), (4, 9)]
    ]
    patients = [{"subject_id": 7, "gender": "F"}, {"subject_id": 8, "gender": "M"}]
    details_df = stays.describe_admissions(
        make_input_df(spark, "admissions", admissions),
        make_input_df(spark, "patients", patients),
    )
    assert "BroadcastExchange" not in physical_plan(details_df)
    assert collect_sorted_rows(details_df, "hadm_id", "gender") == [
        (1, "F"),
        (2, "F"),
        (3, "M"),
    ]
