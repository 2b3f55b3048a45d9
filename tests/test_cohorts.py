"""Tests for cohort cleaning, selection and splitting. All patient data is synthetic."""

import math

import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    read_csv_lines,
    make_input_df,
    collect_sorted_rows,
)
from wardlens.operators import cleaning, cohort, registry, splits
from wardlens.operators.columns import select_and_rename
from wardlens.plans import cohorts, cohorts_sql, model_inputs_sql
from wardlens.plans.datasets import Registry
from wardlens.session import create_small_dataframe
from wardlens.sources.csv_files import csv_writer
from wardlens.sources.schemas import TABLE_SCHEMAS
from wardlens.sources.tables import read_table


def make_complete_record(table, **overrides):
    """Build a registry record with a default for every column, then apply the overrides."""
    defaults = {"string": "2201-01-05", "double": 1.0, "int": 1, "bigint": 1}
    record = {
        name: defaults[data_type]
        for name, data_type in TABLE_SCHEMAS[table].columns.items()
    }
    return record | {"final_outcome_unknown": 0} | overrides


def test_cleaning_propagates_first_weight_before_dropping_rows(spark):
    rows = [
        (1, 1, "M", None, None, None, 80.0),
        (1, 2, "M", 70.0, None, None, -1.0),
        (1, 3, "M", 75.0, 66.0, None, 0.0),
        (2, 1, "F", -70.0, None, None, 80.0),
        (2, 2, "F", 70.0, None, None, 80.0),
        (3, 1, "m", None, None, None, None),
    ]
    columns = "weight_kg double, height_inches double, bmi double, hr double"
    panel = create_small_dataframe(
        spark, rows, f"hadm_id int, chartdate int, gender string, {columns}"
    )
    assert collect_sorted_rows(cohort.clean_days(panel)) == [
        (1, 1, 1, 70, 66, None, 80),
        (1, 3, 1, 70, 66, None, 0),
        (3, 1, 0, None, None, None, None),
    ]


@pytest.mark.parametrize(("zeros", "kept"), [(0, 1), (16, 17), (17, 17)])
def test_drops_outliers_at_four_stddevs_and_ignores_constant_columns(
    spark, zeros, kept
):
    df = create_small_dataframe(
        spark, [(0.0, 0.1)] * zeros + [(1.0, 0.1)], "x double, constant double"
    )
    assert cleaning.drop_outliers(df, ["x", "constant"]).count() == kept


def test_final_day_rules_are_increasingly_strict(spark):
    observed = {1: [0, 1, 2], 2: [0, 2], 3: [1, 2], 4: [0, 1], 5: [2, 3]}
    rows = [(stay, day, 2) for stay, days in observed.items() for day in days]
    days = create_small_dataframe(
        spark, rows, "hadm_id int, day int, days_to_disch int"
    )
    rule_results = [
        row[-3:] for row in collect_sorted_rows(cohort.compare_final_day_rules(days))
    ]
    assert [sum(passed) for passed in rule_results] == [3, 2, 1, 0, 0]
    assert collect_sorted_rows(cohort.keep_final_day_stays(days)) == rows[:7]


def test_registry_cohort_keeps_complete_forms_of_eligible_patients(spark):
    patients = [
        make_complete_record(
            "registry_patients", pin="a", site=None, final_outcome_unknown=None
        ),
        make_complete_record("registry_patients", pin="b", final_outcome_unknown=1),
        make_complete_record("registry_patients", pin="c", weight=math.nan),
        make_complete_record("registry_patients", pin="d", sex=""),
        make_complete_record(
            "registry_patients", pin="e", date_outcome="?", date_discharge="?"
        ),
    ]
    overrides = [
        {"remark": None},
        {},
        {"day": 0},
        {"ph": -math.inf},
        {"date_daily": ""},
    ]
    overrides += [{"pin": pin} for pin in ("e", "A", "a ", None, "b", "c", "d")]
    forms = [
        make_complete_record("registry_daily", pin="a", row_id=n) | override
        for n, override in enumerate(overrides)
    ]
    patients = make_input_df(spark, "registry_patients", patients)
    forms = make_input_df(spark, "registry_daily", forms)
    assert collect_sorted_rows(registry.select_forms(patients, forms), "row_id") == [
        (0,),
        (1,),
        (5,),
    ]
    strict_cohort = registry.select_forms(
        registry.filter_by_final_form(patients, forms), forms
    )
    assert collect_sorted_rows(strict_cohort, "row_id") == [(0,), (1,)]


def test_hot_key_handling_does_not_change_registry_steps(spark, tiny_dir, fragmented):
    source = Registry(spark, tiny_dir)
    source.hot_pins = [
        pin for (pin,) in collect_sorted_rows(source.patients, "pin")[::2]
    ]
    assert_matches_sql(
        source.steps.drop("segment"), model_inputs_sql.REGISTRY_STEPS, tiny_dir
    )


def test_registry_cohort_can_be_built_from_csv(spark, tiny_dir, tmp_path):
    csv_writer(read_table(spark, tiny_dir, "registry_patients")).save(
        str(tmp_path / "patients.csv")
    )
    csv_writer(read_table(spark, tiny_dir, "registry_daily")).save(
        str(tmp_path / "daily.csv")
    )
    forms = cohorts.registry_cohort(spark, tmp_path, tmp_path / "out")
    assert_matches_sql(forms, cohorts_sql.REGISTRY_COHORT, tiny_dir)
    assert (
        len(read_csv_lines(tmp_path / "out" / "registry_cohort.csv")[1])
        == forms.count()
    )


def test_select_and_rename_reports_missing_column(spark):
    df = create_small_dataframe(spark, [(1, 2, 3)], "a int, b int, c int")
    assert select_and_rename(df, {"c": "a", "a": "z"}).first().asDict() == {
        "a": 3,
        "z": 1,
    }
    with pytest.raises(ValueError, match="lacks these columns: d"):
        select_and_rename(df, {"a": "z", "d": "y"})


@pytest.mark.parametrize(
    ("n", "share", "n_test"), [(9, 0.2, 1), (4, 0.2, 0), (100, 0.29, 29)]
)
def test_assigns_leading_fraction_of_stays_to_test_split(
    spark, fragmented, n, share, n_test
):
    stays = splits.assign_split(spark.range(n).toDF("hadm_id"), share)
    assert collect_sorted_rows(stays) == [
        (i, i + 1, "test" if i < n_test else "train") for i in range(n)
    ]


def test_class_weights_use_only_training_split(spark):
    rows = [("test", 1)] * 5 + [("train", 0)] * 4 + [("train", 1)]
    weighted_df = splits.with_class_weights(
        create_small_dataframe(spark, rows, "split string, death int")
    )
    assert collect_sorted_rows(weighted_df.distinct()) == [
        ("test", 1, None),
        ("train", 0, 1),
        ("train", 1, 2),
    ]


def test_folds_are_stratified_by_outcome(spark, fragmented):
    stays = spark.range(8).select(
        col("id").alias("hadm_id"), (col("id") % 2).alias("death")
    )
    assert [row[-1] for row in collect_sorted_rows(splits.assign_folds(stays, 3))] == [
        0,
        0,
        1,
        1,
        2,
        2,
        0,
        0,
    ]


def test_leakage_check_counts_shared_ids_and_reports_empty_splits(spark):
    rows = [("train", 1), ("train", 1), ("train", 2), ("test", 1), ("test", 3)]
    assignments = create_small_dataframe(spark, rows, "split string, person int")
    checks = {"some": (assignments, "person"), "none": (assignments.limit(0), "person")}
    report = collect_by_key(splits.check_leakage(checks), "check_name", "split")
    assert report["some", "train"][2:] == (3, 2, 2, 1)
    assert report["some", "test"][2:] == (2, 2, 1, 1)
    assert report["none", "train"][2:] == report["none", "test"][2:] == (0, 0, 0, 0)
