"""Tests that jobs return well-formed results for empty or insufficient input."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.helpers import collect_sorted_rows, write_inputs
from wardlens.plans import (
    cohorts,
    log_profiles,
    sequence_explanations,
    sequence_reports,
    tree_reports,
)
from wardlens.plans.datasets import HOSPITAL_TABLES, REGISTRY_TABLES


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, tiny_dir):
    input_dir = tmp_path_factory.mktemp("empty")
    for model_table in ("sequence_models", "boosted_trees"):
        shutil.copyfile(
            f"{tiny_dir}/{model_table}.parquet", input_dir / f"{model_table}.parquet"
        )
    return write_inputs(
        input_dir, **dict.fromkeys((*HOSPITAL_TABLES, *REGISTRY_TABLES), ())
    )


@pytest.fixture(scope="module")
def survivors_dir(tmp_path_factory, tiny_dir):
    input_dir = tmp_path_factory.mktemp("survivors")
    for table_name in HOSPITAL_TABLES:
        table = pq.read_table(f"{tiny_dir}/{table_name}.parquet")
        if table_name == "admissions":
            table = table.filter(table["deathtime"].is_null())
        pq.write_table(table, input_dir / f"{table_name}.parquet")
    return input_dir


@pytest.mark.parametrize(
    "job",
    [
        tree_reports.strongest_interactor,
        sequence_reports.accuracy_by_suffix,
        sequence_explanations.background_summary,
        sequence_explanations.risk_trajectory,
    ],
)
def test_reports_are_empty_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_fixed_shape_reports_have_zero_counts_for_empty_input(spark, empty_dir):
    assert (
        collect_sorted_rows(
            cohorts.cohort_funnel(spark, empty_dir), "n_rows", "n_stays"
        )
        == [(0, 0)] * 8
    )
    curve = collect_sorted_rows(log_profiles.completeness_curve(spark, empty_dir))
    assert curve == [(k, None, 0) for k in range(100)]
    assert collect_sorted_rows(log_profiles.limit_events(spark, empty_dir, [5])) == [
        (5, 0, None, 0, 0)
    ]
