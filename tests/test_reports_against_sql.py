"""Check that each report with a reference SQL query matches it and has a scalable physical plan."""

import re

import pytest

from tests.helpers import assert_matches_sql, jobs_with_sql, physical_plan
from wardlens.operators.days import pivot_daily_values
from wardlens.plans import (
    cohorts,
    cohorts_sql,
    extraction,
    extraction_sql,
    log_profiles,
    log_profiles_sql,
    model_inputs,
    model_inputs_sql,
    profiles,
    profiles_sql,
    sequence_explanations,
    sequence_explanations_sql,
    sequence_reports,
    sequence_reports_sql,
    tree_reports,
    tree_reports_sql,
)
from wardlens.plans.datasets import chart_readings

DATA_REPORTS = {
    **jobs_with_sql(extraction, extraction_sql),
    **jobs_with_sql(cohorts, cohorts_sql),
    **jobs_with_sql(log_profiles, log_profiles_sql),
    **jobs_with_sql(profiles, profiles_sql),
    **jobs_with_sql(model_inputs, model_inputs_sql),
}
REPORTS = {
    **DATA_REPORTS,
    **jobs_with_sql(tree_reports, tree_reports_sql),
    **jobs_with_sql(sequence_reports, sequence_reports_sql),
    **jobs_with_sql(sequence_explanations, sequence_explanations_sql),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, tiny_dir, name):
    job, query = REPORTS[name]
    result_df = job(spark, tiny_dir)
    assert_matches_sql(result_df, query, tiny_dir)
    plan = physical_plan(result_df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert name not in DATA_REPORTS or not re.search("Python|InArrow|InPandas", plan)


def test_daily_pivot_pushes_down_filters_and_shuffles_once(spark, tiny_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = physical_plan(pivot_daily_values(chart_readings(spark, tiny_dir)))
    assert re.search(r"PushedFilters: .*In\(itemid", plan)
    assert "storetime" not in plan and "valueuom" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min_by" in plan and "SortAggregate" not in plan
