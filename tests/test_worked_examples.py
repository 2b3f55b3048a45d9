"""Check aggregations on small synthetic inputs against hand-calculated results."""

import pytest

from tests.helpers import collect_sorted_rows, make_steps_df, write_inputs
from wardlens.explain.summaries import summarise_interactions
from wardlens.operators import counts, coverage, metrics, sequences, statistics
from wardlens.operators.registry import FORM_COLUMNS, PATIENT_COLUMNS
from wardlens.plans.cohorts import registry_funnel
from wardlens.session import create_small_dataframe


def test_outcome_shares(spark):
    rows = [("a", 0, 2), ("a", 0, 4), ("a", 0, 9), ("a", 1, 1), ("b", 1, 7)]
    members = create_small_dataframe(
        spark, rows, "population string, death int, days_to_disch int"
    )
    assert collect_sorted_rows(counts.outcome_shares(members)) == [
        ("a", 0, 3, 0.75, 5),
        ("a", 1, 1, 0.25, 1),
        ("b", 1, 1, 1, 7),
    ]


def test_counts_by_day_and_by_length(spark):
    steps = create_small_dataframe(
        spark, [("a", 1), ("a", 1), ("b", 1), ("b", 3)], "hadm_id string, day int"
    )
    assert collect_sorted_rows(counts.count_by_day(steps)) == [(1, 3, 2), (3, 1, 1)]
    rows = [(2, 1, 0.9), (2, 1, 0.5), (2, 0, 0.5), (5, 0, 0.6)]
    stays = create_small_dataframe(spark, rows, "length int, death int, score double")
    assert collect_sorted_rows(counts.count_by_length(stays)) == [
        (2, 1, 3, 2, 1),
        (5, 4, 1, 0, 1),
    ]
    assert collect_sorted_rows(metrics.count_errors_by_length(stays)) == [
        (2, 2, 1, 1, 1, 1, 0),
        (5, 0, 1, 0, 0, 0, 1),
    ]


def test_histograms_share_bins_across_outcomes_and_drop_binary_features(spark):
    rows = [(0, 10.0, 0.0), (0, 19.0, 1.0), (1, 20.0, 1.0), (1, 30.0, 0.0)]
    first_days = create_small_dataframe(
        spark, rows, "death int, hr double, flag double"
    )
    histograms = statistics.compute_histograms(
        statistics.count_values(first_days, ["hr", "flag"], ["death"]), 2
    )
    assert collect_sorted_rows(statistics.drop_binary_features(histograms)) == [
        ("hr", 0, 0, 10, 30, 2),
        ("hr", 1, 1, 10, 30, 2),
    ]


def test_trend_outcomes_excludes_unchanged_values(spark):
    rows = [(1, [80, 90]), (0, [80, 81]), (1, [80, 80]), (0, [80, 70])]
    windows = create_small_dataframe(spark, rows, "death int, features array<double>")
    assert collect_sorted_rows(statistics.trend_outcomes(windows, ["hr"])) == [
        ("hr", "fell", 1, 0, 0),
        ("hr", "rose", 2, 1, 0.5),
    ]


def test_compares_stateless_and_stateful_scores(spark):
    rows = [
        ("test", 0.25, 0.75),
        ("test", 0.25, 0.5),
        ("test", 0.5, 0.25),
        ("test", 0.5, 0.5),
    ]
    steps = create_small_dataframe(
        spark, rows, "split string, stateless_score double, stateful_score double"
    )
    assert collect_sorted_rows(metrics.compare_step_scores(steps)) == [
        ("test", 4, 0.375, 0.5, 2, 1, 1)
    ]


def test_interaction_summaries(spark):
    rows = [("a", "a", 2.0), ("a", "b", -3.0), ("a", "b", 1.0)]
    interactions = create_small_dataframe(
        spark, rows, "feature_a string, feature_b string, phi double"
    )
    assert collect_sorted_rows(summarise_interactions(interactions)) == [
        ("a", "a", True, 2, 2, 2, 2),
        ("a", "b", False, 2, -1, -3, 1),
    ]


def test_select_top_items_uses_either_rank_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, 50, 2), (2, 50, 3), (3, 9, 9), (4, 8, 1)]
    items = create_small_dataframe(
        spark, rows, "itemid long, n_events long, stay_days long"
    )
    assert collect_sorted_rows(coverage.select_top_items(items, 1)) == [
        (1, 50, 2, 1, 3),
        (3, 9, 9, 3, 1),
    ]


def test_registry_funnel_counts_rows_remaining_after_each_filter(spark, tmp_path):
    dates = {"date_discharge": "2201-01-09", "date_outcome": "2201-01-09"}
    valid_patient = (
        dict.fromkeys(PATIENT_COLUMNS, 1) | dates | {"pin": "kept", "sex": "Male"}
    )
    valid_form = dict.fromkeys(FORM_COLUMNS, 1) | {
        "pin": "kept",
        "date_daily": "2201-01-02",
    }
    patient_overrides = [
        {},
        {"pin": "unknown", "final_outcome_unknown": 1},
        {"pin": "gap", "weight": None},
    ]
    form_overrides = [{}, {"day": 0}, {"ph": None}, {"pin": "unknown"}, {"pin": None}]
    write_inputs(
        tmp_path,
        registry_patients=[valid_patient | override for override in patient_overrides],
        registry_daily=[
            valid_form | override | {"row_id": n}
            for n, override in enumerate(form_overrides)
        ],
    )
    remaining_counts = [
        row[2:] for row in collect_sorted_rows(registry_funnel(spark, tmp_path))
    ]
    assert remaining_counts == [(3, 3), (2, 2), (1, 1), (5, 2), (3, 1), (2, 1), (1, 1)]


@pytest.fixture
def steps(spark):
    return make_steps_df(
        spark, {f"{n:03}": [[n]] * n for n in (1, 2, 3, 5, 7, 8, 9, 500)}
    )


def test_long_stay_does_not_increase_padding_in_other_bands(steps):
    sequences_df = sequences.with_length_band(sequences.assemble_sequences(steps))
    padded = collect_sorted_rows(
        sequences.pad_sequences(sequences_df, sequences_df, by=["band"]),
        "length",
        "band",
        "steps",
    )
    assert [(band, len(matrix)) for _, band, matrix in padded] == [
        (1, 1),
        (2, 2),
        (4, 3),
        (8, 8),
        (8, 8),
        (8, 8),
        (16, 9),
        (512, 500),
    ]
    assert padded[3][2] == [[5]] * 5 + [[0]] * 3


def test_slice_ranges_returns_first_and_last_steps(steps):
    ranges = sequences.slice_ranges(steps).filter("length = 3 AND k > 1")
    assert collect_sorted_rows(ranges, "k", "slice", "first_step", "last_step") == [
        (2, "first_k", 1, 2),
        (2, "last_k", 2, 3),
        (2, "without_last_k", 1, 1),
        (3, "first_k", 1, 3),
        (3, "last_k", 1, 3),
        (3, "without_last_k", 1, 0),
    ]
