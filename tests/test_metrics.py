import numpy as np
import pytest

from tests.brute_force import pairwise_auc
from tests.helpers import collect_by_key, collect_sorted_rows
from wardlens.operators import metrics
from wardlens.session import create_small_dataframe


def make_scores_df(spark, **splits):
    rows = [(split, *stay) for split, stays in splits.items() for stay in stays]
    return create_small_dataframe(spark, rows, "split string, death int, score double")


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    scores_df = make_scores_df(
        spark,
        test=[(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)],
        train=[(0, 0.2), (1, None)],
    )
    metrics_by_split = collect_by_key(metrics.evaluate(scores_df), "split")
    assert metrics_by_split["test"][1:] == pytest.approx(
        (4, 2, 1, 0, 0.75, 0.5, 2 / 3, 0.8, 0.875, 0.75, 0.1425)
    )
    train_metrics = metrics_by_split["train"]
    assert (train_metrics.n_stays, train_metrics.f1_death) == (1, 0)
    assert train_metrics.auc_scores is None and train_metrics.auc_classes is None


def test_auc_matches_pairwise_reference(spark, fragmented):
    rng = np.random.default_rng(0)
    scores = rng.random(400).round(2).tolist()
    outcomes = [int(rng.random() < score) for score in scores]
    result = metrics.evaluate(
        make_scores_df(spark, test=zip(outcomes, scores, strict=True))
    ).first()
    assert result.auc_scores == pytest.approx(pairwise_auc(outcomes, scores), abs=1e-12)


def test_missing_class_reports_zeros_and_counts_in_macro_average(spark):
    report = collect_by_key(
        metrics.class_report(make_scores_df(spark, test=[(0, 0.1), (0, 0.9)])), "label"
    )
    assert report["death"][2:] == (0, 0, 0, 0)
    assert (
        report["discharge"][2:]
        == report["weighted"][2:]
        == pytest.approx((1, 0.5, 2 / 3, 2))
    )
    assert report["macro"][2:] == pytest.approx((0.5, 0.25, 1 / 3, 2))


def test_rank_predictions_breaks_ties_by_id(spark, fragmented):
    stays = [("b", 0, 0.3), ("B", 0, 0.3), ("c", 1, 0.9), ("d", 1, 0.2)]
    ranked_df = metrics.rank_predictions(
        create_small_dataframe(spark, stays, "hadm_id string, death int, score double")
    )
    assert collect_sorted_rows(
        ranked_df, "score_rank", "outcome_rank", "hadm_id", "correct"
    ) == [
        (1, 1, "d", False),
        (2, 3, "B", True),
        (3, 4, "b", True),
        (4, 2, "c", True),
    ]


def test_accuracy_curves_include_short_stays_at_every_point(spark, fragmented):
    rows = [(1, 1, 0, 0.1), (1, 3, 1, 0.2), (2, 3, 1, 0.8), (3, 3, 1, 0.9)]
    prefix_scores_df = create_small_dataframe(
        spark, rows, "step int, length int, death int, score double"
    )
    observed_df = metrics.accuracy_by_observed_days(
        prefix_scores_df.withColumnRenamed("step", "k")
    )
    assert collect_sorted_rows(observed_df) == [
        (1, 2, 1, 0.5, 0.5, 1),
        (2, 2, 2, 1, 0.5, 1),
    ]
    withheld_rows = collect_sorted_rows(
        metrics.accuracy_by_withheld_days(prefix_scores_df, empty_score=0.4)
    )
    assert withheld_rows == [(0, 2, 1, 1, 0.5), (1, 1, 1, 1, 0), (2, 1, 0.5, 0, 0)]
    withheld_rows = collect_sorted_rows(
        metrics.accuracy_by_withheld_days(prefix_scores_df, empty_score=0.6)
    )
    assert withheld_rows[1] == (1, 1, 0.5, 1, 0)


def test_summarise_runs_computes_flags_and_group_statistics(spark):
    accuracies = [0.80, 0.82, 0.84, 0.86, 0.86]
    rows = [(run, "a", 0.85, accuracy) for run, accuracy in enumerate(accuracies)]
    runs_df = create_small_dataframe(
        spark,
        rows,
        "run int, study string, train_accuracy double, test_accuracy double",
    )
    summary = sorted(metrics.summarise_runs(runs_df, ["study"]).collect())
    assert [row.overfit for row in summary] == [True, True, False, False, False]
    assert [row.above_p70 for row in summary] == [False, False, False, True, True]
    expected = (
        np.mean(accuracies),
        np.std(accuracies, ddof=1),
        *np.quantile(accuracies, [0.25, 0.5, 0.7, 0.75]),
    )
    assert summary[0][6:] == pytest.approx(expected)


def test_calibration_bands_include_lower_bound_and_last_band_includes_upper_bound(
    spark,
):
    scores_df = make_scores_df(
        spark,
        test=[(0, 0.1), (1, 0.2), (0, 0.25), (1, 1.0), (1, None)],
        train=[(0, 0.0)],
    )
    bands = collect_by_key(metrics.calibration(scores_df, 4), "split", "band")
    assert {key: row[2:] for key, row in bands.items()} == {
        ("test", 1): pytest.approx((2, 1, 0.15, 0.5, 1.4)),
        ("test", 2): pytest.approx((1, 0, 0.25, 0, -(3**-0.5))),
        ("test", 4): (1, 1, 1, 1, None),
        ("train", 1): (1, 0, 0, 0, None),
    }
    assert metrics.calibration(make_scores_df(spark), 4).isEmpty()
