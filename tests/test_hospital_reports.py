"""Tests for loading a stored panel or cohort and reporting on the saved hospital models."""

import shutil

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import lstm_score
from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    read_csv_lines,
    collect_sorted_rows,
    run_sql,
)
from wardlens.plans import (
    cohorts,
    cohorts_sql,
    hospital_reports,
    tree_reports,
    tree_reports_sql,
)
from wardlens.plans.datasets import load_hospital_model
from wardlens.vocabulary import HOSPITAL_FEATURES


@pytest.fixture(scope="module")
def models_dir(tiny_dir, tmp_path_factory):
    """Return a directory containing the saved models and no raw exports."""
    output_dir = tmp_path_factory.mktemp("models")
    for table in ("hospital_models", "boosted_trees"):
        shutil.copyfile(f"{tiny_dir}/{table}.parquet", output_dir / f"{table}.parquet")
    return output_dir


@pytest.fixture(scope="module")
def stores(spark, tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stores")
    hospital_reports.stored_cohort_scoring(spark, tiny_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def days(tiny_dir):
    cohort_pdf = (
        run_sql(cohorts_sql.MODEL_COHORT, tiny_dir).to_pandas().sort_values("chartdate")
    )
    return {
        hadm_id: group[list(HOSPITAL_FEATURES)].to_numpy()
        for hadm_id, group in cohort_pdf.groupby("hadm_id")
    }


@pytest.fixture(scope="module")
def review(spark, models_dir, stores):
    review_df = hospital_reports.icu_case_review(
        spark, models_dir, stores, cohort=stores / "cohort.csv"
    )
    return collect_by_key(review_df, "hadm_id", "step")


def test_builds_cohort_from_stored_panel_without_raw_exports(
    spark, tiny_dir, models_dir, stores
):
    cohort_df = cohorts.model_cohort(
        spark, models_dir, panel=stores / "daily_panel.parquet"
    )
    assert_matches_sql(cohort_df, cohorts_sql.MODEL_COHORT, tiny_dir)


def test_both_models_score_stored_cohort_without_raw_exports(
    spark, tiny_dir, models_dir, stores, days
):
    scored_df = hospital_reports.stored_cohort_scoring(
        spark, models_dir, cohort=stores / "cohort.csv"
    )
    tree_scores = (
        run_sql(tree_reports_sql.SCORE_WINDOWS, tiny_dir)
        .to_pandas()
        .set_index("hadm_id")
        .score
    )
    model = load_hospital_model(spark, models_dir).model
    assert collect_sorted_rows(
        scored_df, "hadm_id", "tree_score", "sequence_score"
    ) == [
        pytest.approx(
            (hadm_id, tree_scores.get(hadm_id), lstm_score(model, sequence)), abs=1e-12
        )
        for hadm_id, sequence in days.items()
    ]
    assert len(read_csv_lines(stores / "model_quality.csv")[1]) == 4


def test_stored_cohort_raises_on_missing_path_partial_write_or_missing_columns(
    spark, models_dir, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "narrow"))
    expected_errors = {
        "absent": "no stored cohort",
        "": "half written",
        "narrow": "lacks .*chartdate",
    }
    for name, pattern in expected_errors.items():
        with pytest.raises((FileNotFoundError, ValueError), match=pattern):
            tree_reports.score_windows(spark, models_dir, cohort=tmp_path / name)


def test_case_review_attributions_sum_to_scores_and_identify_largest_increase(
    spark, models_dir, days, review
):
    model = load_hospital_model(spark, models_dir).model
    for (hadm_id, step), row in review.items():
        stateless, stateful = (
            lstm_score(model, days[hadm_id][start:step]) for start in (step - 1, 0)
        )
        totals = (
            row.base + sum(row.stateless_phi),
            row.base + sum(row.stateful_phi),
            row.history,
        )
        assert totals == pytest.approx(
            (stateless, stateful, stateful - stateless), abs=1e-9
        )
        if step == 1:
            assert row.jump is None and row.jump_feature is None
        else:
            prev_row = review[hadm_id, step - 1]
            phi_deltas = np.subtract(row.stateless_phi, prev_row.stateless_phi)
            assert row.jump == row.stateless_score - prev_row.stateless_score
            assert row.jump_feature == HOSPITAL_FEATURES[phi_deltas.argmax()]


def test_explanation_agreement_matches_attributions_of_both_models(
    spark, tiny_dir, stores, days, review
):
    agreement_df = hospital_reports.explanation_agreement(
        spark, tiny_dir, cohort=stores / "cohort.parquet"
    )
    rows = collect_by_key(agreement_df, "model", "feature")
    shap_pdf = run_sql(tree_reports_sql.TREE_SHAP, tiny_dir).to_pandas()
    shap_pdf = shap_pdf.pivot(index="hadm_id", columns="feature", values="phi")
    for feature_idx, feature in enumerate(HOSPITAL_FEATURES):
        values = np.array(
            [days[hadm_id][-1, feature_idx] for hadm_id in shap_pdf.index]
        )
        attributions = {
            "trees": shap_pdf[f"{feature}_day1"] + shap_pdf[f"{feature}_day2"],
            "sequence": [
                review[hadm_id, len(days[hadm_id])].stateless_phi[feature_idx]
                for hadm_id in shap_pdf.index
            ],
        }
        for model, phi in attributions.items():
            trend = (
                np.cov(phi, values, ddof=0)[0, 1] / values.std()
                if np.ptp(values)
                else None
            )
            row = rows[model, feature]
            assert (row.importance, row.trend) == pytest.approx(
                (np.abs(phi).mean(), trend), abs=1e-6
            )
        same_direction = (
            None if trend is None else row.trend * rows["trees", feature].trend > 0
        )
        assert row.same_direction == same_direction and row.n_stays == len(shap_pdf)


def test_pair_interaction_table_includes_feature_values_and_main_effects(
    spark, tiny_dir, stores, days
):
    pairs = [("hco3_day2", "creatinine_day2"), ("age_day1", "age_day1")]
    interactions_df = tree_reports.pair_interaction_table(
        spark, tiny_dir, pairs, cohort=stores / "cohort.parquet"
    )
    effects = run_sql(tree_reports_sql.TREE_INTERACTIONS, tiny_dir).to_pandas()
    effects = effects.set_index(["hadm_id", "feature_a", "feature_b"]).phi
    for (hadm_id, a, b), row in collect_by_key(
        interactions_df, "hadm_id", "feature_a", "feature_b"
    ).items():
        window = pd.DataFrame(
            days[hadm_id][-2:], ["day1", "day2"], HOSPITAL_FEATURES
        ).unstack()
        assert (row.value_a, row.value_b) == tuple(
            window[tuple(name.split("_"))] for name in (a, b)
        )
        expected = [
            effects[hadm_id, a, b],
            effects[hadm_id, a, a],
            effects[hadm_id, b, b],
        ]
        assert [row.phi, row.main_a, row.main_b] == pytest.approx(expected, abs=1e-12)


def test_calibration_counts_every_scored_stay_in_its_band(spark, models_dir, stores):
    cohort_path = stores / "cohort.parquet"
    scored_pdf = hospital_reports.stored_cohort_scoring(
        spark, models_dir, cohort=cohort_path
    ).toPandas()
    expected = {}
    for model in ("tree", "sequence"):
        scores = scored_pdf[f"{model}_score"]
        for (split, band), group in scored_pdf.groupby(
            ["split", np.floor(scores * 5) + 1]
        ):
            band_stats = (len(group), group.death.sum(), scores[group.index].mean())
            expected[model, split, band] = pytest.approx(band_stats)
    report_df = hospital_reports.risk_calibration(
        spark, models_dir, n_bands=5, cohort=cohort_path
    )
    bands = collect_by_key(report_df, "model", "split", "band")
    assert {key: row[3:6] for key, row in bands.items()} == expected
