"""Test sampled attribution jobs against exact scores and one step's brute-force Shapley values."""

import numpy as np
import pytest

from tests.brute_force import lstm_score, step_shapley
from tests.helpers import collect_sorted_rows, run_sql
from wardlens.models.store import ModelStore
from wardlens.plans import model_inputs_sql
from wardlens.plans import sequence_explanations as jobs
from wardlens.plans.datasets import load_registry_model
from wardlens.vocabulary import REGISTRY_FEATURES

STEP_KEY = ["hadm_id", "step"]
METHODS = ["stateless", "stateful"]


@pytest.fixture(scope="module")
def saved(spark, tiny_dir):
    return load_registry_model(spark, tiny_dir)


@pytest.fixture(scope="module")
def steps(tiny_dir, saved):
    """Return the test-split steps with their exact stateless and stateful scores."""
    steps = run_sql(model_inputs_sql.REGISTRY_STEPS, tiny_dir).to_pandas()
    steps = steps[steps.split == "test"].set_index(STEP_KEY).sort_index()
    prefixes = [list(steps.features[stay].loc[:step]) for stay, step in steps.index]
    return steps.assign(
        stateless=[lstm_score(saved.model, prefix[-1:]) for prefix in prefixes],
        stateful=[lstm_score(saved.model, prefix) for prefix in prefixes],
    )


@pytest.fixture(scope="module")
def attributions(spark, tiny_dir):
    return {
        method: getattr(jobs, f"{method}_shap")(spark, tiny_dir).toPandas()
        for method in METHODS
    }


def assert_attributions_sum_to_scores(rows, scores):
    per_step = rows.groupby(STEP_KEY)
    totals = per_step.phi.sum() + per_step.base.max()
    assert totals.to_dict() == pytest.approx(scores.to_dict(), abs=1e-10)


@pytest.mark.parametrize("method", METHODS)
def test_attributions_are_additive_and_zero_for_features_equal_to_background(
    attributions, steps, saved, method
):
    rows = attributions[method]
    assert len(rows) == 16 * len(steps)
    assert_attributions_sum_to_scores(rows, steps[method])
    feature_indices = rows.feature.map(REGISTRY_FEATURES.index)
    matches_background = (
        saved.background.points[:, feature_indices] == rows.value.to_numpy()
    ).all(axis=0)
    assert matches_background.any() and not rows.phi[matches_background].any()


def test_sampled_attributions_approximate_exact_shapley_values(
    attributions, steps, saved
):
    stay, step = (steps.stateful - steps.stateless).abs().idxmax()
    *history, current = steps.features[stay].loc[:step]
    exact, _ = step_shapley(*saved, history, current)
    sampled = attributions["stateful"].pivot(
        index=STEP_KEY, columns="feature", values="phi"
    )
    errors = (sampled.loc[(stay, step), list(REGISTRY_FEATURES)] - exact).abs()
    assert errors.max() < 0.005 and errors.mean() < 0.001


@pytest.mark.parametrize(
    ("job", "extra"),
    [(jobs.attribution_deltas, "carry"), (jobs.history_offset, "history")],
)
def test_attributions_with_extra_term_sum_to_stateful_score(
    spark, tiny_dir, steps, job, extra
):
    rows = job(spark, tiny_dir).toPandas()
    assert len(rows) == 17 * len(steps)
    assert_attributions_sum_to_scores(rows, steps.stateful)
    assert (rows.value.isna() == (rows.feature == extra)).all()
    assert np.allclose(
        rows.phi[(rows.feature == extra) & (rows.step == 1)], 0, atol=1e-12
    )


def test_risk_trajectory_is_rebuilt_from_saved_attributions(
    spark, tiny_dir, steps, tmp_path
):
    rows = (
        jobs.risk_trajectory(spark, tiny_dir, tmp_path).toPandas().set_index(STEP_KEY)
    )
    expected_steps = (
        run_sql(model_inputs_sql.NTH_LONGEST_STAY, tiny_dir)
        .to_pandas()
        .set_index(STEP_KEY)
    )
    assert sorted(rows.index) == sorted(expected_steps.index)
    for method in METHODS:
        assert np.allclose(rows[f"{method}_score"], steps[method][rows.index], 0, 1e-10)
        assert np.allclose(rows[f"{method}_total"], steps[method][rows.index], 0, 1e-10)
    assert (tmp_path / "trajectory_attributions.parquet" / "_SUCCESS").exists()


def test_ranked_attributions_accumulate_from_base_value_to_score(
    spark, tiny_dir, steps
):
    rows = (
        jobs.local_explanation(spark, tiny_dir, length_rank=0)
        .orderBy("push_rank")
        .toPandas()
    )
    assert len(rows) == 2 * 16 * steps.length.max()
    for (method, *step_key), step_rows in rows.groupby(["method", *STEP_KEY]):
        assert step_rows.phi.abs().is_monotonic_decreasing
        assert np.allclose(
            step_rows.running_total, step_rows.base + step_rows.phi.cumsum()
        )
        assert step_rows.running_total.iloc[-1] == pytest.approx(
            steps[method][tuple(step_key)], abs=1e-10
        )


def test_only_stateful_method_passes_local_accuracy_audit(spark, tiny_dir, steps):
    rows = jobs.local_accuracy_audit(spark, tiny_dir).collect()
    assert len(rows) == 2 * len(steps.index.unique("hadm_id"))
    for row in rows:
        last_step = steps.loc[row.hadm_id, row.length]
        assert (row.score, row.total) == pytest.approx(
            (last_step.stateful, last_step[row.method]), abs=1e-10
        )
        assert row.holds_for_all == (row.method == "stateful")


def test_restart_recomputes_only_incomplete_method(
    spark, tiny_dir, attributions, tmp_path
):
    first_run = jobs.attribution_store(spark, tiny_dir, tmp_path).collect()
    assert len(first_run) == 32
    for row in first_run:
        phi = attributions[row.method].groupby("feature").phi.get_group(row.feature)
        assert (row.n_steps, row.mean_abs_phi) == pytest.approx(
            (len(phi), phi.abs().mean())
        )

    model_dir = tmp_path / "models" / "mortality"
    next(model_dir.glob("stateful/attributions/*/_SUCCESS")).unlink()
    second_run = collect_sorted_rows(jobs.attribution_store(spark, tiny_dir, tmp_path))
    assert second_run == [pytest.approx(tuple(row)) for row in sorted(first_run)]
    assert [
        len(list(model_dir.glob(f"{method}/attributions/*"))) for method in METHODS
    ] == [1, 2]
    assert (
        ModelStore(spark, tmp_path / "models")
        .background("mortality", "stateful")
        .count()
        == 10
    )


def test_summaries_are_consistent_with_attributions(
    spark, tiny_dir, attributions, steps
):
    summary = jobs.sequence_attribution_summary(spark, tiny_dir).toPandas()
    dependence = jobs.sequence_dependence_table(spark, tiny_dir, "age", "ph").toPandas()
    for method, rows in attributions.items():
        per_feature = summary[summary.method == method].groupby("feature")
        assert (per_feature.n_steps.sum() == len(steps)).all()
        assert np.allclose(per_feature.phi_max.max(), rows.groupby("feature").phi.max())
        age_rows = rows[rows.feature == "age"].sort_values(STEP_KEY)
        assert np.allclose(
            dependence[dependence.method == method].sort_values(STEP_KEY).phi,
            age_rows.phi,
        )
    interactions = jobs.sequence_strongest_interactor(spark, tiny_dir).toPandas()
    assert (
        len(interactions) == 32 and (interactions.partner != interactions.feature).all()
    )


def test_background_clusters_cover_all_test_steps(spark, tiny_dir, steps, saved):
    rows = jobs.background_summary(spark, tiny_dir).toPandas().sort_values("cluster")
    distances = np.square(
        np.stack(steps.features)[:, None] - np.stack(rows.centre)
    ).sum(axis=2)
    assert list(rows.cluster) == list(range(10))
    assert list(rows.n_steps) == list(np.bincount(distances.argmin(axis=1)))
    assert np.allclose(
        rows.score, [lstm_score(saved.model, [centroid]) for centroid in rows.centre]
    )
    assert np.allclose(rows.base, rows.score @ rows.n_steps / len(steps))
