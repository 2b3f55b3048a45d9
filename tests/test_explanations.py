import numpy as np
import pytest

from tests.brute_force import (
    lstm_score,
    random_model,
    random_sequences,
    exact_shapley_values,
    step_shapley,
)
from tests.helpers import collect_by_key, collect_sorted_rows, make_steps_df
from wardlens.explain import summaries
from wardlens.explain.kernel import KernelExplainer, explain_rows
from wardlens.explain.sequences import (
    to_attribution_deltas,
    check_additivity,
    explain_with_both_methods,
    explain_steps,
    explain_with_history_term,
)
from wardlens.models.scoring import score_stays
from wardlens.models.store import Background, SavedModel
from wardlens.operators.sequences import is_last_step
from wardlens.session import create_small_dataframe

MODEL = random_model()
BACKGROUND = Background(
    np.array([[0.0, 1.0, 0.0], [2.0, -1.0, 0.0]]), np.array([0.3, 0.7])
)
SAVED_MODEL = SavedModel(MODEL, BACKGROUND)

# In step 2 of "odd", the last feature equals the background, and masking can yield all zeros.
SEQUENCES = random_sequences([1, 4, 2]) | {
    "odd": np.array([[1.0, 2.0, 3.0], [5.0, 0.0, 0.0]])
}


@pytest.fixture
def steps(spark, fragmented):
    return make_steps_df(spark, SEQUENCES)


def vectors(spark, matrix):
    return create_small_dataframe(spark, zip(matrix), "features array<double>")


def test_both_methods_are_exact_with_few_features(steps):
    explained = collect_by_key(
        explain_with_both_methods(steps, SAVED_MODEL), "method", "hadm_id", "step"
    )
    assert len(explained) == 18
    for (method, stay, step), row in explained.items():
        history = SEQUENCES[stay][: step - 1] if method == "stateful" else []
        phi, base = step_shapley(MODEL, BACKGROUND, history, SEQUENCES[stay][step - 1])
        assert [*row.phi, row.base] == pytest.approx([*phi, base], abs=1e-12)
    assert explained["stateful", "odd", 2].phi[2] == 0


def test_only_stateful_totals_match_score_for_multi_step_stays(steps):
    last_steps = explain_with_both_methods(steps, SAVED_MODEL, only=is_last_step())
    audit = check_additivity(last_steps, score_stays(steps, MODEL)).collect()
    assert len(audit) == 8
    for row in audit:
        assert row.holds == (row.method == "stateful" or row.length == 1)
        assert row.holds_for_all == (row.method == "stateful")


def test_delta_and_history_term_attributions_sum_to_running_score(steps):
    deltas = collect_by_key(
        to_attribution_deltas(explain_steps(steps, SAVED_MODEL, "stateful")),
        "hadm_id",
        "step",
    )
    for row in explain_with_history_term(steps, SAVED_MODEL).collect():
        prefix = SEQUENCES[row.hadm_id][: row.step]
        delta = deltas[row.hadm_id, row.step]
        score = lstm_score(MODEL, prefix)
        assert [row.base + sum(row.phi), row.base + sum(delta.phi)] == pytest.approx(
            [score] * 2
        )
        assert row.phi[-1] == pytest.approx(score - lstm_score(MODEL, prefix[-1:]))
        expected_carry = (
            lstm_score(MODEL, prefix[:-1]) - row.base if row.step > 1 else 0
        )
        assert delta.phi[-1] == pytest.approx(expected_carry)


@pytest.mark.parametrize("width", [1, 2, 40])
def test_linear_model_attribution_is_coefficient_times_deviation_from_mean(
    spark, width
):
    rng = np.random.default_rng(0)
    coefficients = rng.normal(size=width)
    points = rng.normal(size=(2, width))
    explainer = KernelExplainer(
        lambda inputs: inputs @ coefficients, Background(points, BACKGROUND.weights)
    )
    for row in explain_rows(
        vectors(spark, rng.normal(size=(3, width))), explainer
    ).collect():
        assert row.phi == pytest.approx(
            coefficients * (row.features - BACKGROUND.weights @ points)
        )


def test_sampling_continues_until_convergence_for_nonlinear_model():
    rng = np.random.default_rng(0)
    coefficients = rng.normal(size=(12, 3))
    row = rng.normal(size=12)
    background = Background(np.zeros((1, 12)), np.ones(1))

    def predict(inputs):
        return np.sin(inputs @ coefficients).prod(axis=-1)

    shapley_values = exact_shapley_values(
        lambda coalition: predict(row * [i in coalition for i in range(12)]), range(12)
    )
    exact = list(shapley_values.values())
    errors = [
        np.abs(
            KernelExplainer(predict, background, tolerance).explain(row[None])[1]
            - exact
        )
        for tolerance in (np.inf, 0.001)
    ]
    assert errors[0].mean() > 0.005 > errors[1].max()


@pytest.fixture
def explained(spark):
    """Return rows where only `a` has a varying attribution, interacting with `c` and its copy `d`."""
    rows = [
        ([a, b, c, c], [a * c, 0.5, -0.5, 0.0], 1.0)
        for a in (1.0, 2.0)
        for b in (0.0, 1.0)
        for c in (1.0, 2.0, 3.0)
    ]
    return create_small_dataframe(
        spark, rows, "features array<double>, phi array<double>, base double"
    )


def test_finds_strongest_interaction_and_breaks_ties_by_name(explained):
    interactions = collect_sorted_rows(
        summaries.find_strongest_interactions(explained, "abcd")
    )
    assert interactions == [
        ("a", "c", pytest.approx(2)),
        ("b", None, 0),
        ("c", None, 0),
        ("d", None, 0),
    ]


def test_importance_and_cumulative_attributions_sort_by_magnitude_then_name(explained):
    ranked_df = summaries.rank_features(
        summaries.explode_attributions(explained, "abcd"), top=3
    )
    assert collect_sorted_rows(ranked_df) == [
        ("a", 1, 3, 12),
        ("b", 2, 0.5, 12),
        ("c", 3, 0.5, 12),
    ]
    cumulative_df = summaries.with_cumulative_attributions(
        summaries.explode_attributions(explained.limit(1), "abcd"), ["base"]
    )
    assert collect_sorted_rows(cumulative_df, "push_rank", "running_total") == [
        (1, 2),
        (2, 2.5),
        (3, 2),
        (4, 2),
    ]


def test_dependence_interaction_feature_is_optional(explained):
    dependence_df = summaries.feature_dependence(
        explained.limit(1), "abcd", [("a", "b"), ("c", None)]
    )
    assert collect_sorted_rows(dependence_df) == [
        ("a", "b", 1, 1, 0),
        ("c", None, 1, -0.5, None),
    ]
    with pytest.raises(ValueError, match="Unknown features: z"):
        summaries.feature_dependence(explained, "abcd", [("a", "z")])
