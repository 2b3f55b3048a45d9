from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull

from tests.brute_force import (
    exact_shapley_interaction,
    pairwise_auc,
    exact_shapley_values,
    sigmoid,
    tree_worth,
)
from tests.helpers import collect_by_key, make_input_df
from wardlens.explain.trees import (
    explain_trees,
    interacting_pairs,
    explode_interactions,
)
from wardlens.models import boosting
from wardlens.models.boosting import BoostingParams
from wardlens.models.trees import load_ensemble, score_with_trees
from wardlens.session import create_small_dataframe

INPUTS = ["a", "b", "c", "d", "e", "unused"]
WINDOW_COLUMNS = "hadm_id bigint, death int, features array<double>"


def random_tree(rng, max_depth):
    """Build an unbalanced tree with repeated features per path and thresholds inputs can equal."""
    nodes = []

    def build_subtree(remaining_depth):
        node_index = len(nodes)
        nodes.append({"leaf": rng.normal(), "cover": rng.uniform(1, 9)})
        if remaining_depth == max_depth > 0 or (
            remaining_depth and rng.random() < 0.85
        ):
            below = build_subtree(remaining_depth - 1)
            above = build_subtree(remaining_depth - 1)
            cover = nodes[below]["cover"] + nodes[above]["cover"]
            split = {
                "feature": rng.choice(INPUTS[:-1]),
                "threshold": float(rng.integers(1, 4)),
            }
            nodes[node_index] = split | {"below": below, "above": above, "cover": cover}
        return node_index

    build_subtree(max_depth)
    return nodes


RNG = np.random.default_rng(3)
TREES = [random_tree(RNG, depth) for depth in (0, 1, 2, 3, 5, 5, 6, 7, 7, 7)]
ROWS = [
    dict(zip(INPUTS, row, strict=True)) for row in RNG.integers(0, 5, (6, 6)).tolist()
]


def make_ensemble(spark, trees, feature_names=INPUTS):
    records = [{"tree_id": -i, "nodes": nodes} for i, nodes in enumerate(trees)]
    return load_ensemble(make_input_df(spark, "boosted_trees", records), feature_names)


@pytest.fixture
def windows(spark):
    rows = [(hadm_id, 0, list(row.values())) for hadm_id, row in enumerate(ROWS)]
    return create_small_dataframe(spark, rows, WINDOW_COLUMNS)


@pytest.fixture
def stays(spark):
    """Generate stays whose risk increases with the first feature and decreases with the second."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(900, 6)).round(1)
    died = rng.random(900) < sigmoid(2 * features[:, 0] - 2 * features[:, 1] - 1)
    return create_small_dataframe(
        spark, zip(range(900), died.astype(int), features, strict=True), WINDOW_COLUMNS
    )


def test_margins_and_shap_values_match_brute_force(spark, windows):
    ensemble = make_ensemble(spark, TREES)
    for row in explain_trees(score_with_trees(windows, ensemble), ensemble).collect():
        value_fn = partial(tree_worth, TREES, ROWS[row.hadm_id])
        assert (row.base, row.margin) == pytest.approx(
            (value_fn(()), value_fn(INPUTS)), abs=1e-12
        )
        assert row.phi == pytest.approx(
            list(exact_shapley_values(value_fn, INPUTS).values()), abs=1e-12
        )
        assert row.phi[-1] == 0


def test_shap_interactions_match_brute_force(spark, windows):
    ensemble = make_ensemble(spark, TREES)
    pairs = list(product(INPUTS, repeat=2))
    interactions = explode_interactions(windows, ensemble, pairs, ["hadm_id"])
    actual = {
        key: row.phi
        for key, row in collect_by_key(
            interactions, "hadm_id", "feature_a", "feature_b"
        ).items()
    }
    for hadm_id, row in enumerate(ROWS):
        value_fn = partial(tree_worth, TREES, row)
        for a, shap_value in exact_shapley_values(value_fn, INPUTS).items():
            expected = {
                b: exact_shapley_interaction(value_fn, INPUTS, a, b)
                for b in INPUTS
                if b != a
            }
            expected[a] = shap_value - sum(expected.values())
            assert {b: actual[hadm_id, a, b] for b in INPUTS} == pytest.approx(
                expected, abs=1e-12
            )
    assert {key[1:] for key, phi in actual.items() if phi} <= set(
        interacting_pairs(ensemble)
    )
    assert ("a", "unused") not in interacting_pairs(ensemble)


@pytest.mark.parametrize("trees", [[], TREES[:1]], ids=["no trees", "one leaf"])
def test_model_without_splits_has_zero_shap_values(spark, windows, trees):
    ensemble = make_ensemble(spark, trees)
    row = explain_trees(score_with_trees(windows, ensemble), ensemble).first()
    assert row.phi == [0] * 6 and row.base == row.margin == tree_worth(trees, {}, ())


def test_load_ensemble_raises_on_missing_features(spark):
    with pytest.raises(ValueError, match="missing: a, b"):
        make_ensemble(spark, TREES, INPUTS[2:])


def test_fitted_trees_generalise_and_export_preserves_scores(spark, stays):
    params = BoostingParams(n_trees=25, penalty=5, max_depth=3, row_share=0.8)
    model = boosting.TrainingSet(stays.where("hadm_id < 600")).fit(params)
    trees = boosting.export_tree_table(spark, model, INPUTS)
    ensemble = load_ensemble(trees, INPUTS)
    assert len(ensemble.roots) == 25

    thresholds = ensemble.threshold[ensemble.roots]
    boundary_rows = [
        (1000 + i, 0, [threshold] * 6) for i, threshold in enumerate(thresholds)
    ]
    holdout_df = stays.where("hadm_id >= 600").union(
        create_small_dataframe(spark, boundary_rows, WINDOW_COLUMNS)
    )
    mllib_predictions = sorted(boosting.predict(holdout_df, model).collect())
    exported_predictions = sorted(score_with_trees(holdout_df, ensemble).collect())
    assert [row.score for row in exported_predictions] == pytest.approx(
        [row.score for row in mllib_predictions], abs=1e-12
    )
    assert (
        pairwise_auc(*zip(*(row[1:] for row in mllib_predictions[:300]), strict=True))
        > 0.85
    )


@pytest.mark.parametrize("n_stays", [59, 60, 900])
def test_each_tree_applies_learning_rate_to_updated_gradient(spark, stays, n_stays):
    train_df = stays.where(col("hadm_id") < n_stays)
    trees = boosting.export_tree_table(
        spark,
        boosting.TrainingSet(train_df, weighted=False).fit(BoostingParams(n_trees=12)),
        INPUTS,
    )
    ensemble = load_ensemble(trees, INPUTS)
    train_pdf = train_df.toPandas()
    features = np.stack(train_pdf.features)
    tree_margins = [
        replace(ensemble, roots=root[None]).margins(features) for root in ensemble.roots
    ]
    assert len(tree_margins) == 12
    for i in range(1, 12):
        # MLlib's loss is twice the cross-entropy, and its margin is half the log-odds.
        pseudo_residuals = 4 * (train_pdf.death - sigmoid(sum(tree_margins[:i])))
        assert np.allclose(
            tree_margins[i] / 2,
            0.05 * pseudo_residuals.groupby(tree_margins[i]).transform("mean"),
        )


@pytest.mark.parametrize("n_stays, smallest_leaf", [(200, 30), (900, 41)])
def test_leaves_meet_minimum_row_count_and_fraction(
    spark, stays, n_stays, smallest_leaf
):
    training_set = boosting.TrainingSet(
        stays.where(col("hadm_id") < n_stays), weighted=False
    )
    trees = boosting.export_tree_table(
        spark, training_set.fit(BoostingParams(n_trees=4)), INPUTS
    )
    covers = [node.cover for tree in trees.collect() for node in tree.nodes]
    assert smallest_leaf <= min(covers) < 2 * smallest_leaf


def test_single_class_training_gives_no_model_and_null_scores(stays):
    assert boosting.TrainingSet(stays.where("death = 0")).fit(BoostingParams()) is None
    assert boosting.predict(stays, None).where(isnotnull("score")).isEmpty()
