"""Brute-force reference implementations of the models and Shapley values for verifying the jobs."""

from itertools import combinations
from math import factorial

import numpy as np

from wardlens.models.lstm import SequenceModel, Weights


def random_model(n_features=3, units=4, activation="sigmoid", seed=0):
    rng = np.random.default_rng(seed)
    shapes = [(n_features, 4 * units), (units, 4 * units), (4 * units,), (units,), ()]
    weights = Weights(*(rng.normal(0, 0.7, shape) for shape in shapes))
    return SequenceModel(
        tuple(f"x{index}" for index in range(n_features)), activation, weights
    )


def random_sequences(lengths, n_features=3, seed=0):
    rng = np.random.default_rng(seed)
    return {
        f"s{n}": rng.normal(size=(length, n_features))
        for n, length in enumerate(lengths)
    }


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def lstm_step(model, x, h, c):
    """Run one LSTM step on an input vector, or independently on each row of an input matrix."""
    kernel, recurrent, bias, *_ = model.weights
    i, f, g, o = np.split(x @ kernel + h @ recurrent + bias, 4, axis=-1)
    new_c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
    unmasked = np.any(x, axis=-1, keepdims=True)
    return np.where(unmasked, sigmoid(o) * np.tanh(new_c), h), np.where(
        unmasked, new_c, c
    )


def lstm_state(model, sequence):
    h = c = np.zeros(model.units)
    for x in sequence:
        h, c = lstm_step(model, np.asarray(x), h, c)
    return h, c


def lstm_output(model, h):
    output = h @ model.weights.head + model.weights.head_bias
    return sigmoid(output) if model.activation == "sigmoid" else output


def lstm_score(model, sequence):
    return float(lstm_output(model, lstm_state(model, sequence)[0]))


def subsets(players):
    return [
        frozenset(subset)
        for size in range(len(players) + 1)
        for subset in combinations(players, size)
    ]


def exact_shapley_values(value_fn, players):
    """Compute each player's Shapley value by evaluating `value_fn` on every coalition."""
    n = len(players)
    values = {subset: value_fn(subset) for subset in subsets(players)}
    weights = [
        factorial(size) * factorial(n - size - 1) / factorial(n) for size in range(n)
    ]
    return {
        player: sum(
            weights[len(coalition)] * (values[coalition | {player}] - values[coalition])
            for coalition in values
            if player not in coalition
        )
        for player in players
    }


def exact_shapley_interaction(value_fn, players, a, b):
    n = len(players)
    return sum(
        (
            value_fn(subset | {a, b})
            - value_fn(subset | {a})
            - value_fn(subset | {b})
            + value_fn(subset)
        )
        * (
            factorial(len(subset))
            * factorial(n - len(subset) - 2)
            / (2 * factorial(n - 1))
        )
        for subset in subsets([player for player in players if player not in (a, b)])
    )


def step_shapley(model, background, history, x):
    """Return the exact Shapley values for time step `x` given `history`, and the base value."""
    points, weights = background
    base_value = weights @ [lstm_score(model, [point]) for point in points]
    h, c = lstm_state(model, history)

    def coalition_value(present):
        inputs = np.where([index in present for index in range(len(x))], x, points)
        return (
            weights @ lstm_output(model, lstm_step(model, inputs, h, c)[0])
            if present
            else base_value
        )

    values = exact_shapley_values(
        coalition_value,
        [index for index in range(len(x)) if any(points[:, index] != x[index])],
    )
    return [values.get(index, 0.0) for index in range(len(x))], base_value


def tree_worth(trees, row, present):
    """Return the ensemble's expected output given only the `present` features of `row`."""

    def visit(nodes, node):
        if node.get("feature") is None:
            return node["leaf"]
        left = nodes[node["below"]]
        right = nodes[node["above"]]
        if node["feature"] in present:
            return visit(
                nodes, left if row[node["feature"]] < node["threshold"] else right
            )
        return (
            sum(visit(nodes, child) * child["cover"] for child in (left, right))
            / node["cover"]
        )

    return sum(visit(nodes, nodes[0]) for nodes in trees)


def pairwise_auc(labels, scores):
    positive_scores, negative_scores = (
        [s for y, s in zip(labels, scores, strict=True) if y == label]
        for label in (1, 0)
    )
    return np.mean(
        [(a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores]
    )
