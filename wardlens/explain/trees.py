"""Exact Shapley values and interaction values of a tree ensemble (Lundberg, Erion and Lee, 2018).

At a split on an absent feature, both branches are weighted by their training cover. A leaf's
contribution to a row's attributions then depends only on which of its few path conditions the row
satisfies, encoded as a bit pattern. Contributions are precomputed for every pattern, so explaining
a row takes one lookup per leaf and feature.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from wardlens.models.batches import BATCH_ROWS, broadcast_model, with_computed_columns
from wardlens.models.trees import LEAF, TreeEnsemble
from wardlens.operators.columns import explode_features, text_array

FeaturePair = tuple[str, str]
Terms = Iterator[tuple[np.ndarray, np.ndarray]]

# Lookup tables are built in blocks of about this many entries (leaves x patterns) to bound memory.
PATTERNS_PER_BATCH = 4_096
VALUES_PER_BATCH = 4_000_000

# Lower bound, upper bound and cover fraction for a feature that a path does not split on.
DEFAULT_PATH_CONDITION = (-math.inf, math.inf, 1.0)


class LeafPaths(NamedTuple):
    """Leaf values, plus a path feature, its bounds and its cover fraction per leaf and slot.

    Unused slots are padded with the feature `LEAF`. Every row satisfies them, so they contribute 0.
    """

    value: np.ndarray
    feature: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    share: np.ndarray

    @property
    def base(self) -> float:
        """The ensemble's output when every feature is absent."""
        return float(self.value @ self.share.prod(axis=1))

    @property
    def depth(self) -> int:
        return self.feature.shape[1]


def explain_trees(windows: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Add each row's exact attributions `phi` and the `base` value, both in log-odds."""
    paths = extract_leaf_paths(ensemble)
    broadcast_paths = broadcast_model(windows.sparkSession, paths)

    def compute_attributions(rows: np.ndarray) -> list[np.ndarray]:
        return [
            _sum_pattern_contributions(
                broadcast_paths.value, rows, _shapley_terms, rows.shape[1]
            )
        ]

    explained = with_computed_columns(
        windows, compute_attributions, "phi array<double>"
    )
    return explained.withColumn("base", lit(paths.base))


def with_interactions(
    windows: DataFrame, ensemble: TreeEnsemble, pairs: Sequence[FeaturePair]
) -> DataFrame:
    """Add an `interactions` array with the exact interaction value of each feature pair.

    A feature paired with itself gets its main effect: its attribution minus all its interactions.
    """
    unknown = {name for pair in pairs for name in pair} - set(ensemble.inputs)
    if unknown:
        raise ValueError(f"The model has no inputs named {', '.join(sorted(unknown))}")
    broadcast_paths = broadcast_model(
        windows.sparkSession, extract_leaf_paths(ensemble)
    )
    feature_index = {name: index for index, name in enumerate(ensemble.inputs)}
    canonical_pairs = np.sort(
        [(feature_index[a], feature_index[b]) for a, b in pairs], axis=1
    )
    unique_pairs, inverse = np.unique(canonical_pairs, axis=0, return_inverse=True)
    # Padding slots index into the extra row and column.
    outputs = np.full((len(feature_index) + 1,) * 2, LEAF)
    outputs[unique_pairs[:, 0], unique_pairs[:, 1]] = np.arange(len(unique_pairs))
    outputs = np.maximum(outputs, outputs.T)

    def compute_interactions(rows: np.ndarray) -> list[np.ndarray]:
        terms_fn = partial(_interaction_terms, outputs)
        return [
            _sum_pattern_contributions(
                broadcast_paths.value, rows, terms_fn, len(unique_pairs)
            )[:, inverse.ravel()]
        ]

    batch_rows = min(BATCH_ROWS, math.ceil(VALUES_PER_BATCH / len(pairs)))
    return with_computed_columns(
        windows,
        compute_interactions,
        "interactions array<double>",
        batch_rows=batch_rows,
    )


def explode_interactions(
    windows: DataFrame,
    ensemble: TreeEnsemble,
    pairs: Sequence[FeaturePair],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per window and feature pair, with `feature_a`, `feature_b` and `phi`."""
    names_a, names_b = zip(*pairs, strict=True)
    interactions = with_interactions(
        windows.select(*keep_cols, "features"), ensemble, pairs
    )
    return explode_features(
        interactions,
        names_a,
        keep_cols,
        "feature_a",
        feature_b=text_array(names_b),
        phi="interactions",
    )


def pair_dependence(
    windows: DataFrame,
    ensemble: TreeEnsemble,
    pairs: Sequence[FeaturePair],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the feature values, interaction `phi` and main effects for each window and pair."""
    names_a, names_b = zip(*dict.fromkeys(map(tuple, pairs)), strict=True)
    required_pairs = list(
        zip(names_a + names_a + names_b, names_b + names_a + names_b, strict=True)
    )

    def select_feature_values(names: Sequence[str]) -> Column:
        return array(*(col("features")[ensemble.inputs.index(name)] for name in names))

    effects = {
        name: F.slice("interactions", 1 + index * len(names_a), len(names_a))
        for index, name in enumerate(("phi", "main_a", "main_b"))
    }
    return explode_features(
        with_interactions(windows, ensemble, required_pairs),
        names_a,
        keep_cols,
        "feature_a",
        feature_b=text_array(names_b),
        value_a=select_feature_values(names_a),
        value_b=select_feature_values(names_b),
        **effects,
    )


def unordered_pairs(ensemble: TreeEnsemble) -> list[FeaturePair]:
    """Return all unordered feature pairs, including self-pairs, in alphabetical order."""
    names = sorted(ensemble.inputs)
    return [(a, b) for index, a in enumerate(names) for b in names[index:]]


def interacting_pairs(ensemble: TreeEnsemble) -> list[FeaturePair]:
    """Return self-pairs and feature pairs that share a path; all other interactions are 0."""
    paths = np.unique(extract_leaf_paths(ensemble).feature, axis=0).tolist()
    index_pairs = {
        (a, b) for path in paths for a in path for b in path if LEAF not in (a, b)
    }
    index_pairs.update((index, index) for index in range(len(ensemble.inputs)))
    return [(ensemble.inputs[a], ensemble.inputs[b]) for a, b in sorted(index_pairs)]


def extract_leaf_paths(ensemble: TreeEnsemble) -> LeafPaths:
    """Extract each root-to-leaf path's conditions, merging repeated splits on a feature."""
    leaves = []
    stack = [(root, {}) for root in ensemble.roots]
    while stack:
        node, conditions = stack.pop()
        feature, threshold = ensemble.feature[node], ensemble.threshold[node]
        if feature == LEAF:
            leaves.append((ensemble.leaf[node], conditions))
            continue
        lo, hi, cover_fraction = conditions.get(feature, DEFAULT_PATH_CONDITION)
        for child, *bounds in (
            (ensemble.below[node], lo, min(hi, threshold)),
            (ensemble.above[node], max(lo, threshold), hi),
        ):
            child_condition = (
                *bounds,
                cover_fraction * ensemble.cover[child] / ensemble.cover[node],
            )
            stack.append((child, {**conditions, feature: child_condition}))

    depth = max([1, *(len(conditions) for _, conditions in leaves)])
    if 1 << depth > PATTERNS_PER_BATCH:
        raise ValueError(
            f"A path with {depth} distinct features has too many patterns to tabulate"
        )
    slots = [
        [(feature, *condition) for feature, condition in conditions.items()]
        + [(LEAF, *DEFAULT_PATH_CONDITION)] * (depth - len(conditions))
        for _, conditions in leaves
    ]
    feature, lo, hi, cover_fraction = (
        np.reshape(slots, (len(leaves), depth, 4)).transpose(2, 0, 1).copy()
    )
    return LeafPaths(
        np.array([value for value, _ in leaves]),
        feature.astype(int),
        lo,
        hi,
        cover_fraction,
    )


def _sum_pattern_contributions(
    paths: LeafPaths,
    rows: np.ndarray,
    terms_fn: Callable[[LeafPaths], Terms],
    n_outputs: int,
) -> np.ndarray:
    """Look up each row's leaf contributions by pattern and sum them by output index.

    `terms_fn` yields an output index per leaf (negative to skip) and a leaves x patterns table.
    """
    columns = np.ascontiguousarray(rows.T)
    totals = np.zeros((n_outputs, len(rows)))
    block_size = max(1, PATTERNS_PER_BATCH >> paths.depth)
    for start in range(0, len(paths.value), block_size):
        block = LeafPaths(*(field[start : start + block_size] for field in paths))
        patterns = np.zeros((len(block.value), len(rows)), dtype=np.int32)
        for slot in range(block.depth):
            values = columns[block.feature[:, slot]]
            satisfied = (values >= block.lo[:, slot, None]) & (
                values < block.hi[:, slot, None]
            )
            patterns += satisfied * np.int32(1 << slot)

        outputs, tables = map(np.concatenate, zip(*terms_fn(block), strict=True))
        for output in np.unique(outputs[outputs >= 0]):
            term_indices = np.flatnonzero(outputs == output)
            flat_indices = (term_indices[:, None] << block.depth) + patterns[
                term_indices % len(patterns)
            ]
            totals[output] += tables.take(flat_indices).sum(axis=0)
    return totals.T


def _shapley_terms(block: LeafPaths) -> Terms:
    compute_joint_effect = _joint_effects(block)
    return (
        (block.feature[:, slot], compute_joint_effect(slot))
        for slot in range(block.depth)
    )


def _interaction_terms(outputs: np.ndarray, block: LeafPaths) -> Terms:
    compute_joint_effect = _joint_effects(block)
    main_effects = [compute_joint_effect(slot) for slot in range(block.depth)]
    for a, b in combinations(range(block.depth), 2):
        interaction = compute_joint_effect(a, b) / 2
        main_effects[a] -= interaction
        main_effects[b] -= interaction
        yield outputs[block.feature[:, a], block.feature[:, b]], interaction
    for slot, table in enumerate(main_effects):
        yield outputs[block.feature[:, slot], block.feature[:, slot]], table


def _joint_effects(block: LeafPaths) -> Callable[..., np.ndarray]:
    """Build a function mapping slots to their Shapley-weighted joint effect per leaf and pattern.

    Shapley weighting is equivalent to including each other feature with probability t, where t is
    uniform on [0, 1]. The integrand is a polynomial in t, so Gaussian quadrature is exact.
    """
    satisfied = np.arange(1 << block.depth) >> np.arange(block.depth)[:, None, None] & 1
    absent_factors = block.share.T[:, :, None]
    deltas = satisfied - absent_factors
    nodes, weights = np.polynomial.legendre.leggauss((block.depth + 1) // 2)
    expected_factors = absent_factors[..., None] + deltas[..., None] * (nodes + 1) / 2

    def compute_joint_effect(*slots: int) -> np.ndarray:
        integral = np.delete(expected_factors, slots, axis=0).prod(axis=0) @ (
            weights / 2
        )
        return block.value[:, None] * deltas[list(slots)].prod(axis=0) * integral

    return compute_joint_effect
