"""Sample feature coalitions and estimate Shapley values from their scores.

Kernel SHAP (Lundberg and Lee, 2017) fits Shapley values by weighted least squares. With one
seeded sample of coalitions for all rows, that fit is a fixed linear map. Each coalition is paired
with its complement (Covert and Lee, 2021), which makes the fit exact up to pairwise interactions.
"""

from __future__ import annotations

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np


class CoalitionDesign(NamedTuple):
    """One mask per sampled coalition pair, with linear maps for Shapley values and variance."""

    members: np.ndarray
    estimator: np.ndarray
    noise: np.ndarray

    @property
    def is_exact(self) -> bool:
        """Whether every coalition is included, so that there is no sampling error."""
        return not self.noise.any()

    @property
    def coalitions(self) -> np.ndarray:
        """The coalition masks to score, in order: empty, full, `members` and their complements."""
        empty_mask = np.zeros((1, self.members.shape[1]), dtype=bool)
        return np.vstack([empty_mask, ~empty_mask, self.members, ~self.members])

    def solve(self, coalition_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate each row's Shapley values and standard error from the scores of `coalitions`."""
        total_effect = coalition_scores[:, 1:2] - coalition_scores[:, :1]
        member_scores, complement_scores = np.split(coalition_scores[:, 2:], 2, axis=1)
        targets = (member_scores - complement_scores) / 2 - (
            self.members.mean(axis=1) - 0.5
        ) * total_effect
        centred_phi = targets @ self.estimator.T
        residuals = targets - centred_phi @ _centred(self.members).T
        return centred_phi + total_effect / self.members.shape[1], np.sqrt(
            residuals**2 @ self.noise
        )


def sample_coalition_design(n_features: int, n_pairs: int) -> CoalitionDesign:
    """Allocate `n_pairs` across coalition sizes by kernel weight, fully enumerating small sizes."""
    rng = np.random.default_rng(n_pairs)
    sizes = range(1, n_features // 2 + 1)
    multiplicity = {size: 2 if 2 * size == n_features else 1 for size in sizes}
    remaining_weights = {
        size: 1 / (size * (n_features - size) * multiplicity[size]) for size in sizes
    }
    coalitions = []
    weights = []
    unsampled_fractions = []
    for size in sizes:
        n_available = math.comb(n_features, size) // multiplicity[size]
        weight_fraction = remaining_weights[size] / sum(remaining_weights.values())
        n_samples = min(
            n_available,
            max(1, math.ceil((n_pairs - len(coalitions)) * weight_fraction)),
        )
        coalitions += _sample_distinct_pairs(
            n_features, size, n_samples, n_available, rng
        )
        weights += [remaining_weights.pop(size) / n_samples] * n_samples
        unsampled_fractions += [1 - n_samples / n_available] * n_samples

    masks = np.zeros((len(coalitions), n_features), dtype=bool)
    for row, features in enumerate(coalitions):
        masks[row, list(features)] = True
    centred = _centred(masks)
    weighted = centred.T * weights
    estimator = (
        np.linalg.pinv(weighted @ centred, rcond=1e-10, hermitian=True) @ weighted
    )
    leverage = np.minimum(np.einsum("pf,fp->p", centred, estimator), 0.9)
    return CoalitionDesign(
        masks,
        estimator,
        np.mean(estimator**2, axis=0) * unsampled_fractions / (1 - leverage) ** 2,
    )


def _sample_distinct_pairs(
    n_features: int,
    size: int,
    n_samples: int,
    n_available: int,
    rng: np.random.Generator,
) -> list[tuple[int, ...]]:
    """Sample distinct coalitions of the given size, at most one per complementary pair."""

    def is_canonical(features: tuple[int, ...]) -> bool:
        return 2 * size < n_features or features[0] == 0

    if n_available <= 4 * n_samples:
        candidates = list(filter(is_canonical, combinations(range(n_features), size)))
        return [candidates[index] for index in rng.permutation(n_available)[:n_samples]]
    sampled = set()
    while len(sampled) < n_samples:
        features = tuple(sorted(rng.permutation(n_features)[:size].tolist()))
        if is_canonical(features):
            sampled.add(features)
    return sorted(sampled)


def _centred(masks: np.ndarray) -> np.ndarray:
    return masks - masks.mean(axis=1, keepdims=True)
