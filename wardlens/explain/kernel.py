"""Model-agnostic Kernel SHAP with a weighted background dataset.

Rows are explained independently, so the work is distributed evenly across the cluster. The masked
inputs, over a thousand per row, exist only inside a task and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlens.explain.coalitions import CoalitionDesign, sample_coalition_design
from wardlens.models.batches import with_computed_columns
from wardlens.models.store import Background

# Coalition pairs per feature for a row's initial estimate and each refinement pass. The last is
# enough to enumerate every coalition of 16 features.
PAIRS_PER_FEATURE = (4, 16, 64, 256, 2_048)
MIN_PAIRS = 64

MASKED_INPUTS_PER_BATCH = 65_536
SINGLE_PRECISION_LIMIT = 1e30


@dataclass
class KernelExplainer:
    """Kernel SHAP explainer that replaces masked features with background values.

    `predict` maps inputs shaped rows x variants x features, and a matrix for each context column,
    to scores shaped rows x variants. With few features, all coalitions are enumerated. Otherwise
    they are sampled, and a row's sample size grows until its standard error is within `tolerance`.
    """

    predict: Callable[..., np.ndarray]
    background: Background
    tolerance: float = 0.001
    sample_in_single_precision: bool = False
    _designs: dict[int, CoalitionDesign] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def base(self) -> float:
        """The weighted mean score over the background, computed without context."""
        points, weights = self.background
        return (
            float(self.predict(points[:, None, :])[:, 0] @ weights)
            if len(points)
            else 0.0
        )

    def explain(self, features: np.ndarray, *context: np.ndarray) -> list[np.ndarray]:
        """Return each row's score and SHAP values, such that `base + sum(phi)` equals the score.

        A feature that matches every background point is inactive and gets exactly 0. The empty
        coalition scores `base` in any context, so active features split the context effect evenly.
        """
        phi = np.zeros(features.shape)
        unconverged = np.arange(len(features))
        for pairs_per_feature in PAIRS_PER_FEATURE:
            design = self._design(max(MIN_PAIRS, pairs_per_feature * features.shape[1]))
            phi[unconverged], std_error = self._estimate(
                design, features[unconverged], [c[unconverged] for c in context]
            )
            unconverged = unconverged[std_error > self.tolerance]
            if not unconverged.size:
                break

        score = self.predict(features[:, None, :], *context)[:, 0]
        is_active = (features[:, None, :] != self.background.points).any(axis=1)
        residual = score - self.base - phi.sum(axis=1, where=is_active)
        residual_per_feature = residual / np.maximum(is_active.sum(axis=1), 1)
        return [score, np.where(is_active, phi + residual_per_feature[:, None], 0.0)]

    def _design(self, n_pairs: int) -> CoalitionDesign:
        if n_pairs not in self._designs:
            self._designs[n_pairs] = sample_coalition_design(
                self.background.points.shape[1], n_pairs
            )
        return self._designs[n_pairs]

    def _estimate(
        self,
        design: CoalitionDesign,
        features: np.ndarray,
        context: Sequence[np.ndarray],
    ) -> tuple[np.ndarray, ...]:
        points, weights = self.background
        fits_float32 = (
            max(np.abs(features).max(), np.abs(points).max()) < SINGLE_PRECISION_LIMIT
        )
        if self.sample_in_single_precision and fits_float32 and not design.is_exact:
            features = np.float32(features)
            points = np.float32(points)
        masks = design.coalitions[:, None, :]
        batch_size = max(1, MASKED_INPUTS_PER_BATCH // (len(masks) * len(points)))
        estimates = []
        for start in range(0, len(features), batch_size):
            batch_slice = slice(start, start + batch_size)
            masked_inputs = np.where(
                masks, features[batch_slice, None, None, :], points
            )
            variants = masked_inputs.reshape(len(masked_inputs), -1, features.shape[1])
            scores = self.predict(
                variants, *(matrix[batch_slice] for matrix in context)
            )
            estimates.append(
                design.solve(scores.reshape(masked_inputs.shape[:3]) @ weights)
            )
        return tuple(map(np.concatenate, zip(*estimates, strict=True)))


def explain_rows(
    df: DataFrame, explainer: KernelExplainer, context_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `score`, `phi` and `base`. `context_cols` are passed to the model and then dropped."""
    explained_df = with_computed_columns(
        df, explainer.explain, "score double, phi array<double>", context_cols
    )
    return explained_df.withColumn("base", lit(explainer.base))
