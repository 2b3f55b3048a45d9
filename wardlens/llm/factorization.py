"""A second-order factorization machine for binary classification.

Each feature has a linear weight and a latent vector. The dot product of two latent vectors gives
their interaction weight, so a pair can be predictive even when neither feature is on its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardlens.llm.arrays import lengths_to_parent_indices, concat_ranges


class SparseRows(NamedTuple):
    """A feature matrix in compressed sparse row (CSR) format; `offsets` marks row boundaries."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dense(self, rows: np.ndarray, n_features: int) -> np.ndarray:
        """Return the selected rows as a dense matrix."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        matrix = np.zeros((len(rows), n_features), np.float32)
        matrix[lengths_to_parent_indices(lengths), self.columns[entries]] = self.values[
            entries
        ]
        return matrix


class TrainingConfig(NamedTuple):
    """Training hyperparameters, independent of the number of examples."""

    n_factors: int = 8
    n_steps: int = 800
    batch_size: int = 256
    learning_rate: float = 0.15
    seed: int = 0


class FactorizationMachine(NamedTuple):
    """Model parameters: a bias, plus a linear weight and a row of latent `factors` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, examples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        square_of_sum = np.square(examples @ self.factors).sum(axis=1)
        sum_of_squares = np.square(examples) @ np.square(self.factors).sum(axis=1)
        log_odds = (
            self.bias + examples @ self.weights + (square_of_sum - sum_of_squares) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2

    def gradient(
        self, examples: np.ndarray, labels: np.ndarray
    ) -> FactorizationMachine:
        """Compute the gradient of the mean cross-entropy loss."""
        errors = (self.predict(examples) - labels) / len(labels)
        factor_grad = examples.T @ (errors[:, None] * (examples @ self.factors))
        factor_grad -= (errors @ np.square(examples))[:, None] * self.factors
        return FactorizationMachine(
            errors.sum(keepdims=True), errors @ examples, factor_grad
        )


def fit_factorization_machine(
    examples: SparseRows,
    labels: np.ndarray,
    l1_penalties: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Train with Adam on class-balanced mini-batches, decaying the learning rate linearly to zero.

    `l1_penalties` has one penalty per feature weight. Factors get just enough L2 regularization to
    keep spurious interactions near zero. If a class is missing, every prediction is about 0.5.
    """
    rng = np.random.default_rng(config.seed)
    n_features = len(l1_penalties)
    factors = rng.normal(0, 0.01, (n_features, config.n_factors))
    model = FactorizationMachine(
        *map(np.float32, (np.zeros(1), np.zeros(n_features), factors))
    )
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, config.n_steps + 1 if len(class_indices) == 2 else 0):
        rows = np.concatenate(
            [rng.choice(indices, config.batch_size // 2) for indices in class_indices]
        )
        gradient = model.gradient(
            examples.dense(rows, n_features), labels[rows].astype(np.float32)
        )
        gradient.weights[:] += l1_penalties * np.sign(model.weights)
        gradient.factors[:] += model.factors / np.sqrt(len(labels))
        step_size = config.learning_rate * (1 - step / (config.n_steps + 1))
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        # Factors interact pairwise, so they need a lower learning rate than the linear weights.
        for param, grad, first_moment, second_moment, lr_scale in zip(
            model, gradient, first_moments, second_moments, (1, 1, 0.1), strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (np.square(grad) - second_moment)
            param -= (
                lr_scale * step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
            )
    return model
