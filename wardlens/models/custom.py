"""A user-defined recurrent model, specified by a batched step function."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from wardlens.models.lstm import RecurrentModel, State


@dataclass(frozen=True, eq=False)
class StepFunctionModel(RecurrentModel):
    """A model with any number of state vectors, which can be scored and explained like the LSTM.

    `step(inputs, *vectors)` takes one row per sequence and returns the scores, followed by the
    updated state vectors. The vectors have the given `widths` and are initialized to zero. They
    are concatenated in `h`, while `c` holds the latest score.
    """

    features: tuple[str, ...]
    step: Callable[..., Sequence[np.ndarray]]
    widths: tuple[int, ...]

    def zero_state(self, n_sequences: int) -> State:
        return State(
            np.zeros((n_sequences, sum(self.widths))), np.zeros((n_sequences, 1))
        )

    def advance(self, inputs: np.ndarray, state: State) -> State:
        scores, *vectors = self.step(
            inputs, *np.hsplit(state.h, np.cumsum(self.widths)[:-1])
        )
        return State(np.hstack(vectors), np.reshape(scores, (-1, 1)))

    def score(self, state: State) -> np.ndarray:
        return state.c[:, 0]
