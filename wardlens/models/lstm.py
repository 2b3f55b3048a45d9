"""NumPy forward pass of a single-output LSTM, run within a task on a batch of sequences."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SIGMOID, LINEAR = "sigmoid", "linear"

# sigmoid(z) = (1 + tanh(z / 2)) / 2, so with these scales a single tanh computes all four gates.
GATE_SCALES = np.array([0.5, 0.5, 1.0, 0.5], dtype=np.float32)

# Tolerance for treating states as equal: the rounding error accumulated over a few steps.
SAME_STATE = 1e-13

TILE_ROWS = 4
CACHE_LINE = 64

# Number of input variants scored at a time, chosen so that their gates fit in a core's cache.
VARIANT_BLOCK = 256


class Weights(NamedTuple):
    """An LSTM's parameters. Gate columns come in four blocks: input, forget, candidate, output."""

    kernel: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray


class State(NamedTuple):
    """Hidden and cell states for a batch, with one row per sequence."""

    h: np.ndarray
    c: np.ndarray

    def take(self, rows: np.ndarray | slice) -> State:
        return State(self.h[rows], self.c[rows])

    def put(self, rows: np.ndarray | slice, state: State) -> None:
        self.h[rows], self.c[rows] = state


def activate_gates(z: np.ndarray) -> np.ndarray:
    """Compute the input, forget, candidate and output gate matrices from pre-activations `z`."""
    scales = GATE_SCALES[:, None, None]
    gates = np.multiply(
        z.reshape(len(z), 4, z.shape[1] // 4).swapaxes(0, 1), scales, order="C"
    )
    np.tanh(gates, out=gates)
    gates *= scales
    gates += 1 - scales
    return gates


def aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Like `np.empty`, but aligned to a cache line for faster SIMD instructions."""
    size = math.prod(shape) * dtype.itemsize
    buffer = np.empty(size + CACHE_LINE, np.uint8)
    offset = -buffer.ctypes.data % CACHE_LINE
    return buffer[offset : offset + size].view(dtype).reshape(shape)


def iter_time_steps(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield active sequence indices and their rows for each time step of concatenated sequences."""
    starts = np.cumsum(lengths) - lengths
    active = np.arange(len(lengths))
    for t in range(lengths.max(initial=0)):
        active = active[lengths[active] > t]
        yield active, starts[active] + t


class RecurrentModel(ABC):
    """The interface that a recurrent model must implement for scoring and attribution."""

    features: tuple[str, ...]

    @abstractmethod
    def zero_state(self, n_sequences: int) -> State:
        """Return the initial state for `n_sequences` sequences."""

    @abstractmethod
    def advance(self, inputs: np.ndarray, state: State) -> State:
        """Advance each sequence by one step and return the new state."""

    @abstractmethod
    def score(self, state: State) -> np.ndarray:
        """Return the model output for each row of `state`."""

    @property
    def empty_score(self) -> float:
        """The score of an empty sequence."""
        return float(self.score(self.zero_state(1))[0])

    def unroll(
        self, inputs: np.ndarray, lengths: np.ndarray, initial_state: State
    ) -> State:
        """Run concatenated sequences from `initial_state` and return the state after each step."""
        state = State(initial_state.h.copy(), initial_state.c.copy())
        output_states = self.zero_state(len(inputs))
        for active, rows in iter_time_steps(lengths):
            next_state = self.advance(inputs[rows], state.take(active))
            state.put(active, next_state)
            output_states.put(rows, next_state)
        return output_states

    def score_variants(
        self,
        variants: np.ndarray,
        h: np.ndarray | None = None,
        c: np.ndarray | None = None,
    ) -> np.ndarray:
        """Score next-step variants, shaped rows x variants x features, from each row's state."""
        n_rows, n_variants, n_features = variants.shape
        state = self.zero_state(n_rows) if h is None else State(h, c)
        repeated_state = state.take(np.repeat(np.arange(n_rows), n_variants))
        next_state = self.advance(variants.reshape(-1, n_features), repeated_state)
        return self.score(next_state).reshape(n_rows, n_variants)


@dataclass(frozen=True, eq=False)
class SequenceModel(RecurrentModel):
    """An LSTM over unscaled features. A step whose features are all zero is skipped as padding."""

    features: tuple[str, ...]
    activation: str
    weights: Weights

    def __post_init__(self) -> None:
        if self.activation not in (SIGMOID, LINEAR):
            raise ValueError(f"Unknown activation {self.activation!r}")

    @property
    def units(self) -> int:
        return len(self.weights.head)

    def require_features(self, features: Sequence[str]) -> None:
        """Raise ValueError unless the model takes exactly these features, in this order."""
        if tuple(features) != self.features:
            raise ValueError(
                f"The model takes {self.features}, but the input has {tuple(features)}"
            )

    def zero_state(self, n_sequences: int) -> State:
        return State(*np.zeros((2, n_sequences, self.units), self.weights.head.dtype))

    def score(self, state: State) -> np.ndarray:
        """Return the model output for each row of `state`."""
        return self._activate((state.h * self.weights.head).sum(axis=1))

    def advance(self, inputs: np.ndarray, state: State) -> State:
        """Advance each sequence by one step and return the new state."""
        kernel, recurrent, bias, *_ = self.weights
        i, f, g, o = activate_gates(
            _tiled_matmul(inputs, kernel) + _tiled_matmul(state.h, recurrent) + bias
        )
        c = f * state.c + i * g
        next_state = State(o * np.tanh(c), c)
        is_padding = ~inputs.any(axis=1)
        if is_padding.any():
            next_state.put(is_padding, state.take(is_padding))
        return next_state

    def score_variants(
        self,
        variants: np.ndarray,
        h: np.ndarray | None = None,
        c: np.ndarray | None = None,
    ) -> np.ndarray:
        """Score next-step variants, shaped rows x variants x features, from each row's state.

        Fuses `advance` and `score`, which dominate the cost of attribution. The recurrent term is
        computed once per row, and the gates are computed in place in the dtype of `variants`.
        """
        n_rows, n_variants, n_features = variants.shape
        state = self.zero_state(n_rows) if h is None else State(h, c)
        dtype = variants.dtype
        kernel, recurrent, bias, head, _ = self.weights
        # The forget gate has no effect on a zero state, so skip it when no state is given.
        gate_indices = [0, 2, 3] if h is None else [0, 1, 2, 3]
        columns = np.arange(4 * self.units).reshape(4, -1)[gate_indices].ravel()
        scales = np.repeat(GATE_SCALES, self.units)
        offsets = ((_tiled_matmul(state.h, recurrent) + bias) * scales)[:, columns]
        cell_states = state.c.astype(dtype)
        half_head = (head / 2).astype(dtype)

        rows_per_block = max(1, VARIANT_BLOCK // n_variants)
        affine_weights = np.empty(
            (min(n_rows, rows_per_block), len(columns), n_features + 1), dtype
        )
        affine_weights[:, :, :-1] = (kernel * scales).T[columns]
        augmented_inputs = np.ones(
            (len(affine_weights), n_variants, n_features + 1), dtype
        )
        buffer = aligned_empty((len(columns) * VARIANT_BLOCK,), dtype)

        outputs = np.empty((n_rows, n_variants))
        for rows in _blocks(n_rows, rows_per_block):
            n = len(outputs[rows])
            affine_weights[:n, :, -1], augmented_inputs[:n, :, :-1] = (
                offsets[rows],
                variants[rows],
            )
            for variant_slice in _blocks(n_variants, VARIANT_BLOCK):
                inputs = augmented_inputs[:n, variant_slice].swapaxes(1, 2)
                gates = buffer[: n * len(columns) * inputs.shape[2]].reshape(
                    n, len(columns), -1
                )
                np.tanh(np.matmul(affine_weights[:n], inputs, out=gates), out=gates)
                i, *forget, g, o = gates.reshape(
                    n, len(gate_indices), self.units, -1
                ).swapaxes(0, 1)
                for gate in (i, *forget, o):
                    gate += 1
                g *= i
                for f in forget:
                    f *= cell_states[rows, :, None]
                    g += f
                g *= 0.5
                o *= np.tanh(g, out=g)
                outputs[rows, variant_slice] = half_head @ o
        return np.where(
            variants.any(axis=2), self._activate(outputs), self.score(state)[:, None]
        )

    def _activate(self, outputs: np.ndarray) -> np.ndarray:
        outputs = outputs + self.weights.head_bias
        return (
            np.exp(-np.logaddexp(0, -outputs))
            if self.activation == SIGMOID
            else outputs
        )


def _blocks(size: int, block: int) -> Iterator[slice]:
    return (slice(start, start + block) for start in range(0, size, block))


def _tiled_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply matrices so that rounding does not depend on the number of rows.

    Linear algebra libraries choose a summation order by shape. A fixed tile shape gives identical
    sequences bit-identical scores in any partition, which preserves ties in rankings.
    """
    padded = np.zeros((len(rows) + -len(rows) % TILE_ROWS, rows.shape[1]), matrix.dtype)
    padded[: len(rows)] = rows
    product = padded.reshape(-1, TILE_ROWS, rows.shape[1]) @ matrix
    return product.reshape(-1, matrix.shape[1])[: len(rows)]
