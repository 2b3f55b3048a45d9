"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and fast Hadamard transforms)
to a unit vector and returns the nearest signed axis. A table's bucket id combines several hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ROTATION_STEPS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column, whose length must be a power of 2."""
    n_rows, n_columns = columns.shape
    for level in range(n_rows.bit_length() - 1):
        pairs = columns.reshape(1 << level, 2, (n_rows >> level + 1) * n_columns)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    return columns.reshape(n_rows, n_columns) / np.sqrt(n_rows)


class CrossPolytopeTables:
    """`n_tables` LSH tables of at least 2 ** `n_bits` buckets each, with globally unique bucket ids."""

    def __init__(self, dimension: int, n_tables: int, n_bits: int, seed: int = 0):
        self.dimension = dimension
        self.padded = 1 << (dimension - 1).bit_length()
        bits_per_hash = self.padded.bit_length()
        self.n_buckets = 1 << max(n_bits, bits_per_hash)
        n_full_hashes, remaining_bits = divmod(
            max(n_bits, bits_per_hash), bits_per_hash
        )
        # The last hash uses fewer axes so that the bucket count can be any power of two.
        self.n_axes = [self.padded] * n_full_hashes + (
            [1 << remaining_bits - 1] if remaining_bits else []
        )
        shape = (n_tables, len(self.n_axes), ROTATION_STEPS, self.padded, 1)
        self.signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.int8), shape
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        buckets_by_table = []
        for table, projections in enumerate(self._projections(vectors)):
            bucket = np.full(len(vectors), table)
            for projection in projections:
                bucket = bucket * projection.shape[1] + projection.argmax(axis=1)
            buckets_by_table.append(bucket)
        return np.stack(buckets_by_table, axis=1)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top `n_probes` buckets to search for neighbours, per vector and table.

        Buckets are ranked by the sum of the vector's projections onto their axes, highest first.
        """
        probes_by_table = []
        for table, projections in enumerate(self._projections(vectors)):
            buckets = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1))
            for projection in projections:
                n_axes = projection.shape[1]
                candidate_scores = (
                    scores[:, :, None] + projection[:, None, :]
                ).reshape(len(vectors), -1)
                best = np.argsort(-candidate_scores, axis=1, kind="stable")[
                    :, :n_probes
                ]
                buckets = (
                    np.take_along_axis(buckets, best // n_axes, 1) * n_axes
                    + best % n_axes
                )
                scores = np.take_along_axis(candidate_scores, best, 1)
            probes_by_table.append(buckets)
        return np.stack(probes_by_table, axis=1)

    def _projections(self, vectors: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield the rotated unit vectors' projections onto each signed axis, per table and hash."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.padded, len(vectors)))
        unit_vectors[: self.dimension] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        for rotations in self.signs:
            projections = []
            for sign_flips, n_axes in zip(rotations, self.n_axes, strict=True):
                rotated = unit_vectors
                for signs in sign_flips:
                    rotated = hadamard_transform(rotated * signs)
                projections.append(
                    np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T
                )
            yield projections
