"""Suffix arrays and longest previous factors (LPF) for a bounded set of suffixes."""

from __future__ import annotations

import numpy as np


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes; each must be at least that long.

    Returns the sort order and the longest common prefix (LCP) array: the number of leading bytes,
    up to `depth`, that each suffix shares with its predecessor.
    """
    prefixes = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=(1,))[
        starts
    ]
    order = np.argsort(prefixes, kind="stable")
    sorted_prefixes = prefixes[order].view(np.uint8).reshape(-1, depth)
    mismatches = np.ones((len(sorted_prefixes), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of each suffix's longest prefix that also starts earlier.

    Inputs and outputs are in suffix array order. Among suffixes with a smaller position, the
    nearest one on each side shares the longest prefix, so only those two are compared. Lengths
    below `min_length` are returned as 0.
    """
    prev_indices, prev_lcp = _previous_smaller(positions, lcp, min_length)
    next_indices, next_lcp = _previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    next_indices = len(positions) - 1 - next_indices[::-1]
    next_lcp = next_lcp[::-1]
    lengths = np.maximum(prev_lcp, next_lcp)
    return np.where(lengths >= min_length, lengths, 0), np.where(
        prev_lcp >= next_lcp, prev_indices, next_indices
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each entry's previous smaller position, and the LCP length with it.

    Uses vectorized pointer jumping over all entries. An entry's search stops early once its LCP
    falls below `min_length`.
    """
    pointers = np.arange(len(positions)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero(lcp >= min_length)
    while len(active):
        active = active[positions[pointers[active]] >= positions[active]]
        skipped = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[lcp[active] >= min_length]
    return pointers, lcp
