"""Ragged array and 64-bit hashing utilities for processing Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]


def lookup_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted table, or -1 if it is not found."""
    if not len(table):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[indices] == values, indices, -1)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of a byte array. Spans must be non-empty."""
    n_words = (lengths + 7) >> 3
    byte_offsets = concat_ranges(0, n_words) << 3
    bytes_left = np.repeat(lengths, n_words) - byte_offsets
    words = sliding_uint64_view(data)[np.repeat(starts, n_words) + byte_offsets]
    words &= LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    words += bytes_left.view(np.uint64) * GOLDEN_RATIO_64
    return np.add.reduceat(mix64(words), lengths_to_offsets(n_words)[:-1])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes. Results are indexed by window start."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for shift in range(1, width):
        combined = mix64(combined * GOLDEN_RATIO_64 + hashes[shift : shift + n_windows])
    return combined


def binary_to_numpy(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must have no nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def numpy_to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `binary_to_numpy`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists_to_numpy(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array. Null lists count as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def numpy_to_lists(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from elements and offsets. Inverse of `lists_to_numpy`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), elements)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return numpy_to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def slices_by_size(
    offsets: np.ndarray, max_elements: int, max_lists: int | None = None
) -> Iterator[slice]:
    """Yield slices of consecutive lists, each limited to `max_elements` and `max_lists`.

    A single list that exceeds `max_elements` gets its own slice.
    """
    start, n_lists = 0, len(offsets) - 1
    while start < n_lists:
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + (max_lists or n_lists))
        yield slice(start, stop)
        start = stop


def bounded_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_bytes: int,
    max_rows: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about `target_bytes` of one text column."""
    for batch in batches:
        for row_slice in slices_by_size(
            binary_to_numpy(batch[column])[1], target_bytes, max_rows
        ):
            yield batch[row_slice]
