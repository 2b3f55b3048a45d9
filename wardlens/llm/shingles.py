"""Word shingling, MinHash signatures and exact shingle-set overlaps.

Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the
shingle width produces a single shingle of all its words, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wardlens.llm.arrays import (
    numpy_to_binary,
    bounded_batches,
    hash_windows,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    matrix_to_lists,
    sorted_distinct,
)
from wardlens.llm.texts import BATCH_BYTES, is_whitespace, split_on_whitespace

N_HASHES = 128
PERMUTATIONS = (mix64(np.arange(1, N_HASHES + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)

# The sort key packs the text's row index into the top bits and a truncated shingle hash below it.
ROW_BITS = 8
HASH_BITS = 64 - ROW_BITS

MATRIX_CELLS = 1 << 22

SIGNATURE_COLUMNS = (
    "doc_id bigint, n_shingles bigint, digest binary, signature array<int>"
)


def hash_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield size-limited batches with each text's distinct shingle hashes and shingle count."""
    for batch in bounded_batches(batches, "text", BATCH_BYTES, 1 << ROW_BITS):
        words = split_on_whitespace(batch["text"])
        padded, starts, doc_indices = _build_shingle_layout(
            words.hashes(), np.diff(words.offsets), width
        )
        hashes = hash_windows(padded, width)[starts]
        packed_keys = sorted_distinct(
            doc_indices.view(np.uint64) << HASH_BITS | hashes >> ROW_BITS
        )
        set_sizes = np.bincount(
            (packed_keys >> HASH_BITS).view(np.int64), minlength=len(batch)
        )
        yield batch, mix64(packed_keys << ROW_BITS), set_sizes


def signatures(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
    for batch, hashes, set_sizes in hash_shingle_sets(batches, width):
        nonempty_rows = np.flatnonzero(set_sizes)
        set_starts = lengths_to_offsets(set_sizes)[nonempty_rows]
        digests = np.zeros((len(batch), 2), np.uint64)
        digests[nonempty_rows, 0] = np.add.reduceat(hashes, set_starts)
        digests[nonempty_rows, 1] = np.add.reduceat(mix64(hashes), set_starts)
        minhashes, hashes32 = np.zeros(
            (len(batch), N_HASHES), np.uint32
        ), hashes.astype(np.uint32)
        minhashes[nonempty_rows] = np.transpose(
            [np.minimum.reduceat(hashes32 * p, set_starts) for p in PERMUTATIONS]
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": set_sizes,
            "digest": numpy_to_binary(digests.ravel(), 16 * np.arange(len(batch) + 1)),
            "signature": matrix_to_lists(minhashes.view(np.int32)),
        }
        yield pa.record_batch(columns)


def exact_overlaps(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes of the shingle sets, without hashing."""
    words = split_on_whitespace(texts)
    word_bytes = numpy_to_binary(
        words.data[~is_whitespace(words.data)], lengths_to_offsets(words.lengths)
    )
    padded, starts, doc_indices = _build_shingle_layout(
        _dictionary_encode(word_bytes) + 1, np.diff(words.offsets), width
    )
    shingles = padded[starts]
    for shift in range(1, width):
        shingles = _dictionary_encode(pa.array(shingles << 32 | padded[starts + shift]))
    packed_keys = sorted_distinct(shingles << 32 | doc_indices)
    shingles = packed_keys >> 32
    doc_indices = packed_keys & 0xFFFFFFFF
    set_sizes = np.bincount(doc_indices, minlength=len(texts))

    is_shared = np.bincount(shingles) > 1
    columns = (np.cumsum(is_shared) - 1)[shingles][is_shared[shingles]]
    rows = doc_indices[is_shared[shingles]]
    n_columns = int(is_shared.sum())
    block_size = max(1, MATRIX_CELLS // len(texts))
    intersections = np.zeros((len(texts), len(texts)), np.int64)
    for block_start in range(0, n_columns, block_size):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_size])
        )
        incidence = np.zeros(
            (len(texts), min(block_size, n_columns - block_start)), np.float32
        )
        incidence[rows[block], columns[block] - block_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, set_sizes)
    return intersections, set_sizes[:, None] + set_sizes - intersections


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _build_shingle_layout(
    words: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words with short texts zero-padded, and each shingle's start and text index."""
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], words.dtype)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return (
        padded,
        concat_ranges(padded_offsets[:-1], n_shingles),
        lengths_to_parent_indices(n_shingles),
    )
