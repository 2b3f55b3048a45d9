"""Tokenize each distinct text chunk once and map its token ids back to every occurrence."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import numpy_to_binary, numpy_to_lists, lengths_to_offsets

ID_LISTS = pa.list_(pa.int32())
CHUNKS_PER_CALL = 512


class Chunks(NamedTuple):
    """Dictionary-encoded chunks: `codes` indexes `distinct`; `offsets` marks text boundaries."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_before_spaces(
    data: np.ndarray, offsets: np.ndarray, extra_splits: Sequence[int] = ()
) -> Chunks:
    """Split texts before each run of spaces, so each chunk is a word with its leading spaces."""
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = is_boundary[np.int64(extra_splits)] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = numpy_to_binary(data, boundaries).dictionary_encode()
    return Chunks(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def gather_chunk_ids(
    chunk_ids: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Assemble each text's token ids from the distinct chunks' ids and the `Chunks` codes."""
    ordered_ids = chunk_ids.take(codes)
    return numpy_to_lists(
        ordered_ids.flatten(),
        lengths_to_offsets(ordered_ids.value_lengths().to_numpy())[offsets],
    )


class ChunkCache:
    """Cache of token ids by chunk. Only cache misses are passed to `segment`.

    When the cache exceeds `max_bytes`, the least frequently used half is evicted. Evicted chunks
    are tokenized again if they recur, which costs time but never changes the result.
    """

    def __init__(
        self,
        segment: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = 64 << 20,
    ):
        self.segment = segment
        self.max_bytes = max_bytes
        self.chunks = pa.array([], pa.binary())
        self.ids = pa.array([], ID_LISTS)
        self.uses = np.zeros(0, np.int32)

    def look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the token ids of each distinct chunk, tokenizing and caching any misses."""
        input_positions = (
            pc.index_in(self.chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_positions >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.chunks) + np.arange(len(misses))
        self._add(distinct_chunks.take(misses))
        self.uses[cache_indices] += 1
        ids = self.ids.take(cache_indices)
        if self.chunks.nbytes + self.ids.nbytes > self.max_bytes:
            self._forget_half()
        return ids

    def _add(self, new_chunks: pa.Array) -> None:
        texts = new_chunks.cast(pa.string())
        id_batches = (
            pa.array(
                self.segment(texts[start : start + CHUNKS_PER_CALL].to_pylist()),
                ID_LISTS,
            )
            for start in range(0, len(new_chunks), CHUNKS_PER_CALL)
        )
        self.ids = pa.concat_arrays([self.ids, *id_batches])
        self.chunks = pa.concat_arrays([self.chunks, new_chunks])
        self.uses = np.concatenate([self.uses, np.zeros(len(new_chunks), np.int32)])

    def _forget_half(self) -> None:
        most_used = np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2]
        self.chunks, self.ids = self.chunks.take(most_used), self.ids.take(most_used)
        self.uses = self.uses[most_used]
