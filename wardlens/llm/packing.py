"""Compressing arrays of integers far better than a shuffle's own compression does."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

from wardlens.llm.arrays import lengths_to_offsets

# Ranks are packed in separate streams, divided at these values.
RANK_CLASSES = (1 << 8, 1 << 12, 1 << 16)


def pack(numbers: np.ndarray) -> bytes:
    """Compress integers by byte planes: first all their lowest bytes, then the next, and so on."""
    planes = (
        np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    )
    stream = zstandard.ZstdCompressor().compressobj(planes.size)
    packed = [bytes([numbers.itemsize])]
    for plane in planes:
        packed += [
            stream.compress(plane.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*packed, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """The integers given to `pack`, as signed ones of the same width."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return planes.T.ravel().view(f"<i{packed[0]}")


def pack_ragged(elements: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress consecutive lists, given by their elements and where each starts."""
    return [pack(elements), pack(np.diff(offsets).astype(np.int32))]


def unpack_ragged(packed: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The arrays given to `pack_ragged`."""
    return unpack(packed[0]), lengths_to_offsets(unpack(packed[1]))


def pack_ranks(ranks: np.ndarray) -> list[bytes]:
    """Compress numbers of which small ones are common, keeping the noise of large ones apart."""
    classes = sum((ranks >= border).view(np.int8) for border in RANK_CLASSES)
    return [
        pack(classes),
        *(pack(ranks[classes == n]) for n in range(len(RANK_CLASSES) + 1)),
    ]


def unpack_ranks(packed: Sequence[bytes]) -> np.ndarray:
    """The numbers given to `pack_ranks`."""
    classes = unpack(packed[0])
    ranks = np.empty(len(classes), np.int32)
    for number, stream in enumerate(packed[1:]):
        ranks[classes == number] = unpack(stream)
    return ranks
