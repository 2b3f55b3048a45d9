"""Vectorized CRC-32C for batches of byte strings, which Python's standard library does not offer.

A CRC is linear in its message, so messages are split into blocks whose remainders are computed
together. Each remainder is then zero-extended over the following blocks and combined with XOR.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wardlens.llm.arrays import lengths_to_offsets, concat_ranges

# The bit-reversed Castagnoli polynomial, and the constant added when masking a checksum.
POLYNOMIAL = np.uint32(0x82F63B78)
MASK_DELTA = np.uint32(0xA282EAD8)

BLOCK_BITS = 6
BLOCK_BYTES = 1 << BLOCK_BITS


def _apply_linear_map(table: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    """Apply a linear map to CRC remainders, using one lookup table per byte position."""
    result = table[0].take(remainders & 0xFF)
    for byte_index in range(1, 4):
        result ^= table[byte_index].take((remainders >> 8 * byte_index) & 0xFF)
    return result


def _zero_run_tables() -> list[np.ndarray]:
    """Build lookup tables that extend a CRC remainder by 1, 2, 4, 8, ... zero bytes."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * POLYNOMIAL)
    tables = [table]
    for _ in range(32):
        tables.append(_apply_linear_map(tables[-1], tables[-1]))
    return tables


ZERO_RUN_TABLES = _zero_run_tables()


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message."""
    lengths = np.fromiter(map(len, messages), np.int64, len(messages))
    n_blocks = lengths // BLOCK_BYTES + 1
    padded = b"".join(
        part
        for message in messages
        for part in (bytes(BLOCK_BYTES - len(message) % BLOCK_BYTES), message)
    )
    blocks = np.frombuffer(padded, "<u4").reshape(-1, BLOCK_BYTES // 4)
    remainders = np.zeros(len(blocks), np.uint32)
    for words in blocks.T:
        remainders = _apply_linear_map(ZERO_RUN_TABLES[2], remainders ^ words)
    n_trailing_blocks = -concat_ranges(1 - n_blocks, n_blocks)
    extended_remainders = _extend_crc_by_zeros(
        remainders, n_trailing_blocks * BLOCK_BYTES
    )
    message_remainders = np.bitwise_xor.reduceat(
        extended_remainders, lengths_to_offsets(n_blocks)[:-1]
    )
    seed_remainders = _extend_crc_by_zeros(
        np.full(len(messages), 0xFFFFFFFF, np.uint32), lengths
    )
    return ~(message_remainders ^ seed_remainders)


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute masked (rotated and offset) CRCs, which are safe for data with embedded CRCs."""
    checksums = crc32c(messages)
    return ((checksums >> 15) | (checksums << 17)) + MASK_DELTA


def _extend_crc_by_zeros(remainders: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    for bit in range(int(n_bytes.max(initial=0)).bit_length()):
        indices = np.flatnonzero(n_bytes & (1 << bit))
        remainders[indices] = _apply_linear_map(
            ZERO_RUN_TABLES[bit], remainders[indices]
        )
    return remainders
