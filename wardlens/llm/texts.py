"""Text column helpers, and vectorized word splitting and hashing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from wardlens.llm.arrays import binary_to_numpy, hash_spans, lengths_to_offsets

# Bytes of text per batch. Intermediate arrays are tens of times larger.
BATCH_BYTES = 1 << 19

# Kana and Han are written without spaces, so each character counts as one word.
UNSPACED_SCRIPTS = (0x3040, 0x9FFF)

WORD_BYTE_MASK = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(column, lit("")))


def text_bytes(column: Column | str = "text") -> Column:
    """Cast text to its raw UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


class WordSpans(NamedTuple):
    """The words in a batch of texts, stored as spans of a byte buffer."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, n_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `n_bytes` bytes."""
        lengths = self.lengths if n_bytes is None else np.minimum(self.lengths, n_bytes)
        return hash_spans(self.data, self.starts, lengths)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase A-Z and split texts into words on ASCII whitespace."""
    data, offsets = binary_to_numpy(texts)
    data = data + np.uint8(0x20) * (data - np.uint8(ord("A")) < 26)
    return _find_words(data, offsets, ~is_whitespace(data), offsets)


def extract_alphanumeric_words(texts: pa.Array) -> WordSpans:
    """Extract lowercased runs of Unicode letters and digits, dropping punctuation."""
    data, offsets = binary_to_numpy(pc.utf8_lower(texts))
    is_word_byte = WORD_BYTE_MASK.take(data)
    non_ascii_indices = np.flatnonzero(data > 0x7F)
    characters = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    code_points = characters.view(np.uint32)
    byte_widths = 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    is_word_byte[non_ascii_indices] = np.repeat(
        np.strings.isalnum(characters), byte_widths
    )
    is_unspaced = (code_points >= UNSPACED_SCRIPTS[0]) & (
        code_points <= UNSPACED_SCRIPTS[1]
    )
    unspaced_starts = non_ascii_indices[
        lengths_to_offsets(byte_widths)[:-1][is_unspaced]
    ]
    boundaries = np.concatenate(
        [offsets, unspaced_starts, unspaced_starts + byte_widths[is_unspaced]]
    )
    return _find_words(data, offsets, is_word_byte, boundaries)


def _find_words(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_byte: np.ndarray,
    boundaries: np.ndarray,
) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[boundaries] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, offsets))
