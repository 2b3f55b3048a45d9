"""Detect test set contamination in a corpus using word-level approximate matching.

An item that allows k edits is split into k + 1 segments. Each edit affects at most one segment, so
any passage within k edits contains an exact segment. Documents are scanned for exact segments, and
only the window around each hit is verified, using Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from wardlens.llm.arrays import (
    binary_to_numpy,
    hash_windows,
    lengths_to_parent_indices,
    concat_ranges,
    slices_by_size,
)
from wardlens.llm.joins import left_join_as_struct, unique_column_name
from wardlens.llm.tasks import WorkerCachedValue, release_memory
from wardlens.llm.texts import BATCH_BYTES, extract_alphanumeric_words, sanitize_text
from wardlens.operators.columns import union_all
from wardlens.storage.scratch import materialize

MATCHES_DDL = "array<struct<item_id: bigint, n_edits: int>>"
MATCHES_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("n_edits", pa.int32())]))

BLOCK_BYTES = 8 << 20
FILTER_BITS = 20


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    words_per_edit: int = 5,
    min_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `matches`, the test items found in each document, and a `contaminated` flag.

    Texts are compared word by word, ignoring case, punctuation and whitespace. An item of n words
    matches a passage within `n // words_per_edit` word insertions, deletions or substitutions.
    `matches` lists each `item_id` with its minimum `n_edits`, in ascending order.

    Items shorter than `min_words` words are not evidence of a leak and never match; neither do null
    or empty items. Duplicate items count once. Null or empty documents are clean. Rows are checked
    independently and keep their other columns; existing output columns are overwritten.

    Items are broadcast in blocks of about `block_bytes` of text, and each block requires one scan
    of the corpus. A single block needs no shuffle.
    """
    annotated_docs = _with_matches(
        docs, "matches", items, words_per_edit, min_words, block_bytes
    )
    return annotated_docs.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, words_per_edit: int = 5, min_words: int = 5
) -> DataFrame:
    """Return the rows for which `find_test_items` finds no match, unchanged."""
    matches_col = unique_column_name(docs, "matches")
    annotated_docs = _with_matches(
        docs, matches_col, items, words_per_edit, min_words, BLOCK_BYTES
    )
    return annotated_docs.filter(size(matches_col) == 0).drop(matches_col)


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of `text`.

    Each column of the distance matrix is encoded as two bit vectors: its +1 and -1 vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & all_rows_mask
        vert_neg = horiz_pos & diag_zero & all_rows_mask
    return min_distance


class ItemSegments(NamedTuple):
    """Equal-length segments sorted by hash, with each one's item index and starting word offset."""

    hashes: np.ndarray
    items: np.ndarray
    firsts: np.ndarray


class SegmentIndex:
    """Hash index over the segments of a block of test items."""

    def __init__(self, items: pa.Table, words_per_edit: int, min_words: int):
        self.item_ids = items["item_id"].to_pylist()
        words = extract_alphanumeric_words(items["text"].combine_chunks())
        self.words = words.hashes()
        self.offsets = words.offsets
        self.lengths = np.diff(self.offsets)
        self.budgets = self.lengths // words_per_edit
        n_segments = np.where(
            self.lengths >= min_words, np.minimum(self.budgets + 1, self.lengths), 0
        )
        item_idx = lengths_to_parent_indices(n_segments)
        segment_idx = concat_ranges(0, n_segments)
        starts = segment_idx * self.lengths[item_idx] // n_segments[item_idx]
        widths = (segment_idx + 1) * self.lengths[item_idx] // n_segments[
            item_idx
        ] - starts
        self.may_be_piece = np.zeros(1 << FILTER_BITS, bool)
        self.pieces: dict[int, ItemSegments] = {}
        for width in np.unique(widths).tolist():
            selected = np.flatnonzero(widths == width)
            hashes = hash_windows(self.words, width)[
                self.offsets[item_idx[selected]] + starts[selected]
            ]
            order = np.argsort(hashes)
            self.pieces[width] = ItemSegments(
                hashes[order], item_idx[selected[order]], starts[selected[order]]
            )
            self.may_be_piece[hashes >> (64 - FILTER_BITS)] = True

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, per text, the id and minimum edit distance of each item within its edit limit."""
        words = extract_alphanumeric_words(texts)
        hashes = words.hashes()
        matches: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, end in _merge_overlapping_windows(
            self._windows(hashes, words.offsets)
        ):
            if matches[text_idx].get(item_idx) != 0:
                pattern = self.words[
                    self.offsets[item_idx] : self.offsets[item_idx + 1]
                ]
                n_edits = min_substring_edit_distance(
                    pattern.tolist(), hashes[start:end].tolist()
                )
                if n_edits <= matches[text_idx].get(item_idx, self.budgets[item_idx]):
                    matches[text_idx][item_idx] = n_edits
        return [
            [(self.item_ids[item_idx], n) for item_idx, n in min_edits.items()]
            for min_edits in matches
        ]

    def _windows(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
        """Yield a candidate window `[text_idx, item_idx, start, end]` per exact segment hit."""
        for width, segments in self.pieces.items():
            window_hashes = hash_windows(hashes, width)
            positions = np.flatnonzero(
                self.may_be_piece[window_hashes >> (64 - FILTER_BITS)]
            )
            first_hit = np.searchsorted(segments.hashes, window_hashes[positions])
            n_hits = (
                np.searchsorted(segments.hashes, window_hashes[positions], "right")
                - first_hit
            )
            hits = concat_ranges(first_hit, n_hits)
            positions = np.repeat(positions, n_hits)
            item_idx = segments.items[hits]
            text_idx = np.searchsorted(offsets, positions, "right") - 1
            item_start = positions - segments.firsts[hits]
            start = np.maximum(item_start - self.budgets[item_idx], offsets[text_idx])
            end = np.minimum(
                item_start + self.lengths[item_idx] + self.budgets[item_idx],
                offsets[text_idx + 1],
            )
            yield from np.column_stack([text_idx, item_idx, start, end]).tolist()


def _merge_overlapping_windows(windows: Iterator[list[int]]) -> list[list[int]]:
    """Merge overlapping windows for the same text and item so that no word is compared twice."""
    merged: list[list[int]] = []
    for window in sorted(windows):
        if merged and merged[-1][:2] == window[:2] and window[2] <= merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], window[3])
        else:
            merged.append(window)
    return merged


def _with_matches(
    docs: DataFrame,
    output_col: str,
    items: DataFrame,
    words_per_edit: int,
    min_words: int,
    block_bytes: int,
) -> DataFrame:
    items = items.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )

    def match_block(block_idx: int) -> Column:
        block = items.filter(pmod(xxhash64("*"), lit(n_blocks)) == block_idx).toArrow()
        build_index = partial(SegmentIndex, block, words_per_edit, min_words)
        return sort_array(
            _matches_column(WorkerCachedValue(docs.sparkSession, build_index))
        )

    if n_blocks == 1:
        return docs.withColumn(output_col, match_block(0))
    content_hash = sha2(sanitize_text(), 256).alias("content")
    scans = (
        docs.select(content_hash, explode(match_block(n)).alias("match"))
        for n in range(n_blocks)
    )
    grouped = union_all(map(materialize, scans)).groupBy("content")
    matches_by_hash = materialize(
        grouped.agg(sort_array(collect_set("match")).alias("matches"))
    )
    matches = coalesce(col(output_col)["matches"], array().cast(MATCHES_DDL))
    return left_join_as_struct(
        docs.drop(output_col), matches_by_hash, {"content": content_hash}, output_col
    ).withColumn(output_col, matches)


def _matches_column(index: WorkerCachedValue[SegmentIndex]) -> Column:
    @arrow_udf(MATCHES_DDL)
    def search(texts: pa.Array) -> pa.Array:
        release_memory()
        batch_slices = slices_by_size(binary_to_numpy(texts)[1], BATCH_BYTES)
        return pa.array(
            [
                matches
                for rows in batch_slices
                for matches in index.get().search(texts[rows])
            ],
            MATCHES_TYPE,
        )

    return search(sanitize_text())
