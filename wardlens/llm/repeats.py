"""Exact substring deduplication of a corpus using longest previous factors (LPF).

A single suffix array would be many times the size of the corpus, so suffixes are grouped by their
anchor: the minimizer of their first `length` bytes, a substring half as long. Suffixes with the
same prefix have the same anchor, so a suffix with a unique anchor cannot be a duplicate, and the
rest only need sorting within their group. Hashes are used only for partitioning; matches are
always determined by comparing bytes.

A skewed anchor with too many suffixes for one task is salted into parts. A suffix with no earlier
match in its part is carried into another pass, using all `length` bytes as its anchor. Each pass
leaves one copy of a substring per part, so even a passage in every document needs few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlens.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    binary_to_numpy,
    sliding_uint64_view,
    hash_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
    slices_by_size,
    sorted_distinct,
)
from wardlens.llm.joins import left_join_as_struct, skew_join_groups, unique_column_name
from wardlens.llm.suffix_arrays import longest_previous_factors, suffix_array
from wardlens.llm.tasks import with_memory_release, release_memory
from wardlens.llm.texts import text_bytes
from wardlens.session import get_shuffle_partitions
from wardlens.storage.scratch import ScratchWorkspace, materialize

# A run is `n_starts` consecutive suffixes of a document. `variant` separates texts sharing an id.
DOCUMENT_KEY = ["doc", "variant"]
RUN_COLUMNS = "doc bigint, variant int, start int, n_starts int, anchor bigint"
SEGMENT_COLUMNS = (
    "part bigint, is_split boolean, start int, n_starts int, doc bigint, variant int,"
    " segment binary"
)

# Suffix labels: a later duplicate, the earlier occurrence it matches, or no match yet.
LATER, SOURCE, UNDECIDED = 0, 1, 2

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

MAX_SUFFIXES = 1 << 17
BATCH_BYTES = 1 << 17
BATCH_SUFFIXES = 1 << 12
MAX_RUN_LENGTH = 1 << 10


def find_repeats(
    docs: DataFrame,
    length: int = 200,
    keep_first: bool = True,
    whole_characters: bool = False,
    max_suffixes: int = MAX_SUFFIXES,
) -> DataFrame:
    """Add `spans` (maximal byte ranges to remove from each text) and `kept` (the remaining bytes).

    Texts are compared as UTF-8 bytes, and matches never cross documents. A byte is removed if it
    is in a substring of `length` bytes that also starts earlier, in the same document or one with
    a smaller id. If `keep_first` is false, every occurrence is removed. Occurrences may overlap,
    so a periodic text keeps only its first period. With `whole_characters`, spans shrink to
    character boundaries. Each span has a `start` and an exclusive `end`.

    Null text is treated as empty, and texts shorter than `length` are unchanged. Rows with the
    same id and text count as one document and get the same result; null ids are ordered last.
    Existing `spans` and `kept` columns are overwritten, and other columns are preserved.
    `max_suffixes` roughly limits the suffixes sorted per task and does not affect the result.
    """
    result_col = unique_column_name(docs, "found")
    return (
        _with_removal_spans(
            docs, result_col, length, keep_first, whole_characters, max_suffixes
        )
        .withColumn("spans", col(result_col)["spans"])
        .withColumn("kept", coalesce(col(result_col)["kept"], text_bytes()))
        .drop(result_col)
    )


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove later occurrences of duplicate substrings, preserving the input columns.

    `n_chars`, if present, is recomputed for modified texts. Documents left empty by deduplication
    are dropped; those that were already null or empty are unchanged.
    """
    result_col = unique_column_name(docs, "found")
    deduped_text = col(result_col)["kept"].cast("string")
    updates = {"text": coalesce(deduped_text, "text")}
    if "n_chars" in docs.columns:
        n_chars = F.length(deduped_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(n_chars, "n_chars")
    with_spans = _with_removal_spans(
        docs, result_col, length, keep_first=True, whole_characters=True
    )
    return (
        with_spans.filter(~deduped_text.eqNullSafe(""))
        .withColumns(updates)
        .drop(result_col)
    )


def _with_removal_spans(
    docs: DataFrame,
    result_col: str,
    length: int,
    keep_first: bool,
    whole_characters: bool,
    max_suffixes: int = MAX_SUFFIXES,
) -> DataFrame:
    """Add a struct column of `spans` and `kept` bytes; `kept` is null if nothing is flagged."""
    if length < 1 or max_suffixes < 2:
        raise ValueError("length must be at least 1, and max_suffixes at least 2")
    join_keys = {
        "doc": coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)),
        "variant": F.hash("text"),
    }
    texts = docs.filter(octet_length("text") >= length).select(
        *(expr.alias(name) for name, expr in join_keys.items()),
        text_bytes().alias("text"),
    )
    with ScratchWorkspace(docs.sparkSession) as workspace:
        duplicate_runs = _find_duplicate_runs(texts, length, max_suffixes, workspace)
        covered_span = struct(
            "start", (col("start") + col("n_starts") + length - 1).alias("end")
        )
        removals = materialize(
            duplicate_runs.filter(
                col("finding").isin([LATER] if keep_first else [LATER, SOURCE])
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(sort_array(collect_list(covered_span)).alias("covered"))
        )

    @arrow_udf("spans array<struct<start: bigint, end: bigint>>, kept binary")
    def remove_spans_udf(texts: pa.Array, covered_spans: pa.Array) -> pa.Array:
        release_memory()
        return _remove_spans(texts, covered_spans, whole_characters)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    nondeterministic_udf = remove_spans_udf.asNondeterministic()
    result = nondeterministic_udf(
        when(isnotnull(result_col), text_bytes()), col(result_col)["covered"]
    )
    return left_join_as_struct(docs, removals, join_keys, result_col).withColumn(
        result_col, result
    )


def _find_duplicate_runs(
    texts: DataFrame, length: int, max_suffixes: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Return suffix runs labeled with a `finding`, iterating until all suffixes are resolved."""
    runs = workspace.store(
        texts.mapInArrow(
            with_memory_release(_anchor_runs, length), f"{RUN_COLUMNS}, uses int"
        )
    )
    pass_results = []
    while not pass_results or not runs.isEmpty():
        repeated_anchors = workspace.store(
            runs.groupBy("anchor")
            .agg(
                F.sum("uses").alias("size"),
                ceil(F.sum("n_starts") / max_suffixes).alias("n_parts"),
            )
            .filter(col("size") > 1)
        )
        salt = pmod(xxhash64(*DOCUMENT_KEY, "start"), "n_parts")
        run = struct(
            xxhash64("anchor", salt).alias("part"),
            (col("n_parts") > 1).alias("is_split"),
            "start",
            "n_starts",
        )
        by_document = skew_join_groups(runs, repeated_anchors, "anchor").groupBy(
            *DOCUMENT_KEY
        )
        doc_runs = by_document.agg(collect_set(run).alias("runs"))
        candidates = workspace.store(
            texts.dropDuplicates(DOCUMENT_KEY).join(doc_runs, DOCUMENT_KEY)
        )
        workspace.release(runs, repeated_anchors)
        labeled_runs = workspace.store(
            candidates.mapInArrow(
                with_memory_release(_extract_segments, length), SEGMENT_COLUMNS
            )
            .repartition(get_shuffle_partitions(texts.sparkSession), "part")
            .sortWithinPartitions("part")
            .mapInArrow(
                with_memory_release(_classify_partitions, length),
                f"{RUN_COLUMNS}, finding int",
            )
        )
        pass_results.append(labeled_runs)
        runs = labeled_runs.filter(col("finding") == UNDECIDED).withColumn(
            "uses", lit(1)
        )
        texts = candidates.filter(array_contains("runs.is_split", True)).drop("runs")
    return reduce(DataFrame.unionByName, pass_results)


def _build_run_batch(
    doc_keys: pa.RecordBatch,
    starts: np.ndarray,
    n_starts: np.ndarray,
    anchors: np.ndarray,
) -> pa.RecordBatch:
    columns = [
        *doc_keys.columns,
        np.int32(starts),
        np.int32(n_starts),
        anchors.view(np.int64),
    ]
    return pa.record_batch(columns, [*DOCUMENT_KEY, "start", "n_starts", "anchor"])


def _anchor_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each text's suffixes into runs by anchor; `uses` counts anchor occurrences per run."""
    anchor_bytes = (length + 1) // 2
    for batch in batches:
        data, offsets = binary_to_numpy(batch["text"])
        start_limits = offsets[1:] - length + 1
        boundaries = np.concatenate([offsets, start_limits])
        for chunk_start in range(0, len(data) - length + 1, BATCH_BYTES):
            chunk = data[chunk_start : chunk_start + BATCH_BYTES + length - 1]
            anchor_starts = _minimizers(chunk, length, anchor_bytes)
            chunk_boundaries = (boundaries - chunk_start).clip(0, len(anchor_starts))
            splits = chunk_start + sorted_distinct(
                np.concatenate([run_starts(anchor_starts), chunk_boundaries])
            )
            doc_indices = np.searchsorted(offsets, splits[:-1], "right") - 1
            in_bounds = splits[:-1] < start_limits[doc_indices]
            starts = splits[:-1][in_bounds]
            n_starts = np.diff(splits)[in_bounds]
            doc_indices = doc_indices[in_bounds]
            anchors = hash_spans(
                chunk,
                anchor_starts[starts - chunk_start],
                np.full_like(starts, anchor_bytes),
            )
            # Merge adjacent runs with the same anchor, which are common in periodic text.
            merge_indices = run_starts(doc_indices, anchors, starts // MAX_RUN_LENGTH)
            runs = _build_run_batch(
                batch.select(DOCUMENT_KEY).take(doc_indices[merge_indices]),
                (starts - offsets[doc_indices])[merge_indices],
                np.add.reduceat(n_starts, merge_indices),
                anchors[merge_indices],
            )
            yield runs.append_column(
                "uses", np.int32(np.diff(merge_indices, append=len(starts)))
            )


def _minimizers(data: np.ndarray, length: int, anchor_bytes: int) -> np.ndarray:
    """Return the offset of the leftmost minimum-hash anchor in each window of `length` bytes."""
    min_keys = sliding_uint64_view(data) & LOW_BYTE_MASKS[min(anchor_bytes, 8)]
    min_keys *= GOLDEN_RATIO_64
    min_keys &= ~LOW_BYTE_MASKS[4]
    min_keys |= np.arange(len(data), dtype=np.uint64)
    window_size = 1
    n_candidates = length - anchor_bytes + 1
    while window_size < n_candidates:
        step = min(window_size, n_candidates - window_size)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        window_size += step
    return min_keys[: len(data) - length + 1].astype(np.int32)


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run, with the text segment needed to compare its suffixes."""
    for batch in batches:
        n_runs = batch["runs"].value_lengths().to_numpy()
        for rows in slices_by_size(lengths_to_offsets(n_runs), BATCH_SUFFIXES):
            documents = batch[rows]
            doc_indices = lengths_to_parent_indices(n_runs[rows])
            runs = pa.RecordBatch.from_struct_array(documents["runs"].flatten())
            texts, starts = documents["text"].to_pylist(), runs["start"].to_numpy()
            ends = starts + runs["n_starts"].to_numpy() + length - 1
            bounds = zip(
                doc_indices.tolist(), starts.tolist(), ends.tolist(), strict=True
            )
            segments = pa.array(
                [texts[doc_index][start:end] for doc_index, start, end in bounds]
            )
            for name in DOCUMENT_KEY:
                runs = runs.append_column(name, documents[name].take(doc_indices))
            yield runs.append_column("segment", segments)


def _classify_partitions(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Classify suffixes in batches of complete parts. Input rows must be sorted by `part`."""
    pending = None
    for batch in batches:
        batch = pa.concat_batches([pending, batch]) if pending else batch
        part_starts = run_starts(batch["part"].to_numpy())
        suffix_offsets = lengths_to_offsets(batch["n_starts"].to_numpy())[part_starts]
        for parts in slices_by_size(suffix_offsets, BATCH_SUFFIXES):
            yield _classify_suffixes(
                batch[part_starts[parts.start] : part_starts[parts.stop]], length
            )
        pending = batch[part_starts[-1] :]
    if pending:
        yield _classify_suffixes(pending, length)


def _classify_suffixes(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return runs of duplicates and their sources, plus one row per suffix needing another pass."""
    data, offsets = binary_to_numpy(segments["segment"])
    n_starts = segments["n_starts"].to_numpy()
    segment_indices = lengths_to_parent_indices(n_starts)
    buffer_starts = concat_ranges(offsets[:-1], n_starts)
    text_starts = concat_ranges(segments["start"].to_numpy(), n_starts)
    doc_keys = np.column_stack([segments[name] for name in DOCUMENT_KEY])
    positions = (
        np.unique(doc_keys, axis=0, return_inverse=True)[1][segment_indices] << 32
        | text_starts
    )

    order, lcp = suffix_array(data, buffer_starts, length)
    lpf, sources = longest_previous_factors(positions[order], lcp, length)
    labels = np.full(len(order), UNDECIDED)
    labels[order[sources[lpf > 0]]] = SOURCE
    labels[order[lpf > 0]] = LATER

    resolved_starts = run_starts(segment_indices, labels)
    resolved_lengths = np.diff(resolved_starts, append=len(labels))[
        labels[resolved_starts] != UNDECIDED
    ]
    resolved_starts = resolved_starts[labels[resolved_starts] != UNDECIDED]
    is_split = segments["is_split"].to_numpy(zero_copy_only=False)
    pending_indices = np.flatnonzero(is_split[segment_indices] & (labels != LATER))
    next_anchors = hash_spans(
        data, buffer_starts[pending_indices], np.full_like(pending_indices, length)
    )
    output_indices = np.concatenate([resolved_starts, pending_indices])
    runs = _build_run_batch(
        segments.select(DOCUMENT_KEY).take(segment_indices[output_indices]),
        text_starts[output_indices],
        np.concatenate([resolved_lengths, np.ones_like(pending_indices)]),
        np.concatenate([np.zeros(len(resolved_starts), np.uint64), next_anchors]),
    )
    run_labels = np.concatenate(
        [labels[resolved_starts], np.full_like(pending_indices, UNDECIDED)]
    )
    return runs.append_column("finding", np.int32(run_labels))


def _remove_spans(
    texts: pa.Array, covered_spans: pa.Array, whole_characters: bool
) -> pa.StructArray:
    """Return each text's merged spans and remaining bytes (null where `covered_spans` is null)."""
    spans: list[list] = [[]] * len(texts)
    remaining_bytes: list[bytes | None] = [None] * len(texts)
    for row in np.flatnonzero(covered_spans.is_valid()).tolist():
        text, row_spans = texts[row].as_py(), covered_spans[row].values
        starts = row_spans.field("start").to_numpy()
        max_ends = np.maximum.accumulate(row_spans.field("end"))
        gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
        merged = zip(
            starts[[0, *gaps + 1]].tolist(), max_ends[[*gaps, -1]].tolist(), strict=True
        )
        if whole_characters:
            merged = (_align_to_utf8_boundaries(text, *span) for span in merged)
        spans[row] = [(start, end) for start, end in merged if start < end]
        bounds = [0, *(bound for span in spans[row] for bound in span), len(text)]
        remaining_bytes[row] = b"".join(
            text[low:high] for low, high in zip(bounds[::2], bounds[1::2])
        )
    columns = [pa.array(spans, SPANS_TYPE), pa.array(remaining_bytes, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])


def _align_to_utf8_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span until neither `start` nor `end` points to a UTF-8 continuation byte."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
