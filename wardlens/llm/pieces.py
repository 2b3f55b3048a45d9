"""SentencePiece encoding and decoding, tokenizing the corpus through its distinct chunks.

If no piece has a whitespace marker after a non-marker character, merges cannot cross word
boundaries. A chunk (a run of markers plus the following word) then has the same token ids in any
context. Encoding has three stages:

1. Dictionary-encode each block of documents into its distinct chunks and their positions.
2. Hash-partition the chunks into buckets and tokenize each distinct chunk once.
3. Shuffle the token ids back to their source blocks and join them to the positions.

Each word is shuffled once per block regardless of its frequency, so no word becomes a hot key.
Shuffle data is packed and compressed per block and bucket; the raw texts are never shuffled.
"""

from __future__ import annotations

import io
import itertools
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, shiftright, when
from sentencepiece import SentencePieceProcessor

from wardlens.llm.arrays import (
    numpy_to_binary,
    numpy_to_lists,
    bounded_batches,
    binary_to_numpy,
    lists_to_numpy,
    hash_spans,
    lengths_to_offsets,
    run_starts,
    slices_by_size,
)
from wardlens.llm.chunks import (
    ID_LISTS,
    ChunkCache,
    split_before_spaces,
    gather_chunk_ids,
)
from wardlens.llm.packing import (
    pack,
    pack_ragged,
    pack_ranks,
    unpack,
    unpack_ragged,
    unpack_ranks,
)
from wardlens.llm.tasks import WorkerCachedValue, with_memory_release, release_memory
from wardlens.llm.texts import sanitize_text
from wardlens.session import get_shuffle_partitions

SPACE_MARKER = "▁"

# Appending these protobuf fields to a model disables its normalizer: no character map, dummy
# prefix or extra whitespace removal. Chunks come from text that is already normalized.
WITHOUT_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# A shuffle record holds a block's positions, its chunks for one bucket, or their token ids.
SHUFFLE_RECORD_COLUMNS = "block bigint, bucket int, arrays array<binary>"
SHUFFLE_RECORD_SCHEMA = pa.schema(
    [("block", pa.int64()), ("bucket", pa.int32()), ("arrays", pa.list_(pa.binary()))]
)
POSITIONS_BUCKET = -1

BATCH_BYTES = 2 << 20
BATCH_CHUNKS = 1 << 18


def encode_pieces(
    docs: DataFrame,
    model_file: str | os.PathLike,
    add_bos: bool = True,
    add_eos: bool = True,
    block_bytes: int = 32 << 20,
    decode: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching `sentencepiece` run on the full text.

    `model_file` must be a local file. Models whose pieces can span a whitespace marker are
    rejected. Null or empty texts produce only the requested BOS and EOS ids. Duplicate rows and
    rows with null ids are encoded normally, other columns are ignored, and empty input produces
    an empty result.

    If `decode` is set, a `decoded` column holds the same text as `decode_pieces` would return,
    without needing a second Python worker per task.
    """
    spark = docs.sparkSession
    model = _read_model(model_file)
    processor = SentencePieceProcessor(model_proto=model)
    _validate_word_boundaries(processor)
    begin = [processor.bos_id()] if add_bos else []
    end = [processor.eos_id()] if add_eos else []
    if -1 in begin + end:
        raise ValueError(f"{model_file} has no begin or end piece")
    n_partitions = get_shuffle_partitions(spark)
    cached_processor = WorkerCachedValue(
        spark, partial(SentencePieceProcessor, model_proto=model)
    )
    segmenter = WorkerCachedValue(
        spark, partial(SentencePieceProcessor, model_proto=model + WITHOUT_NORMALIZER)
    )
    # Sort so that block boundaries are deterministic across task retries.
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    records = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        with_memory_release(
            _split_into_blocks, cached_processor, n_partitions, block_bytes
        ),
        SHUFFLE_RECORD_COLUMNS,
    )
    block_partition = (
        (shiftright("block", 32) + col("block") % (1 << 32)) % n_partitions
    ).cast("int")
    bucket_partition = when(
        col("bucket") == POSITIONS_BUCKET, block_partition
    ).otherwise(col("bucket"))
    output_schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if decode else ""
    )
    return (
        records.repartitionById(n_partitions, bucket_partition)
        .mapInArrow(
            with_memory_release(_segment_bucket, segmenter), SHUFFLE_RECORD_COLUMNS
        )
        .repartitionById(n_partitions, block_partition)
        .sortWithinPartitions("block", "bucket")
        .mapInArrow(
            with_memory_release(
                _assemble_blocks, begin, end, cached_processor if decode else None
            ),
            output_schema,
        )
    )


def decode_pieces(
    spark: SparkSession, ids: Column | str, model_file: str | os.PathLike
) -> Column:
    """Decode a column of token id arrays with `sentencepiece`. Null arrays decode to null."""
    cached_processor = WorkerCachedValue(
        spark, partial(SentencePieceProcessor, model_proto=_read_model(model_file))
    )

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        release_memory()
        return _decode(cached_processor.get(), id_lists)

    return decode(ids)


def _decode(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    flat_ids, offsets = lists_to_numpy(id_lists)
    rows = (flat_ids[start:stop] for start, stop in itertools.pairwise(offsets))
    text_buffer = io.BytesIO()
    lengths = [
        text_buffer.write(processor.decode(row).encode()) if len(row) else 0
        for row in rows
    ]
    validity = np.packbits(id_lists.is_valid(), bitorder="little")
    buffers = (
        lengths_to_offsets(lengths).astype(np.int32),
        text_buffer.getvalue(),
        validity,
    )
    return pa.StringArray.from_buffers(len(id_lists), *map(pa.py_buffer, buffers))


def _read_model(model_file: str | os.PathLike) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    cross_word_pieces = [
        piece for piece in pieces if SPACE_MARKER in piece.lstrip(SPACE_MARKER)
    ]
    if cross_word_pieces or SPACE_MARKER not in pieces:
        raise ValueError(
            f"The model does not keep words apart; it has pieces like {cross_word_pieces[:3]}"
        )


def _split_into_blocks(
    normalizer: WorkerCachedValue,
    n_buckets: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each block, yield a positions record and one record of distinct chunks per bucket."""
    normalize = normalizer.get().normalize
    marker = SPACE_MARKER.encode()
    batch_iter = bounded_batches(batches, "text", min(BATCH_BYTES, block_bytes))
    for block_id in itertools.count(TaskContext.get().partitionId() << 32):
        doc_ids = []
        n_chunks = []
        encoded = []
        remaining_bytes = block_bytes
        while remaining_bytes > 0 and (batch := next(batch_iter, None)):
            remaining_bytes -= batch.nbytes
            texts = batch["text"].cast(pa.binary()).to_pylist()
            # Replace the three-byte marker with a single-byte space.
            normalized = pa.array(
                [normalize(text).replace(marker, b" ") for text in texts]
            )
            data, offsets = binary_to_numpy(normalized)
            chunks = split_before_spaces(data, offsets)
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            n_chunks.append(np.diff(chunks.offsets))
            encoded.append(
                pa.DictionaryArray.from_arrays(chunks.codes, chunks.distinct)
            )
        if not doc_ids:
            return
        yield _build_shuffle_records(
            block_id,
            pa.concat_arrays(doc_ids),
            np.concatenate(n_chunks),
            pa.concat_arrays(encoded),
            n_buckets,
        )


def _build_shuffle_records(
    block_id: int,
    doc_ids: pa.Array,
    n_chunks: np.ndarray,
    chunks: pa.DictionaryArray,
    n_buckets: int,
) -> pa.RecordBatch:
    codes = chunks.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    ranks = np.argsort(frequency_order).astype(np.int32)[codes]
    distinct = chunks.dictionary.take(frequency_order)
    data, offsets = binary_to_numpy(distinct)
    buckets = (hash_spans(data, offsets[:-1], np.diff(offsets)) % n_buckets).astype(
        np.int32
    )
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    layout = (doc_ids.fill_null(0).to_numpy(), has_id, n_chunks, buckets)
    records = [(block_id, POSITIONS_BUCKET, [*map(pack, layout), *pack_ranks(ranks)])]
    order = np.argsort(buckets, kind="stable")
    for rows in np.split(order, run_starts(buckets[order]))[1:]:
        records.append(
            (
                block_id,
                buckets[rows[0]],
                pack_ragged(*binary_to_numpy(distinct.take(rows))),
            )
        )
    return _to_shuffle_batch(records)


def _segment_bucket(
    segmenter: WorkerCachedValue, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each record's chunks with token ids. Positions records pass through unchanged."""
    cache = ChunkCache(partial(segmenter.get().encode, num_threads=1))
    for batch in batches:
        is_positions = batch["bucket"].to_numpy() == POSITIONS_BUCKET
        yield batch.filter(is_positions)
        records = batch.filter(~is_positions).to_pylist()
        sizes = [sum(map(len, record["arrays"])) for record in records]
        for rows in slices_by_size(lengths_to_offsets(sizes), BATCH_BYTES):
            chunks = [
                numpy_to_binary(*unpack_ragged(record["arrays"]))
                for record in records[rows]
            ]
            encoded = pa.concat_arrays(chunks).dictionary_encode()
            ids = cache.look_up(encoded.dictionary).take(encoded.indices)
            bounds = itertools.pairwise(
                lengths_to_offsets([len(part) for part in chunks])
            )
            yield _to_shuffle_batch(
                [
                    (
                        record["block"],
                        record["bucket"],
                        pack_ragged(*lists_to_numpy(ids[start:stop])),
                    )
                    for record, (start, stop) in zip(records[rows], bounds, strict=True)
                ]
            )


def _assemble_blocks(
    begin: list[int],
    end: list[int],
    decoder: WorkerCachedValue | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        record.as_py() for batch in batches for record in batch.to_struct_array()
    )
    for _, block_records in itertools.groupby(
        records, key=lambda record: record["block"]
    ):
        for doc_ids, ids in _assemble_token_ids(
            *(record["arrays"] for record in block_records)
        ):
            columns = {"doc_id": doc_ids, "ids": _add_special_tokens(begin, ids, end)}
            if decoder:
                columns["decoded"] = _decode(decoder.get(), columns["ids"])
            yield pa.record_batch(columns)


def _assemble_token_ids(
    positions: list[bytes], *bucket_payloads: list[bytes]
) -> Iterator[tuple[pa.Array, pa.Array]]:
    doc_ids, has_id, n_chunks, buckets = map(unpack, positions[:4])
    codes = unpack_ranks(positions[4:])
    ids_by_bucket = [
        numpy_to_lists(*unpack_ragged(payload)) for payload in bucket_payloads
    ]
    code_to_row = np.empty(len(buckets), np.int32)
    code_to_row[np.argsort(buckets, kind="stable")] = np.arange(len(buckets))
    chunk_ids = (
        pa.chunked_array(ids_by_bucket, ID_LISTS).combine_chunks().take(code_to_row)
    )
    doc_ids = pa.array(doc_ids, mask=has_id == 0)
    offsets = lengths_to_offsets(n_chunks)
    for rows in slices_by_size(offsets, BATCH_CHUNKS):
        bounds = offsets[rows.start : rows.stop + 1]
        batch_codes = codes[bounds[0] : bounds[-1]]
        yield doc_ids[rows], gather_chunk_ids(
            chunk_ids, batch_codes, bounds - bounds[0]
        )


def _add_special_tokens(
    begin: list[int], id_lists: pa.Array, end: list[int]
) -> pa.Array:
    ids, offsets = lists_to_numpy(id_lists)
    insert_positions = np.repeat(
        [offsets[:-1], offsets[1:]], [len(begin), len(end)], axis=0
    )
    ids = np.insert(
        ids, insert_positions.T.ravel(), np.tile(begin + end, len(id_lists))
    )
    return numpy_to_lists(ids, offsets + len(begin + end) * np.arange(len(offsets)))


def _to_shuffle_batch(records: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*records, strict=True)], SHUFFLE_RECORD_SCHEMA
    )
