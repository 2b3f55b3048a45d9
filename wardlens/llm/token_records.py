"""Store token ids as length-delimited binary records, with a separate index for random access.

A folder contains `records/part-*.tfrecord` and the Parquet table `index`. Records use TFRecord
framing, with all fields little-endian:

    uint64 length | uint32 masked CRC-32C of length | sequence | uint32 masked CRC-32C of sequence

A sequence is `int64 doc_id | bool has_id | uint8 bytes per id | token ids`. Records are sorted by
doc_id within and across files. The index is committed last, and readers reject a folder whose
index is incomplete.
"""

from __future__ import annotations

import itertools
import os
import struct
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from wardlens.llm.arrays import (
    numpy_to_lists,
    bounded_batches,
    lists_to_numpy,
    lengths_to_offsets,
    slices_by_size,
)
from wardlens.llm.checksums import masked_crc32c
from wardlens.llm.tasks import (
    WorkerCachedValue,
    with_memory_release,
    open_random_access,
    publish_file,
)
from wardlens.llm.texts import sanitize_text
from wardlens.llm.tokenizing import TextEncoder
from wardlens.session import broadcast_if_small
from wardlens.storage.files import (
    SUCCESS_MARKER_OPTIONS,
    Location,
    join_path,
    exists,
    qualify_path,
)

LENGTH = "<Q"
CHECKSUM = "<I"
SEQUENCE_HEAD = "<q?B"
FRAME_PAYLOAD_SLICE = slice(12, -4)

INDEX_COLUMNS = "doc_id bigint, shard int, offset bigint, n_bytes bigint, start bigint, n_tokens bigint"

ENCODE_BYTES = 4 << 20
READ_BYTES = 2 << 20


class CorruptRecordError(ValueError):
    """Raised when a frame is truncated or fails checksum validation."""


def write_token_records(
    docs: DataFrame, folder: Location, tokenizer_file: str | os.PathLike, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and write one record per row in ascending doc_id order.

    `tokenizer_file` is a local `tokenizers` JSON file; no special tokens are added. Null or empty
    text produces only `end_id`. Null ids sort first, and rows with duplicate ids each get a
    record, ordered by text. Other columns are ignored, and empty input produces an empty index.
    The write fails if the folder already contains an index.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = WorkerCachedValue(spark, partial(TextEncoder, file.read()))
    write_partition = with_memory_release(
        _write_shard, encoder, end_id, qualify_path(spark, folder)
    )
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    index = sorted_docs.mapInArrow(write_partition, INDEX_COLUMNS)
    index.write.options(**SUCCESS_MARKER_OPTIONS).parquet(join_path(folder, "index"))


def read_index(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the index of record locations, converting `start` to a global token offset."""
    if not exists(spark, join_path(folder, "index", "_SUCCESS")):
        raise FileNotFoundError(f"No finished token records in {folder}")
    index = spark.read.schema(INDEX_COLUMNS).parquet(join_path(folder, "index"))
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - col("total")
    return (
        index.join(
            broadcast_if_small(
                shard_totals.select("shard", shard_offset.alias("before"))
            ),
            "shard",
        )
        .withColumn("start", col("start") + col("before"))
        .select(index.columns)
    )


def read_token_records(
    spark: SparkSession, folder: Location, shuffle_seed: int | None = None
) -> DataFrame:
    """Read `doc_id`, `start` and `ids` for every record, validating both of its checksums.

    With `shuffle_seed`, rows are returned in a random order determined only by the seed. Only the
    index is shuffled; each record is then fetched by its offset.
    """
    index = read_index(spark, folder)
    if shuffle_seed is None:
        sort_keys = [col("start")]
    else:
        sort_keys = [xxhash64(lit(shuffle_seed), "start"), col("start")]
    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    return (
        index.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_read_records, qualify_path(spark, folder)),
            "doc_id bigint, start bigint, ids array<int>",
        )
    )


def encode_frames(sequences: Sequence[bytes]) -> list[bytes]:
    """Wrap each serialized sequence in a TFRecord frame with its length and checksums."""
    lengths = [struct.pack(LENGTH, len(sequence)) for sequence in sequences]
    return [
        length
        + struct.pack(CHECKSUM, length_crc)
        + sequence
        + struct.pack(CHECKSUM, sequence_crc)
        for length, length_crc, sequence, sequence_crc in zip(
            lengths,
            masked_crc32c(lengths),
            sequences,
            masked_crc32c(sequences),
            strict=True,
        )
    ]


def decode_frames(frames: Sequence[bytes], locations: Sequence) -> list[bytes]:
    """Extract each frame's sequence, raising `CorruptRecordError` with its location if invalid."""
    sequences = [frame[FRAME_PAYLOAD_SLICE] for frame in frames]
    for frame, expected, location in zip(
        frames, encode_frames(sequences), locations, strict=True
    ):
        if frame != expected:
            raise CorruptRecordError(f"Damaged record at {location}")
    return sequences


def _shard_path(folder: str, shard: int) -> str:
    return join_path(folder, "records", f"part-{shard:07d}.tfrecord")


def _write_shard(
    shared: WorkerCachedValue[TextEncoder],
    end_id: int,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = bounded_batches(batches, "text", ENCODE_BYTES)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = shared.get()
    shard = TaskContext.get().partitionId()
    bytes_per_id = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    ids_written = 0
    with publish_file(_shard_path(folder, shard)) as file:
        for batch in itertools.chain([first_batch], batches):
            ids, offsets = lists_to_numpy(encoder.encode(batch["text"]))
            ids = np.insert(ids.astype(f"<u{bytes_per_id}"), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            headers = (
                struct.pack(
                    SEQUENCE_HEAD, doc_id or 0, doc_id is not None, bytes_per_id
                )
                for doc_id in batch["doc_id"].to_pylist()
            )
            bodies = (
                ids[start:end].tobytes() for start, end in itertools.pairwise(offsets)
            )
            frames = encode_frames(
                [header + body for header, body in zip(headers, bodies, strict=True)]
            )
            n_bytes = np.fromiter(map(len, frames), np.int64)
            index_entries = {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard, np.int32),
                "offset": file.tell() + lengths_to_offsets(n_bytes)[:-1],
                "n_bytes": n_bytes,
                "start": ids_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            file.write(b"".join(frames))
            ids_written += len(ids)
            yield pa.record_batch(index_entries)


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_size(
            lengths_to_offsets(batch["n_bytes"].to_numpy()), READ_BYTES
        ):
            locations = batch[rows].select(["shard", "offset", "n_bytes"]).to_pylist()
            doc_ids, ids = zip(
                *map(
                    _parse_sequence,
                    decode_frames(_read_frames(folder, locations), locations),
                ),
                strict=True,
            )
            lengths = np.fromiter(map(len, ids), np.int64)
            records = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": batch["start"][rows],
                "ids": numpy_to_lists(
                    np.concatenate(ids).astype(np.int32), lengths_to_offsets(lengths)
                ),
            }
            yield pa.record_batch(records)


def _read_frames(folder: str, locations: list[dict]) -> list[bytes]:
    """Return the frames at `locations` in input order, opening each shard file once."""
    frames = [b""] * len(locations)
    by_shard = sorted(enumerate(locations), key=lambda entry: entry[1]["shard"])
    for shard, entries in itertools.groupby(
        by_shard, key=lambda entry: entry[1]["shard"]
    ):
        with open_random_access(_shard_path(folder, shard)) as file:
            for row, location in entries:
                frames[row] = file.read_at(location["n_bytes"], location["offset"])
    return frames


def _parse_sequence(sequence: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, bytes_per_id = struct.unpack_from(SEQUENCE_HEAD, sequence)
    ids = np.frombuffer(
        sequence, f"<u{bytes_per_id}", offset=struct.calcsize(SEQUENCE_HEAD)
    )
    return doc_id if has_id else None, ids
