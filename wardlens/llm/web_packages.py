"""Writing WACZ packages (zipped web archives) and reading their records without extraction.

A package contains WARC files under `archive/`, stored without ZIP compression, and their CDXJ
indexes under `indexes/`. Reading has two stages. The first loads each package's central directory
and indexes into a DataFrame of byte ranges, which can be filtered as usual. The second repartitions
those ranges evenly, so a large package is read by many tasks, and fetches only those ranges.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    timestamp_add,
    translate,
    try_to_timestamp,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.llm import warc
from wardlens.llm.arrays import bounded_batches
from wardlens.llm.joins import left_join_as_struct, skew_join_groups
from wardlens.llm.tasks import open_random_access, publish_file
from wardlens.llm.texts import text_bytes
from wardlens.llm.zip_directory import (
    STORED,
    InvalidArchiveError,
    ZipDirectory,
    inflate,
)
from wardlens.session import get_shuffle_partitions
from wardlens.storage.files import (
    SUCCESS_MARKER_OPTIONS,
    Location,
    join_path,
    exists,
    qualify_path,
)
from wardlens.storage.scratch import ScratchWorkspace

MANIFEST = "_manifest"
ARCHIVE_NAME = "data.warc.gz"
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
INDEX_TIME = "yyyyMMddHHmmss"

HEADERS = pa.map_(pa.string(), pa.string())
PLACE = [("package", pa.string()), ("offset", pa.int64())]
ENTRIES = pa.schema(
    [*PLACE, ("n_bytes", pa.int64()), ("url", pa.string()), ("timestamp", pa.string())]
)
RECORDS = pa.schema(
    [
        *PLACE,
        ("warc_headers", HEADERS),
        ("http_headers", HEADERS),
        ("payload", pa.binary()),
    ]
)

SLICE_BYTES = 8 << 20
REQUEST_BYTES = 2 << 20
ENTRIES_AT_ONCE = 10_000


def write_packages(
    pages: DataFrame,
    folder: Location,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 0,
    records_per_package: int = 200_000,
) -> None:
    """Write each row's `html`, with its `page_id` and `url`, to `part-*.wacz` files.

    Payloads of at least `min_revisit_bytes` bytes are deduplicated: the page with the lowest id is
    written as a response record and the rest as revisit records. `fetched_at` sets each record's
    timestamp and defaults to the Unix epoch when null or omitted.

    Null html is written as an empty payload, and a null url as `about:invalid`. Duplicate rows each
    get a record, rows with a null id are always responses, and other columns are ignored. The
    `_manifest` table lists the packages once all are written; the write fails if it already exists.
    """
    spark = pages.sparkSession
    epoch_seconds = coalesce(unix_seconds(lit(fetched_at).cast("timestamp")), lit(0))
    utc_time = timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    capture = struct(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        concat(translate(utc_time.cast("string"), " ", "T"), lit("Z")).alias("date"),
    )
    captures = pages.select(
        capture.alias("capture"), text_bytes("html").alias("payload")
    )
    join_keys = {"page_id": col("capture.page_id"), "content": sha2("payload", 256)}
    with ScratchWorkspace(spark) as workspace:
        can_deduplicate = isnotnull("capture.page_id") & (
            F.length("payload") >= min_revisit_bytes
        )
        content_hashes = workspace.store(
            captures.where(can_deduplicate).withColumns(join_keys).drop("payload")
        )
        originals = workspace.store(
            content_hashes.groupBy("content")
            .agg(F.min("capture").alias("original"), count("*").alias("size"))
            .where(col("size") > 1)
        )
        revisits = workspace.store(
            skew_join_groups(content_hashes, originals, "content")
            .where(col("page_id") > col("original.page_id"))
            .select(*join_keys, "original")
            .distinct()
        )
        records = left_join_as_struct(captures, revisits, join_keys, "revisit").select(
            "capture",
            unhex(sha1("payload")).alias("sha1"),
            F.length("payload").alias("n_bytes"),
            when(isnull("revisit"), col("payload")).otherwise(b"").alias("payload"),
            "revisit.original",
        )
        write = partial(
            _write_partition, qualify_path(spark, folder), records_per_package
        )
        manifest = records.sortWithinPartitions(
            "capture.page_id", "capture", "sha1"
        ).mapInArrow(write, "package string, n_records bigint")
        manifest.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            join_path(folder, MANIFEST)
        )


def read_package_index(
    spark: SparkSession, path: Location, pattern: str = "*.wacz"
) -> DataFrame:
    """Return one row per indexed record at `path`, reading only ZIP metadata and CDXJ indexes.

    The columns are `package`, `offset` (within the package), `n_bytes`, `url` and `timestamp`. A
    package with no index or with a ZIP-compressed WARC member raises an error that includes its
    path. Incomplete `write_packages` output is also rejected, since pages may be missing.
    """
    manifest = join_path(path, MANIFEST)
    if exists(spark, manifest) and not exists(spark, join_path(manifest, "_SUCCESS")):
        raise InvalidArchiveError(
            f"The writing of the packages in {path} has not finished"
        )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(path))
    )
    packages = files.select("path").repartition(get_shuffle_partitions(spark), "path")
    return packages.mapInArrow(_read_index_entries, from_arrow_schema(ENTRIES))


def with_fetch_times(entries: DataFrame) -> DataFrame:
    """Add `fetched_at` by parsing `timestamp` as UTC with second precision; null if malformed."""
    utc_time = concat(substring("timestamp", 1, len(INDEX_TIME)), lit("Z"))
    return entries.withColumn(
        "fetched_at", try_to_timestamp(utc_time, lit(f"{INDEX_TIME}X"))
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch the records referenced by index entries from `read_package_index`.

    The columns are `package`, `offset`, the `warc_headers` and `http_headers` maps, and `payload`.
    A corrupt record raises an error that includes its package and offset.
    """
    partitioned = entries.select("package", "offset", "n_bytes").repartition(
        get_shuffle_partitions(entries.sparkSession),
        "package",
        floor(col("offset") / SLICE_BYTES),
    )
    return partitioned.sortWithinPartitions("package", "offset").mapInArrow(
        _fetch_records, from_arrow_schema(RECORDS)
    )


def read_pages(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the output of `write_packages`, one row per record.

    Revisit records have a null `payload`, and `refers_to` is the original response's `page_id`.
    Their `payload_bytes` and `payload_digest` (base32 SHA-1) describe the original payload.
    """
    headers = col("warc_headers")
    payload = when(headers["warc-type"] != "revisit", col("payload"))
    content_length = col("http_headers")["content-length"].try_cast("bigint")
    return read_records(read_package_index(spark, folder)).select(
        headers["warc-page-id"].try_cast("bigint").alias("page_id"),
        nullif(headers["warc-target-uri"], lit(warc.PLACEHOLDER_URL)).alias("url"),
        headers["warc-date"].try_cast("timestamp").alias("fetched_at"),
        coalesce(F.length(payload), content_length).alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers["warc-refers-to-page-id"].try_cast("bigint").alias("refers_to"),
        payload.alias("payload"),
    )


def _write_partition(
    folder: str, records_per_package: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = bounded_batches(batches, "payload", REQUEST_BYTES)
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for file_index, first_row in enumerate(rows):
        package = join_path(
            folder, f"part-{TaskContext.get().partitionId():07d}-{file_index:03d}.wacz"
        )
        package_rows = itertools.chain(
            [first_row], itertools.islice(rows, records_per_package - 1)
        )
        yield pa.record_batch(
            {"package": [package], "n_records": [_write_package(package, package_rows)]}
        )


def _write_package(package: str, rows: Iterable[dict]) -> int:
    index_lines: list[str] = []

    def serialize_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            capture = warc.Capture(**row["capture"])
            original = row["original"] and warc.Capture(**row["original"])
            record = warc.format_record(
                **{**row, "capture": capture, "original": original}
            )
            index_lines.append(
                warc.format_index_line(capture, ARCHIVE_NAME, offset, len(record))
            )
            offset += len(record)
            yield record

    with publish_file(package) as file, zipfile.ZipFile(file, "w") as archive:
        resources = [
            _add_member(archive, f"archive/{ARCHIVE_NAME}", serialize_records()),
            _add_member(
                archive, "indexes/index.cdxj", sorted(map(str.encode, index_lines))
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(archive, "datapackage.json", [json.dumps(descriptor).encode()])
    return len(index_lines)


def _add_member(archive: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    digest = hashlib.sha256()
    with archive.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": archive.getinfo(path).file_size,
    }


def _read_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for package in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with open_random_access(package) as file:
                for entries in itertools.batched(
                    _locate_records(ZipDirectory(file)), ENTRIES_AT_ONCE
                ):
                    yield pa.record_batch(
                        [[package] * len(entries), *zip(*entries)], ENTRIES
                    )
        except (ValueError, KeyError, zlib.error) as error:
            raise InvalidArchiveError(f"Cannot read {package}: {error!r}") from error


def _locate_records(directory: ZipDirectory) -> Iterator[tuple]:
    """Yield (offset in the package, length, url, timestamp) for each indexed record."""
    archives = {
        name.removeprefix("archive/"): (member, directory.data_offset(member))
        for name, member in directory.members.items()
        if name.startswith("archive/")
    }
    indexes = [
        member
        for name, member in directory.members.items()
        if name.startswith("indexes/") and name.endswith(INDEX_SUFFIXES)
    ]
    if not indexes:
        raise InvalidArchiveError("It has no CDXJ index")
    for index in indexes:
        chunks = directory.stream(index)
        if index.name.endswith(".gz"):
            chunks = inflate(chunks, warc.GZIP_WINDOW_BITS)
        for entry in filter(None, map(warc.parse_index_line, _iter_lines(chunks))):
            member, start = archives[entry["filename"]]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if member.method != STORED:
                raise InvalidArchiveError(
                    f"{member.name} is compressed, so it has no byte ranges"
                )
            if not 0 <= offset < offset + length <= member.n_bytes:
                raise InvalidArchiveError(f"{index.name} points outside {member.name}")
            yield start + offset, length, entry.get("url"), entry["timestamp"]


def _iter_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for package, package_entries in itertools.groupby(
        entries, key=lambda entry: entry["package"]
    ):
        with open_random_access(package) as file:
            for ranges in _coalesce_ranges(
                (e["offset"], e["offset"] + e["n_bytes"]) for e in package_entries
            ):
                base = ranges[0][0]
                data = file.read_at(ranges[-1][1] - base, base)
                rows = [
                    _parse_record_row(package, start, data[start - base : end - base])
                    for start, end in ranges
                ]
                yield pa.record_batch(list(zip(*rows)), RECORDS)


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group contiguous byte ranges so that each group can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (start != group[-1][1] or end - group[0][0] > REQUEST_BYTES):
            yield group
            group = []
        group.append((start, end))
    yield group


def _parse_record_row(package: str, offset: int, data: bytes) -> tuple:
    try:
        return package, offset, *warc.parse_record(data)
    except (ValueError, zlib.error) as error:
        raise InvalidArchiveError(
            f"Damaged record at byte {offset} of {package}: {error}"
        ) from error
