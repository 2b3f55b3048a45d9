"""Locating ZIP members from the central directory using only random-access reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

ZIP64_EXTRA_FIELD_ID = 0x0001
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 0x0001, 0x0800
STORED, DEFLATED = 0, 8

READ_BYTES = 1 << 20


class InvalidArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature that prevents byte-range reads."""


class RecordLayout(NamedTuple):
    """The signature of a ZIP record type and the `struct` format of its fixed-length part."""

    signature: bytes
    format: str

    @property
    def size(self) -> int:
        """The size of the fixed-length part in bytes."""
        return struct.calcsize(self.format)

    def fields(self, data: bytes, position: int = 0) -> tuple:
        """Validate and unpack the record at `position`."""
        if not data.startswith(self.signature, position) or position + self.size > len(
            data
        ):
            raise InvalidArchiveError(
                f"Expected a ZIP record that starts with {self.signature!r}"
            )
        return struct.unpack_from(self.format, data, position)


# Record layouts from the ZIP specification. Unused fields are skipped as padding.
END_RECORD = RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
ZIP64_LOCATOR = RecordLayout(b"PK\x06\x07", "<8xQ4x")
ZIP64_END_RECORD = RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
CENTRAL_HEADER = RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
LOCAL_HEADER = RecordLayout(b"PK\x03\x04", "<26xHH")


class Member(NamedTuple):
    """A file in a ZIP archive. `n_bytes` is its compressed size."""

    name: str
    method: int
    n_bytes: int
    header_offset: int


class ZipDirectory:
    """The central directory of an open ZIP or ZIP64 file."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        n_members, n_bytes, offset = self._find_directory()
        directory = file.read_at(n_bytes, offset)
        position = 0
        self.members: dict[str, Member] = {}
        for _ in range(n_members):
            member, position = _parse_member(directory, position)
            self.members[member.name] = member

    def data_offset(self, member: Member) -> int:
        """Return a member's data offset. Its local header can differ from the central one."""
        header = self.file.read_at(LOCAL_HEADER.size, member.header_offset)
        return member.header_offset + len(header) + sum(LOCAL_HEADER.fields(header))

    def stream(self, member: Member) -> Iterator[bytes]:
        """Stream the uncompressed content of a stored or deflated member in chunks."""
        if member.method not in (STORED, DEFLATED):
            raise InvalidArchiveError(
                f"{member.name} is compressed by method {member.method}"
            )
        start = self.data_offset(member)
        chunks = (
            self.file.read_at(min(READ_BYTES, member.n_bytes - offset), start + offset)
            for offset in range(0, member.n_bytes, READ_BYTES)
        )
        return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)

    def _find_directory(self) -> tuple[int, int, int]:
        tail_bytes = min(
            self.file.size(), ZIP64_LOCATOR.size + END_RECORD.size + MAX_COMMENT_BYTES
        )
        tail = self.file.read_at(tail_bytes, self.file.size() - tail_bytes)
        eocd_pos = _find_end_record(tail)
        disk, *directory_info, _ = END_RECORD.fields(tail, eocd_pos)
        locator_pos = eocd_pos - ZIP64_LOCATOR.size
        if locator_pos >= 0 and tail.startswith(ZIP64_LOCATOR[0], locator_pos):
            (offset,) = ZIP64_LOCATOR.fields(tail, locator_pos)
            disk, *directory_info = ZIP64_END_RECORD.fields(
                self.file.read_at(ZIP64_END_RECORD.size, offset)
            )
        n_members, n_bytes, offset = directory_info
        if disk or offset + n_bytes > self.file.size():
            raise InvalidArchiveError("The ZIP directory is not in this file")
        return n_members, n_bytes, offset


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated deflate streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise InvalidArchiveError("A compressed stream is cut short")


def _find_end_record(tail: bytes) -> int:
    """Return the position of the end of central directory (EOCD) record in `tail`.

    The archive comment may contain a false signature, so the record's comment must end at EOF.
    """
    position = max(0, len(tail) - END_RECORD.size + len(END_RECORD[0]))
    while (position := tail.rfind(END_RECORD[0], 0, position)) >= 0:
        if position + END_RECORD.size + END_RECORD.fields(tail, position)[-1] == len(
            tail
        ):
            return position
    raise InvalidArchiveError("No ZIP directory was found")


def _parse_member(directory: bytes, position: int) -> tuple[Member, int]:
    (
        flags,
        method,
        n_bytes,
        uncompressed_bytes,
        name_len,
        extra_len,
        comment_len,
        offset,
    ) = CENTRAL_HEADER.fields(directory, position)
    position += CENTRAL_HEADER.size
    name = directory[position : position + name_len].decode(
        "utf-8" if flags & UTF8_FLAG else "cp437"
    )
    if flags & ENCRYPTED_FLAG:
        raise InvalidArchiveError(f"{name} is encrypted")
    zip64_values = _parse_zip64_extra(
        directory[position + name_len : position + name_len + extra_len]
    )
    header_values = (uncompressed_bytes, n_bytes, offset)
    if len(zip64_values) < header_values.count(ZIP64_SENTINEL):
        raise InvalidArchiveError(f"{name} lacks its ZIP64 sizes")
    _, n_bytes, offset = (
        zip64_values.pop(0) if value == ZIP64_SENTINEL else value
        for value in header_values
    )
    return (
        Member(name, method, n_bytes, offset),
        position + name_len + extra_len + comment_len,
    )


def _parse_zip64_extra(extra: bytes) -> list[int]:
    while len(extra) >= 4:
        field_id, n_bytes = struct.unpack_from("<HH", extra)
        if field_id == ZIP64_EXTRA_FIELD_ID:
            return list(
                struct.unpack_from(f"<{min(n_bytes, len(extra) - 4) // 8}Q", extra, 4)
            )
        extra = extra[4 + n_bytes :]
    return []
