"""Serialization and parsing of individual WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

from wardlens.llm.zip_directory import InvalidArchiveError

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Used for pages without a URL, since every response record requires a target URI.
PLACEHOLDER_URL = "about:invalid"

URL_PARTS = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)([^#]*)"
)


class Capture(NamedTuple):
    """The page id, URL and time of a fetch. `date` is an ISO 8601 timestamp in UTC."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def uri(self) -> str:
        """The URL, with whitespace and control characters percent-encoded for use in a header."""
        return re.sub(
            r"[\s\x00-\x1f]", lambda match: quote(match[0]), self.url or PLACEHOLDER_URL
        )

    def record_id(self, digest: str) -> str:
        """Derive a deterministic id from the capture and payload digest for revisits to refer to."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([*self, digest])).urn}>"


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names and the raw, undecoded payload."""

    warc_headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def format_record(
    capture: Capture,
    sha1: bytes,
    n_bytes: int,
    payload: bytes,
    original: Capture | None = None,
) -> bytes:
    """Serialize a response, or a revisit of `original` with no payload, as one gzip member."""
    digest = f"sha1:{base64.b32encode(sha1).decode()}"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": n_bytes,
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": digest,
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Date": original.date,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = _format_head("WARC/1.1", headers) + block + BLANK_LINE
    return zlib.compress(record, zlib.Z_BEST_SPEED, GZIP_WINDOW_BITS)


def parse_record(data: bytes) -> Record:
    """Parse one plain or gzipped record, validating its length and a response's payload digest."""
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WINDOW_BITS)
    headers, body = _parse_head(data)
    length = headers.get("content-length", "")
    if (
        not data.startswith(b"WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise InvalidArchiveError("Not a whole WARC record")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    record = Record(headers, *(_parse_head(block) if is_http else ({}, block)))
    is_verifiable = (
        "warc-truncated" not in headers
        and "transfer-encoding" not in record.http_headers
    )
    if headers.get("warc-type") == "response" and is_verifiable:
        _check_digest(record.payload, headers.get("warc-payload-digest", ""))
    return record


def format_index_line(capture: Capture, filename: str, offset: int, length: int) -> str:
    """Format a CDXJ line: SURT-style URL key, numeric timestamp and JSON record location."""
    host, rest = URL_PARTS.match(capture.uri.lower()).groups()
    location = {
        "url": capture.uri,
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    key = f"{','.join(reversed(host.split('.')))}){rest or '/'}"
    return f"{key} {re.sub('[^0-9]', '', capture.date)} {json.dumps(location)}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Parse a CDXJ line into its fields and `timestamp`. Return None for blank or metadata lines."""
    if not line.strip() or line.startswith((b"!", b"@")):
        return None
    _, timestamp, fields = line.split(b" ", 2)
    return {**json.loads(fields), "timestamp": timestamp.decode()}


def _format_head(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _parse_head(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _check_digest(payload: bytes, digest_header: str) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, payload).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise InvalidArchiveError("The payload does not match its digest")
