import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from wardlens.llm import web_packages
from wardlens.llm.jobs import page_archive
from wardlens.llm.web_packages import (
    read_package_index,
    read_pages,
    read_records,
    write_packages,
)
from wardlens.llm.zip_directory import InvalidArchiveError, ZipDirectory

PAGE_COLUMNS = "page_id bigint, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_report(rows, min_bytes=0):
    first_id_by_payload, report = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: row[0]):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            first_id_by_payload.setdefault(payload, page_id) < page_id
            and len(payload) >= min_bytes
        )
        record_fields = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        report.append((page_id, len(payload), digest, *record_fields))
    return report


def write_third_party_package(path, archive_method=zipfile.ZIP_STORED):
    """Write a third-party-style WACZ with plain WARC records and gzipped and deflated indexes."""
    records = [
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n 3\r\n\r\n%s\r\n\r\n"
        % body
        for body in (b"one", b"two", b"six")
    ]
    size = len(records[0])
    entries = [
        {"url": f"u{n}", "filename": "a.warc", "offset": str(n * size)}
        for n in range(3)
    ]
    lines = [
        f"key 2020 {json.dumps(entry | {'length': size})}\n".encode()
        for entry in entries
    ]
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            "indexes/a.cdx.gz", b"".join(map(gzip.compress, [b"!meta\n", *lines[:2]]))
        )
        package.writestr("indexes/b.cdxj", lines[2].strip(), zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc", b"".join(records), archive_method)


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 100])
def test_zip_directory_locates_every_member(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {"empty": b"", "größe/a": b"a" * 3_000_000, "b": b"PK\x05\x06" * 9}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"PK\x05\x06 looks like an end record, but is a comment"
        for name, content in members.items():
            archive.writestr(name, content)
            archive.writestr(f"{name}.packed", content, zipfile.ZIP_DEFLATED)
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 100)
    directory = ZipDirectory(pa.BufferReader(buffer.getvalue()))
    assert len(directory.members) == 6
    for name, member in directory.members.items():
        assert (
            b"".join(directory.stream(member)) == members[name.removesuffix(".packed")]
        )
    for invalid_bytes in (
        b"",
        b"not a package",
        buffer.getvalue()[:-1],
        buffer.getvalue()[50:],
    ):
        with pytest.raises(InvalidArchiveError):
            ZipDirectory(pa.BufferReader(invalid_bytes))


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    # Synthetic pages: one body looks like a WARC record, and one URL attempts header injection.
    bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        random_text(400_000, 0),
        *["hot page"] * 30,
    ]
    rows = [(n, f"http://example.org/é{n}", html) for n, html in enumerate(bodies)]
    rows += [(-1, None, "a"), (-2, "http://a/\r\nWARC-Type: x", "b"), rows[5], rows[-1]]
    pages = spark.createDataFrame([*rows, (None, "u", "hot page")], PAGE_COLUMNS)
    pages = with_conflicting_columns(pages, "capture", "payload", "revisit")
    output_dir = tmp_path / "a folder"
    write_packages(
        pages, output_dir, timestamp_seconds(col("page_id") * 3_600), min_bytes, 4
    )
    result_df = (
        read_pages(spark, output_dir)
        .withColumn("second", unix_seconds("fetched_at"))
        .cache()
    )
    *with_ids, without_id = collect_sorted_rows(result_df, *REPORT_COLUMNS)
    assert with_ids == expected_report(rows, min_bytes) and without_id[3] == "response"
    for row in result_df.filter("page_id >= 0 AND record_type = 'response'").collect():
        assert (row.url, row.second) == (rows[row.page_id][1], row.page_id * 3_600)
        assert row.payload.decode() == (rows[row.page_id][2] or "")


def test_packages_are_valid_wacz_and_corruption_is_detected(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://www.a.org/x", "p"), (2, "u", "p")], PAGE_COLUMNS
    )
    write_packages(pages.coalesce(1), tmp_path)
    (path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as package:
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"
        assert package.read("indexes/index.cdxj").startswith(
            b"org,a)/x 19700101000000 {"
        )
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 2
        )
    records = read_records(read_package_index(spark, tmp_path)).sort("offset")
    response, revisit = (row.warc_headers for row in records.collect())
    assert (
        revisit["warc-refers-to"]
        == response["warc-record-id"]
        != revisit["warc-record-id"]
    )
    corrupted = bytearray(path.read_bytes())
    corrupted[150] ^= 1
    path.write_bytes(corrupted)
    with pytest.raises(PythonException, match="Damaged record"):
        read_pages(spark, tmp_path).collect()
    intact_df = read_records(read_package_index(spark, tmp_path).filter("url = 'u'"))
    assert intact_df.first().warc_headers == revisit


def test_reads_third_party_packages_and_rejects_deflated_archives(spark, tmp_path):
    write_third_party_package(tmp_path / "good.wacz")
    records = read_records(read_package_index(spark, tmp_path))
    assert [row[1] for row in collect_sorted_rows(records, "offset", "payload")] == [
        b"one",
        b"two",
        b"six",
    ]
    write_third_party_package(tmp_path / "packed.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="packed.wacz.*no byte ranges"):
        read_package_index(spark, tmp_path).collect()


def test_empty_input_produces_no_packages(spark, tmp_path):
    write_packages(spark.createDataFrame([], PAGE_COLUMNS), tmp_path)
    assert read_pages(spark, tmp_path).collect() == []


def test_page_archive_reports_every_page(spark, tiny_dir):
    rows = [tuple(row.values()) for row in read_sample_table(tiny_dir, "pages")]
    assert collect_sorted_rows(page_archive(spark, tiny_dir)) == expected_report(rows)


def test_read_rejects_partial_output_of_failed_write(spark, tmp_path, monkeypatch):
    def write_one_and_fail(*args):
        yield next(write_partition(*args))
        raise OSError("made-up failure")

    write_partition = web_packages._write_partition
    monkeypatch.setattr(web_packages, "_write_partition", write_one_and_fail)
    pages = spark.range(0, 3, 1, 1).selectExpr(
        "id AS page_id", "'a' AS url", "string(id) AS html"
    )
    with pytest.raises(PythonException, match="made-up failure"):
        write_packages(pages, tmp_path, records_per_package=1)
    assert len(list(tmp_path.glob("*.wacz"))) == 1
    with pytest.raises(InvalidArchiveError, match="has not finished"):
        read_pages(spark, tmp_path)


def test_index_timestamps_parse_as_utc_or_null_if_malformed(spark):
    expected_seconds = {
        "19700101000140": 100,
        "19700101000140999": 100,
        "20241340000000": None,
        "": None,
    }
    entries = spark.createDataFrame(list(zip(expected_seconds)), "timestamp string")
    parsed_df = web_packages.with_fetch_times(entries)
    assert (
        dict(parsed_df.select("timestamp", unix_seconds("fetched_at")).collect())
        == expected_seconds
    )
