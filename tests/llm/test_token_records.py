import json
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from wardlens.llm.checksums import crc32c
from wardlens.llm.chunks import ChunkCache
from wardlens.llm.jobs import WORD_TOKENIZER, token_record_export, tokenizer_path
from wardlens.llm.token_records import read_token_records, write_token_records
from wardlens.llm.tokenizing import TextEncoder, is_wordwise


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TextEncoder(Path(tokenizer_file).read_text())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def bitwise_crc32c(message):
    remainder = 0xFFFFFFFF
    for byte in message:
        remainder ^= byte
        for _ in range(8):
            remainder = remainder >> 1 ^ (0x82F63B78 if remainder & 1 else 0)
    return remainder ^ 0xFFFFFFFF


def test_crc32c_matches_published_test_vectors():
    messages = [b"123456789", bytes(32), b"\xff" * 32, b""]
    assert crc32c(messages).tolist() == [0xE3069283, 0x8A9136AA, 0x62A8AB43, 0]


@given(st.lists(st.binary(max_size=700), max_size=5))
def test_crc32c_matches_bitwise_reference(messages):
    assert crc32c(messages).tolist() == [
        bitwise_crc32c(message) for message in messages
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from(list(" \n\t\x0b'sAΣ.,1́\xa0\x01"))
            | st.characters(codec="utf-8")
        )
    )
)
def test_wordwise_encoding_matches_full_text_encoding(encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [reference_token_ids(encoder.tokenizer, text) for text in texts]


def test_wordwise_encoding_requires_tokenizer_that_drops_whitespace(tokenizer_file):
    assert is_wordwise(json.loads(Path(tokenizer_file).read_text()))
    byte_encoder = TextEncoder(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    assert byte_encoder.words is None
    actual = byte_encoder.encode(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist()
    assert actual == [
        reference_token_ids(byte_encoder.tokenizer, text)
        for text in EDGE_CASE_TEXTS[1:]
    ]


def test_chunk_is_segmented_once_until_cache_is_full():
    seen = []

    def segment(chunks):
        seen.extend(chunks)
        return [list(chunk.encode()) for chunk in chunks]

    for max_bytes, expected in ((1_000, ["a", "bc", "d"]), (1, ["a", "bc", "bc", "d"])):
        seen.clear()
        cache = ChunkCache(segment, max_bytes)
        cache.look_up(pa.array([b"a", b"bc"]))
        assert cache.look_up(pa.array([b"bc", b"d", b"a"])).to_pylist() == [
            [98, 99],
            [100],
            [97],
        ]
        assert seen == expected


def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, tokenizer_file, fragmented
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, random_text(60_000, 1)], -3),
        (99, "b"),
        (99, "b"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "ids", "start", "shard"
    )
    write_token_records(docs, tmp_path / "a folder", tokenizer_file, end_id=70_000)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    expected = []
    for doc_id, text in rows:
        expected.append(
            (doc_id, start, [*reference_token_ids(tokenizer, text), 70_000])
        )
        start += len(expected[-1][2])
    assert (
        list(map(tuple, read_token_records(spark, tmp_path / "a folder").collect()))
        == expected
    )


def test_files_contain_tfrecord_frames_in_doc_id_order(
    spark, tmp_path, tokenizer_file, fragmented
):
    write_token_records(
        make_documents_df(spark, [random_text(9, n) for n in range(30)]),
        tmp_path,
        tokenizer_file,
        1,
    )
    files = sorted(tmp_path.glob("records/*"))
    data = b"".join(path.read_bytes() for path in files)
    doc_ids = []
    while data:
        (length,) = struct.unpack_from("<Q", data)
        for start, end in ((0, 8), (12, 12 + length)):
            checksum = bitwise_crc32c(data[start:end])
            masked = ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
            assert struct.unpack_from("<I", data, end) == (masked,)
        doc_ids.append(struct.unpack_from("<q", data, 12)[0])
        data = data[16 + length :]
    assert len(files) > 1 and doc_ids == list(range(30))


def test_seeded_shuffle_overwrite_protection_and_corruption_detection(
    spark, tmp_path, tokenizer_file
):
    docs = make_documents_df(spark, [random_text(9, n) for n in range(30)])
    write_token_records(docs, tmp_path, tokenizer_file, 1)
    unshuffled, shuffled, same_seed_rows, other_seed_rows = (
        read_token_records(spark, tmp_path, seed).collect() for seed in (None, 1, 1, 2)
    )
    assert (
        shuffled == same_seed_rows
        and unshuffled != shuffled != other_seed_rows
        and sorted(shuffled) == unshuffled
    )
    with pytest.raises(AnalysisException):
        write_token_records(docs, tmp_path, tokenizer_file, 1)
    (path,) = tmp_path.glob("records/*")
    corrupted = bytearray(path.read_bytes())
    corrupted[25] ^= 1
    path.write_bytes(corrupted)
    with pytest.raises(PythonException, match="Damaged record"):
        read_token_records(spark, tmp_path).collect()


def test_empty_input_produces_no_records(spark, tmp_path, tokenizer_file):
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, tmp_path)
    write_token_records(make_documents_df(spark, []), tmp_path, tokenizer_file, 1)
    assert read_token_records(spark, tmp_path).collect() == []


def test_export_matches_reference_tokenizer(spark, tiny_dir, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    expected = []
    for row in sorted(
        read_sample_table(tiny_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*reference_token_ids(tokenizer, row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, token_record_export(spark, tiny_dir).collect())) == expected
    )
