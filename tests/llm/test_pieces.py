import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from wardlens.llm.jobs import PIECE_MODEL, piece_round_trip, tokenizer_path
from wardlens.llm.pieces import decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.mark.parametrize("block_bytes, with_ends", [(300, True), (1 << 25, False)])
def test_encode_and_decode_match_sentencepiece_on_edge_cases(
    spark, model_file, library, fragmented, block_bytes, with_ends
):
    rng = random.Random(0)
    whitespace_texts = [
        "".join(rng.choices(" ▁\n\rab;é", [6, *[1] * 7], k=40)) for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_texts,
        " " * 37 + "a",
        random_text(60_000, 1),
    ]
    rows = [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "ids", "block", "bucket"
    )
    encoded_df = encode_pieces(docs, model_file, with_ends, with_ends, block_bytes)
    actual = encoded_df.withColumn(
        "decoded", decode_pieces(spark, "ids", model_file)
    ).collect()
    expected_ids = [
        library.encode(text or "", add_bos=with_ends, add_eos=with_ends)
        for _, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in actual
    ) == Counter(
        (row[0], tuple(ids), library.decode(ids) if ids else "")
        for row, ids in zip(rows, expected_ids)
    )


def test_handles_empty_input_blank_texts_and_null_token_ids(spark, model_file):
    assert encode_pieces(make_documents_df(spark, []), model_file).collect() == []
    encoded_df = encode_pieces(make_documents_df(spark, [None, ""]), model_file)
    assert [row.ids for row in encoded_df.collect()] == [[1, 2], [1, 2]]
    ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert ids_df.select(decode_pieces(spark, "ids", model_file)).collect() == [
        (None,),
        ("",),
    ]


def test_rejects_model_with_piece_spanning_word_boundary(spark, model_file, tmp_path):
    piece = "of▁the".encode()
    proto_field = b"\x0a" + bytes([len(piece)]) + piece
    with open(model_file, "rb") as file:
        (tmp_path / "crossing").write_bytes(
            file.read() + b"\x0a" + bytes([len(proto_field)]) + proto_field
        )
    with pytest.raises(ValueError, match="of▁the"):
        encode_pieces(make_documents_df(spark, ["a"]), tmp_path / "crossing")


def test_round_trip_report_matches_sentencepiece(spark, tiny_dir, library):
    expected = []
    for row in read_sample_table(tiny_dir, "documents"):
        ids = library.encode(row["text"], add_bos=True, add_eos=True)
        hash_inputs = (np.array(ids, "<u4"), library.decode(ids).encode())
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert sorted(map(tuple, piece_round_trip(spark, tiny_dir).collect())) == sorted(
        expected
    )
