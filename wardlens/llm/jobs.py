"""Jobs that each apply one corpus operator to a folder of tables and return per-row results."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, sha2, size

from wardlens.llm.decontamination import find_test_items
from wardlens.llm.language import fit_language_model, identify_languages
from wardlens.llm.near_duplicates import group_near_duplicates
from wardlens.llm.neighbours import nearest_neighbours
from wardlens.llm.pieces import decode_pieces, encode_pieces
from wardlens.llm.repeats import find_repeats
from wardlens.llm.texts import text_bytes
from wardlens.llm.token_records import read_token_records, write_token_records
from wardlens.llm.toxicity import fit_toxicity, score_toxicity
from wardlens.llm.url_lists import apply_blocklists, validity_intervals
from wardlens.llm.web_packages import (
    read_package_index,
    read_pages,
    with_fetch_times,
    write_packages,
)
from wardlens.storage.files import Location, join_path
from wardlens.storage.scratch import materialize, create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: Location, table: str) -> DataFrame:
    """Read `<table>.parquet` from `folder`."""
    return spark.read.parquet(join_path(folder, f"{table}.parquet"))


def tokenizer_path(name: str) -> str:
    """Resolve a file name against the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {name}, or pass its path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_record_export(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents as token records to `tokens`, then read them back and summarize them.

    Returns each document's `start` offset in the full token sequence, token count and CRC-32.
    """
    folder = join_path(output_dir or create_scratch_folder(spark, "output"), "tokens")
    docs = read_corpus_table(spark, input_dir, "documents")
    write_token_records(
        docs, folder, tokenizer_file or tokenizer_path(WORD_TOKENIZER), end_id
    )
    return read_token_records(spark, folder).select(
        "doc_id",
        "start",
        size("ids").cast("bigint").alias("n_tokens"),
        _digest_of_ids(zlib.crc32, "bigint").alias("ids_crc32"),
    )


def embedding_neighbours(
    spark: SparkSession, input_dir: Location, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by `query_every`."""
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def benchmark_leaks(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Return each document's contamination flag, match count and matching `benchmark` items."""
    docs, items = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_test_items(docs, items).select(
        "doc_id", "contaminated", size("matches").alias("n_items"), "matches"
    )


def toxicity_scores(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Score every document for toxicity, with a third of the `labels` held out from training."""
    docs, labels = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(3) == 1
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_bytes(
    spark: SparkSession, input_dir: Location, length: int = 200
) -> DataFrame:
    """Remove all occurrences of duplicate substrings and return per-document statistics."""
    docs = read_corpus_table(spark, input_dir, "documents")
    n_bytes = F.length(text_bytes()).cast("bigint")
    return find_repeats(docs, length, keep_first=False).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_archive(
    spark: SparkSession, input_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Archive all pages in ZIP packages under `packages`, then read back their record metadata."""
    folder = join_path(output_dir or create_scratch_folder(spark, "output"), "packages")
    write_packages(read_corpus_table(spark, input_dir, "pages"), folder)
    return read_pages(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def listed_captures(
    spark: SparkSession, input_dir: Location, packages: Location | None = None
) -> DataFrame:
    """Match each capture against the blocklist `list_entries` in effect at its fetch time.

    Captures come from the `captures` table, or from the ZIP packages at `packages` if given. In
    that case only the package indexes are read, and the result keeps each record's byte range.
    """
    if packages is None:
        captures = read_corpus_table(spark, input_dir, "captures")
    else:
        captures = materialize(with_fetch_times(read_package_index(spark, packages)))
    entries = read_corpus_table(spark, input_dir, "list_entries")
    return apply_blocklists(captures, validity_intervals(entries))


def language_predictions(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out from training."""
    docs = read_corpus_table(spark, input_dir, "documents")
    held_out = _assign_fold(4) == 2
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_round_trip(
    spark: SparkSession, input_dir: Location, model_file: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and hash the token ids and decoded text."""
    model_file = model_file or tokenizer_path(PIECE_MODEL)
    return encode_pieces(
        read_corpus_table(spark, input_dir, "documents"), model_file
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _digest_of_ids(lambda data: hashlib.sha256(data).hexdigest(), "string").alias(
            "ids_sha256"
        ),
        sha2(decode_pieces(spark, "ids", model_file), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession, input_dir: Location, width: int = 3, percent: int = 85
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group."""
    return group_near_duplicates(
        read_corpus_table(spark, input_dir, "documents"), width, percent
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _digest_of_ids(digest: Callable[[bytes], object], result_type: str) -> Column:
    """Hash each row's token ids, serialized as little-endian unsigned 32-bit integers."""

    @arrow_udf(result_type)
    def compute_digests(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [digest(row.values.to_numpy().astype("<u4").tobytes()) for row in id_lists]
        )

    return compute_digests("ids")
