"""Corpus preprocessing: toxicity filtering, deduplication, decontamination and tokenization.

The input directory contains the `documents`, `labels` and `benchmark` Parquet tables. Each stage
takes a Spark session, the output of the previous stage, and the input directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.jobs import PIECE_MODEL, read_corpus_table, tokenizer_path
from wardlens.llm.near_duplicates import drop_near_duplicates
from wardlens.llm.pieces import encode_pieces
from wardlens.llm.repeats import remove_repeats
from wardlens.llm.toxicity import drop_toxic, fit_toxicity
from wardlens.storage.files import Location
from wardlens.storage.scratch import ScratchWorkspace, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and keep documents scoring below 0.7."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def without_repeats(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Keep only the first occurrence of each 200-byte substring; drop documents this empties."""
    return remove_repeats(docs)


def without_test_items(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Drop documents containing a benchmark item, allowing up to 20% of its words to differ."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Tokenize each document into `ids` with BOS and EOS, adding token count and decoded text."""
    encoded_df = encode_pieces(docs, tokenizer_path(PIECE_MODEL), decode=True)
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("decontamination", without_test_items),
    ("sentencepiece", as_token_ids),
]


def run_pipeline(spark: SparkSession, sf_dir: Location) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet.

    Documents with null or empty text pass every filter and encode to just the BOS and EOS tokens.
    """
    *filters, (_, encode) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ScratchWorkspace(spark) as workspace:
        for _, stage in filters:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return materialize(encode(spark, docs, sf_dir))
