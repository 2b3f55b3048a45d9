"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and their stems, each identified by a 64-bit hash. Feature selection keeps the most
discriminative terms as well as the most frequent ones, since a term may only matter through an
interaction with another (e.g. a group mention combined with an insult).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, log, when, xxhash64

from wardlens.llm.arrays import (
    numpy_to_lists,
    bounded_batches,
    binary_to_numpy,
    lists_to_numpy,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lookup_sorted,
    slices_by_size,
    sorted_distinct,
)
from wardlens.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    SparseRows,
    fit_factorization_machine,
)
from wardlens.llm.tasks import WorkerCachedValue, release_memory
from wardlens.llm.texts import BATCH_BYTES, extract_alphanumeric_words, sanitize_text
from wardlens.storage.scratch import ScratchWorkspace

# Prefix lengths, in bytes, used to stem longer words. Stems generalize to unseen suffixes.
STEM_BYTES = (4, 5, 6, 7)

# Length normalization: at this word count, a term occurrence has half its weight in a short text.
HALF_WEIGHT_WORDS = 200

# Regularization is stronger for terms that are less discriminative or more common in clean texts.
WEAK_TERM_PENALTY = 0.005
COMMON_TERM_PENALTY = 0.3

BATCH_ROWS = 256


class ToxicityModel(NamedTuple):
    """A vocabulary of sorted term hashes and the factorization machine trained on it."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        scores = np.empty(len(texts))
        for rows in slices_by_size(binary_to_numpy(texts)[1], BATCH_BYTES, BATCH_ROWS):
            features = _extract_features(texts[rows], self.terms)
            matrix = features.dense(np.arange(rows.stop - rows.start), len(self.terms))
            scores[rows] = self.machine.predict(matrix.astype(np.float64))
        return scores


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 10_000,
    n_discriminative_terms: int = 1_024,
    n_frequent_terms: int = 256,
    schedule: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity model on the documents whose `toxic` value in `labels` is 0 or 1.

    Training uses at most `max_rows_per_class` labelled ids per class, sampled by id hash. Only the
    selected terms of those rows are collected to the driver. Null and unmatched labels are ignored,
    ids with conflicting labels are treated as toxic, and texts are deduplicated within each class.
    If either class is missing, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    clean, toxic = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows_per_class)
        for label in (0, 1)
    )
    with ScratchWorkspace(docs.sparkSession) as workspace:
        sample = workspace.store(
            docs.select("doc_id", sanitize_text().alias("text"))
            .join(broadcast(clean.union(toxic)), "doc_id")
            .select("text", "toxic")
            .distinct()
        )
        counts = workspace.store(
            sample.mapInArrow(_count_terms, "term bigint, clean bigint, toxic bigint")
            .groupBy("term")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .filter(col("clean") + col("toxic") > 1)
        )
        class_sizes = dict(sample.groupBy("toxic").count().collect())
        terms, penalties = _select_terms(
            counts, class_sizes, n_discriminative_terms, n_frequent_terms
        )
        featurized = sample.withColumn("order", xxhash64("text", "toxic")).mapInArrow(
            partial(_featurize_batches, terms),
            "order bigint, toxic int, columns array<int>, values array<float>",
        )
        examples = featurized.toArrow().sort_by("order")
    columns, offsets = lists_to_numpy(examples["columns"].combine_chunks())
    features = SparseRows(
        columns, lists_to_numpy(examples["values"].combine_chunks())[0], offsets
    )
    machine = fit_factorization_machine(
        features, examples["toxic"].to_numpy(), penalties, schedule
    )
    return ToxicityModel(terms, machine)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    Each row is scored independently, using only its full text. Null or empty text scores the same
    as text with no known terms. Existing columns with these names are replaced; others are kept.
    """
    return docs.withColumn("score", _score(docs.sparkSession, model)).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.filter(_score(docs.sparkSession, model) < threshold)


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    cached_model = WorkerCachedValue(spark, lambda: model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(cached_model.get().score(texts))

    return score(sanitize_text())


def _extract_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return unique term hashes, each occurrence's term and text indices, and words per text."""
    words = extract_alphanumeric_words(texts)
    n_words = np.diff(words.offsets)
    text_indices = lengths_to_parent_indices(n_words)
    hash_chunks = [words.hashes()]
    index_chunks = [text_indices]
    for n_bytes in STEM_BYTES:
        stemmable = np.flatnonzero(words.lengths > n_bytes)
        stems = words._replace(
            starts=words.starts[stemmable], lengths=words.lengths[stemmable]
        )
        hash_chunks.append(~stems.hashes(n_bytes))
        index_chunks.append(text_indices[stemmable])
    encoded = pa.array(np.concatenate(hash_chunks)).dictionary_encode()
    unique_terms = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    return unique_terms, codes, np.concatenate(index_chunks), n_words


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    unique_terms, codes, text_indices, n_words = _extract_terms(texts)
    columns = lookup_sorted(terms, unique_terms)[codes]
    packed_keys, counts = np.unique(
        (text_indices << 32 | columns)[columns >= 0], return_counts=True
    )
    rows = packed_keys >> 32
    values = np.tanh(counts / (1 + n_words[rows] / HALF_WEIGHT_WORDS))
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return SparseRows(
        (packed_keys & 0xFFFFFFFF).astype(np.int32), values.astype(np.float32), offsets
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in clean and toxic texts, per batch."""
    for batch in bounded_batches(batches, "text", 4 * BATCH_BYTES):
        unique_terms, codes, text_indices, _ = _extract_terms(batch["text"])
        packed_keys = sorted_distinct(text_indices << 32 | codes)
        bins = (
            2 * (packed_keys & 0xFFFFFFFF)
            + batch["toxic"].to_numpy()[packed_keys >> 32]
        )
        clean, toxic = (
            np.bincount(bins, minlength=2 * len(unique_terms)).reshape(-1, 2).T
        )
        yield pa.record_batch(
            {"term": unique_terms.view(np.int64), "clean": clean, "toxic": toxic}
        )


def _select_terms(
    counts: DataFrame,
    class_sizes: dict[int, int],
    n_discriminative: int,
    n_frequent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the vocabulary and return its sorted term hashes and regularization penalties."""
    n_clean = class_sizes.get(0, 0)
    n_toxic = class_sizes.get(1, 0)
    counts = counts.withColumn("evidence", _log_likelihood_ratio(n_clean, n_toxic))
    discriminative = counts.orderBy(desc("evidence"), "term").limit(n_discriminative)
    frequent = counts.orderBy(-col("clean") - col("toxic"), "term").limit(n_frequent)
    selected = discriminative.union(frequent).toArrow()
    terms, rows = np.unique(
        selected["term"].to_numpy().view(np.uint64), return_index=True
    )
    llr, clean = (selected[name].to_numpy()[rows] for name in ("evidence", "clean"))
    noise = np.sqrt(clean / max(1, n_clean * (n_clean + n_toxic)))
    return terms, WEAK_TERM_PENALTY / (1 + llr) + COMMON_TERM_PENALTY * noise


def _log_likelihood_ratio(n_clean: int, n_toxic: int) -> Column:
    """Return a term's log-likelihood ratio against the null of equal frequency in both classes."""

    def log_likelihood(doc_freq: Column, n_texts: int) -> Column:
        counts = (doc_freq, n_texts - doc_freq)
        return sum(when(n > 0, n * log(n / n_texts)).otherwise(0) for n in counts)

    clean, toxic = col("clean"), col("toxic")
    alternative_ll = log_likelihood(clean, n_clean) + log_likelihood(toxic, n_toxic)
    return alternative_ll - log_likelihood(clean + toxic, n_clean + n_toxic)


def _featurize_batches(
    terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text", BATCH_BYTES):
        columns, values, offsets = _extract_features(batch["text"], terms)
        features = {
            "columns": numpy_to_lists(columns, offsets),
            "values": numpy_to_lists(values, offsets),
        }
        yield pa.record_batch(
            {"order": batch["order"], "toxic": batch["toxic"], **features}
        )
