"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length,
that two texts share, and is normalised to 1 for identical texts. The Nyström approximation
represents each text by its kernel values against a few landmark texts. A one-vs-rest ridge
regression is fitted on these features for each language, using per-partition partial sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from wardlens.llm.arrays import (
    numpy_to_lists,
    binary_to_numpy,
    slices_by_size,
    sorted_distinct,
)
from wardlens.llm.joins import unique_column_name
from wardlens.llm.tasks import WorkerCachedValue
from wardlens.llm.texts import sanitize_text
from wardlens.storage.scratch import ScratchWorkspace

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Hashing n-grams to this many bits bounds the model size regardless of landmark length.
NGRAM_HASH_BITS = 21
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

BATCH_ROWS = 64
BATCH_CHARACTERS = 1 << 16

# Maximum number of partial-sum matrices (one per task) collected to the driver.
MAX_PARTIAL_SUMS = 64

# Spark only pushes a window rank limit below the shuffle for limits up to this many rows.
ROWS_PER_STRATUM = 1_000


class NgramSets(NamedTuple):
    """The distinct hashed n-grams of each text in a batch, with the index of their source text."""

    grams: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    def unit_rows(
        self, ngram_to_column: np.ndarray, n_columns: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return L2-normalised presence vectors over the active columns, and the column indices."""
        columns = ngram_to_column.take(self.grams)
        is_active = np.zeros(n_columns, bool)
        is_active[columns] = True
        active = np.flatnonzero(is_active)
        positions = np.empty(n_columns, np.int64)
        positions[active] = np.arange(len(active))
        matrix = np.zeros((len(self.sizes), len(active)))
        scale = 1 / np.sqrt(np.maximum(self.sizes, 1))
        matrix.put(
            self.owners * len(active) + positions.take(columns),
            np.repeat(scale, self.sizes),
        )
        return matrix, active


class Landmarks:
    """Bit-packed n-gram presence for each landmark. Column 0 is for out-of-vocabulary n-grams."""

    def __init__(self, ngram_sets: list[np.ndarray], max_ngram_length: int):
        self.longest_gram = max_ngram_length
        self.scale = 1 / np.sqrt([len(ngrams) for ngrams in ngram_sets])
        vocabulary = sorted_distinct(
            np.concatenate([np.zeros(0, np.int32), *ngram_sets])
        )
        self.column_of_gram = np.zeros(1 << NGRAM_HASH_BITS, np.int32)
        self.column_of_gram[vocabulary] = np.arange(1, len(vocabulary) + 1)
        self.holders = np.zeros(
            (len(vocabulary) + 1, (len(ngram_sets) + 7) // 8), np.uint8
        )
        for landmark, ngrams in enumerate(ngram_sets):
            self.holders[self.column_of_gram[ngrams], landmark // 8] |= (
                0x80 >> landmark % 8
            )

    def presence(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's row slice with the matrix and columns from `NgramSets.unit_rows`."""
        for rows in _batch_slices(texts):
            ngram_sets = extract_ngram_sets(texts[rows], self.longest_gram)
            yield rows, *ngram_sets.unit_rows(self.column_of_gram, len(self.holders))

    def vectors(self, columns: np.ndarray) -> np.ndarray:
        """Return the selected features of the landmark unit vectors, one column per landmark."""
        return (
            np.unpackbits(self.holders[columns], axis=1, count=len(self.scale))
            * self.scale
        )


class LanguageModel(NamedTuple):
    """One-vs-rest regressions, with the landmark vectors premultiplied by their coefficients.

    A batch's presence matrix times `weights` thus equals its kernel matrix times the coefficients.
    """

    languages: list[str]
    landmarks: Landmarks
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language and its regression score clipped to [0, 1]."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for rows, matrix, columns in (
            self.landmarks.presence(texts) if self.languages else ()
        ):
            outputs = matrix @ self.weights[columns]
            labels[rows] = np.where(
                has_letter[rows], outputs.argmax(axis=1), labels[rows]
            )
            scores[rows] = outputs.max(axis=1).clip(0, 1) * has_letter[rows]
        names = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    max_rows_per_language: int = 4_000,
    n_landmarks: int = 256,
    max_ngram_length: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang` and at least one letter in `text`.

    Training uses a hash-based sample of at most `max_rows_per_language` distinct texts per
    language. Landmarks are split evenly across languages, with at least one each. If no rows
    qualify, the model predicts `und` for every text.
    """
    spark = docs.sparkSession
    labelled = docs.select("lang", sanitize_text().alias("text")).filter(
        isnotnull("lang") & col("text").rlike(LETTER_PATTERN)
    )
    labelled = labelled.withColumn("draw", xxhash64("text"))
    with ScratchWorkspace(spark) as workspace:
        sample_keys = workspace.store(
            _sample_per_language(
                labelled.select("lang", "draw").distinct(), max_rows_per_language
            )
        )
        max_hashes = dict(sample_keys.groupBy("lang").agg(F.max("draw")).collect())
        languages = sorted(max_hashes)
        if not languages:
            return LanguageModel([], Landmarks([], max_ngram_length), np.zeros((1, 0)))
        language_index = array_position(lit(languages), col("lang")).cast("int") - 1
        hash_cutoff = get(
            lit([str(max_hashes[name]) for name in languages]), language_index
        ).cast("bigint")
        sample = workspace.store(
            labelled.filter(col("draw") <= hash_cutoff)
            .distinct()
            .join(sample_keys, ["lang", "draw"])
            .select("text", "turn", language_index.alias("language"))
            .repartition(min(MAX_PARTIAL_SUMS, spark.sparkContext.defaultParallelism))
        )
        landmarks_per_language = max(1, n_landmarks // len(languages))
        landmarks = _build_landmarks(
            sample.filter(col("turn") <= landmarks_per_language), max_ngram_length
        )
        partial_sums = sample.mapInArrow(
            partial(
                _accumulate_normal_equations,
                WorkerCachedValue(spark, lambda: landmarks),
                len(languages),
            ),
            "sums binary",
        )
        total = sum(np.frombuffer(row.sums) for row in partial_sums.collect())
    return LanguageModel(
        languages, landmarks, _solve_ridge_weights(landmarks, total, ridge)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language, `lang_pred`, and its `score` between 0 and 1.

    Each row is classified independently, using only its full text. Null texts and texts without
    letters get `und` with score 0. Ties go to the language that sorts first. Existing `lang_pred`
    and `score` columns are overwritten; all other columns are preserved.
    """
    cached_model = WorkerCachedValue(docs.sparkSession, lambda: model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return cached_model.get().predict(texts)

    prediction_col = unique_column_name(docs, "prediction")
    return (
        docs.withColumn(prediction_col, predict(sanitize_text()))
        .withColumns(
            {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
        )
        .drop(prediction_col)
    )


def extract_ngram_sets(texts: pa.Array, max_ngram_length: int) -> NgramSets:
    """Return each lowercased text's distinct hashed n-grams of 1 to `max_ngram_length` characters."""
    lowered = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    row_tags = np.arange(len(lowered) + 1, dtype=np.uint32) << NGRAM_HASH_BITS
    char_tags = np.repeat(row_tags[:-1], [len(text) for text in lowered])
    keys = np.zeros(0, np.uint32)
    for start in range(0, len(code_points), BATCH_CHARACTERS):
        window = slice(start, start + BATCH_CHARACTERS + max_ngram_length - 1)
        chars = code_points[window]
        tags = char_tags[window]
        hashes = np.ones(len(chars), np.uint32)
        key_parts = [keys]
        for offset in range(min(max_ngram_length, len(chars))):
            count = len(chars) - offset
            hashes = (hashes[:count] + chars[offset:]) * NGRAM_HASH_MULTIPLIER
            hashes ^= hashes >> 15
            tagged = tags[offset:] | (hashes * NGRAM_HASH_MULTIPLIER) >> (
                32 - NGRAM_HASH_BITS
            )
            key_parts.append(tagged[tags[offset:] == tags[:count]])
        keys = sorted_distinct(np.concatenate(key_parts))
    sizes = np.diff(np.searchsorted(keys, row_tags))
    keys = keys.astype(np.int64)
    return NgramSets(
        keys & ((1 << NGRAM_HASH_BITS) - 1), keys >> NGRAM_HASH_BITS, sizes
    )


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    return slices_by_size(binary_to_numpy(texts)[1], BATCH_CHARACTERS, BATCH_ROWS)


def _sample_per_language(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows per language, with the row number in `turn`.

    Rows are first limited per stratum, with a limit small enough for each task to apply before
    the shuffle. This avoids sending all of a language's rows to a single task.
    """
    stratum = pmod("draw", lit(math.ceil(max_rows / ROWS_PER_STRATUM)))
    for partition_keys, limit in (
        (["lang", stratum], ROWS_PER_STRATUM),
        (["lang"], max_rows),
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy("draw")
        )
        df = df.withColumn("turn", row_number).filter(col("turn") <= limit)
    return df


def _build_landmarks(landmark_docs: DataFrame, max_ngram_length: int) -> Landmarks:
    @arrow_udf("array<int>")
    def hash_ngrams(texts: pa.Array) -> pa.Array:
        ngram_sets = [
            extract_ngram_sets(texts[rows], max_ngram_length)
            for rows in _batch_slices(texts)
        ]
        sizes = np.concatenate([[0], *(batch.sizes for batch in ngram_sets)])
        hashes = np.concatenate([batch.grams for batch in ngram_sets])
        return numpy_to_lists(hashes.astype(np.int32), sizes.cumsum())

    rows = landmark_docs.select(
        "language", "turn", hash_ngrams("text").alias("grams")
    ).toArrow()
    landmark_ngrams = rows.sort_by([("language", "ascending"), ("turn", "ascending")])[
        "grams"
    ]
    return Landmarks(
        [row.values.to_numpy() for row in landmark_ngrams], max_ngram_length
    )


def _accumulate_normal_equations(
    shared: WorkerCachedValue[Landmarks],
    n_languages: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums of K'K and K'Y, for kernel values K and one-hot labels Y."""
    landmarks = shared.get()
    sums = np.zeros((len(landmarks.scale), len(landmarks.scale) + n_languages))
    for batch in batches:
        targets = np.eye(n_languages)[batch["language"].to_numpy()]
        for rows, matrix, columns in landmarks.presence(batch["text"]):
            kernel = matrix @ landmarks.vectors(columns)
            sums += kernel.T @ np.hstack([kernel, targets[rows]])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _solve_ridge_weights(
    landmarks: Landmarks, sums: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve (K'K + ridge * landmark kernel) a = K'Y and return the landmark vectors times a."""
    n_landmarks = len(landmarks.scale)
    n_columns = len(landmarks.holders)
    gram_matrix, targets = np.hsplit(sums.reshape(n_landmarks, -1), [n_landmarks])
    column_blocks = np.array_split(np.arange(n_columns), 1 + n_columns // 8_192)
    landmark_kernel = sum(
        vectors.T @ vectors for vectors in map(landmarks.vectors, column_blocks)
    )
    coefficients = np.linalg.lstsq(gram_matrix + ridge * landmark_kernel, targets)[0]
    return np.concatenate(
        [landmarks.vectors(columns) @ coefficients for columns in column_blocks]
    )
