import random

import numpy as np
import pyarrow as pa

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    read_sample_table,
    with_conflicting_columns,
)
from wardlens.llm.jobs import language_predictions
from wardlens.llm.language import (
    extract_ngram_sets,
    fit_language_model,
    identify_languages,
)

# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {
    "xa": ["abc", "cde", "ea"],
    "xb": ["cba", "edc", "ae"],
    "xc": ["жи", "ло", "語"],
}


def random_language_text(language, n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def char_ngrams(text):
    return {
        text[n : n + size] for size in range(1, 5) for n in range(len(text) - size + 1)
    }


def test_ngrams_are_distinct_and_do_not_cross_text_boundaries():
    texts = ["", "a", "abab", "", "ba語ab", "ab" * 70_000 + "z"]
    assert extract_ngram_sets(pa.array(texts), 4).sizes.tolist() == [
        len(char_ngrams(t)) for t in texts
    ]


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [
        (random_language_text(lang, 3, seed), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    test_texts = [
        f"{random_language_text(lang, 3, 9)} {random_language_text('xa', 1, 9)}"
        for lang in SYLLABLES
    ]

    def compute_kernel(texts):
        ngram_pairs = [
            (char_ngrams(text), char_ngrams(train_text))
            for text in texts
            for train_text, _ in rows
        ]
        similarities = [len(a & b) / np.sqrt(len(a) * len(b)) for a, b in ngram_pairs]
        return np.reshape(similarities, (len(texts), len(rows)))

    gram = compute_kernel([text for text, _ in rows]) + 0.1 * np.eye(len(rows))
    expected_scores = compute_kernel(test_texts) @ np.linalg.solve(
        gram, np.repeat(np.eye(3), 5, axis=0)
    )
    model = fit_language_model(make_labelled_df(spark, rows), ridge=0.1)
    actual = collect_sorted_rows(
        identify_languages(make_documents_df(spark, test_texts), model),
        "lang_pred",
        "score",
    )
    assert [lang for lang, _ in actual] == list(SYLLABLES)
    np.testing.assert_allclose(
        [score for _, score in actual], expected_scores.max(axis=1), atol=1e-8
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, fragmented):
    rows = [
        (random_language_text(lang, 8, seed), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [*rows[:5], (None, "xa"), ("123", "xd"), ("abc", None)]
    train_df = with_conflicting_columns(
        make_labelled_df(spark, rows), "draw", "turn", "language"
    )
    model = fit_language_model(train_df, max_rows_per_language=20, n_landmarks=12)
    padded_text = "1 " * 300_000 + random_language_text("xb", 200, 1)
    texts = [
        None,
        "",
        "12 … 😀",
        random_language_text("xc", 2, 99).upper(),
        padded_text,
        (9, "abccde"),
        (9, "abccde"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "lang_pred", "score", "prediction"
    )
    actual = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score", "prediction"
    )
    assert [row[1] for row in actual] == ["und"] * 3 + ["xc", "xb", "xa", "xa"]
    assert (
        all(0 <= row[2] <= 1 and row[3] == "prediction" for row in actual)
        and actual[0][2] == 0
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    result_df = identify_languages(
        make_documents_df(spark, ["abc"]),
        fit_language_model(make_labelled_df(spark, [])),
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_accuracy_exceeds_95_percent(spark, small_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(small_dir, "documents")
    }
    held_out = [
        row for row in language_predictions(spark, small_dir).collect() if row.held_out
    ]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.95
