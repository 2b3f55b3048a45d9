import random

import numpy as np
from pyspark.sql.functions import col

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from wardlens.llm.factorization import FactorizationMachine, TrainingConfig
from wardlens.llm.jobs import toxicity_scores
from wardlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABEL_COLUMNS = "doc_id bigint, toxic int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    examples = rng.random((6, 4))
    labels = np.array([0, 1] * 3)
    model = FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 4, (4, 3))))

    def log_loss():
        scores = model.predict(examples)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param, gradient in zip(model, model.gradient(examples, labels)):
        for index in np.ndindex(param.shape):
            base_loss = log_loss()
            param[index] += 1e-7
            assert abs((log_loss() - base_loss) / 1e-7 - gradient[index]) < 1e-5
            param[index] -= 1e-7


def test_learns_pairwise_interactions_that_linear_model_misses(spark):
    # Synthetic XOR data: each of two fake slurs is toxic only with one of the two group names.
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(900)]
    filler = random_text(40, 0).split()
    texts = [
        " ".join(
            [("blorg", "snarp")[slur], *rng.sample(filler, 6), ("zibs", "wugs")[group]]
        )
        for slur, group in pairs
    ]
    true_labels = np.array([slur == group for slur, group in pairs], int)
    docs = make_documents_df(spark, texts)
    train_labels = spark.createDataFrame(
        list(enumerate(true_labels[:600].tolist())), LABEL_COLUMNS
    )

    def held_out_accuracy(n_factors):
        model = fit_toxicity(
            docs, train_labels, schedule=TrainingConfig(n_factors=n_factors)
        )
        predictions = collect_sorted_rows(
            score_toxicity(docs, model), "doc_id", "predicted"
        )
        return (np.array(predictions)[600:, 1] == true_labels[600:]).mean()

    assert held_out_accuracy(0) < 0.65 and held_out_accuracy(8) > 0.97


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark):
    # "blorg" is a synthetic toxic term.
    texts = [random_text(20, n) + " blorg" * (n % 2) for n in range(200)]
    label_rows = [
        *((n, n % 2) for n in range(200)),
        (1, 0),
        (2, None),
        (None, 1),
        (9_999, 1),
        (200, 0),
    ]
    long_text = random_text(100_000, -1)
    edge_cases = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " BLORG!" * 2_000,
        (500, "blorgs"),
        (500, "blorgs"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts + edge_cases), "score", "predicted", "toxic"
    )
    model = fit_toxicity(
        docs, spark.createDataFrame(label_rows, LABEL_COLUMNS), max_rows_per_class=90
    )
    actual = collect_sorted_rows(
        score_toxicity(docs, model), "doc_id", "score", "predicted"
    )[200:]
    assert all(0 <= score <= 1 for _, score, _ in actual)
    assert [row[2] for row in actual[:-2]] == [0] * len(EDGE_CASE_TEXTS) + [0, 1]
    assert actual[-1] == actual[-2] and actual[-1][1] > 10 * actual[0][1]
    assert set(collect_sorted_rows(drop_toxic(docs, model), "score")) == {("score",)}


def test_model_fitted_without_labels_returns_neutral_scores(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_COLUMNS)
    )
    assert (
        collect_sorted_rows(
            score_toxicity(make_documents_df(spark, ["a", None]), model), "score"
        )
        == [(0.5,)] * 2
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(large_dir, "labels")
    }
    report = toxicity_scores(spark, large_dir).filter(col("held_out")).collect()
    pairs = np.array(
        [
            (true_labels[row.doc_id], row.predicted)
            for row in report
            if row.doc_id in true_labels
        ]
    )
    assert pairs[pairs[:, 0] == 1, 1].mean() >= 0.9
    assert pairs[pairs[:, 0] == 0, 1].mean() <= 0.01
