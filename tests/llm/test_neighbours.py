import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import read_sample_table, with_conflicting_columns
from wardlens.llm import joins, neighbours
from wardlens.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from wardlens.llm.jobs import embedding_neighbours
from wardlens.llm.neighbours import SearchConfig, nearest_neighbours


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def brute_force_neighbours(points, query_id, k):
    distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
    ranked_ids = [
        n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
    ]
    return [
        (query_id, rank, n, distances[n]) for rank, n in enumerate(ranked_ids[:k], 1)
    ]


def recall(actual, points, query_ids):
    ground_truth = {
        row[::2]
        for query in query_ids
        for row in brute_force_neighbours(points, query, 10)
    }
    assert [row[:2] for row in actual] == [
        (query, n) for query in query_ids for n in range(1, 11)
    ]
    for query, _, neighbour, score in actual:
        assert score == pytest.approx(
            math.dist(points[query], points[neighbour]), rel=1e-14
        )
    return len(ground_truth & {row[::2] for row in actual}) / len(ground_truth)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    np.testing.assert_allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / np.sqrt(8)
    )


@pytest.mark.parametrize("dimension, n_bits", [(1, 3), (5, 0), (12, 8)])
def test_probes_start_at_query_bucket_and_cover_all_buckets(dimension, n_bits):
    points = np.random.default_rng(0).normal(size=(20, dimension))
    tables = CrossPolytopeTables(dimension, 3, n_bits)
    probes = tables.probes(points, tables.n_buckets)
    assert (probes[:, :, 0] == tables.buckets(points * 4)).all()
    assert sorted(probes[0].ravel()) == list(range(3 * tables.n_buckets))


def test_recall_on_unnormalized_vectors_with_few_trial_queries(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3_000, 24)) * rng.uniform(0.7, 1.4, (3_000, 1))
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    config = SearchConfig(bucket_size=8, n_trial_queries=40)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter(col("vec_id") % 10 == 0), 10, config
    )
    assert recall(collect_sorted_rows(result_df), points, range(0, 3_000, 10)) >= 0.9


@pytest.mark.parametrize(
    "hot_rows", [joins.HOT_KEY_ROWS, 90], ids=["plain", "hot buckets"]
)
def test_tiles_duplicate_vectors_and_breaks_ties_by_lowest_id(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_rows)
    points = np.random.default_rng(0).normal(size=(300, 8))
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter(col("vec_id") % 6 == 0),
        5,
        SearchConfig(tile_size=16),
    )
    assert collect_sorted_rows(result_df) == [
        row for n in range(0, 300, 6) for row in brute_force_neighbours(points, n, 5)
    ]


def test_retains_tied_candidates_across_hash_tables(spark, monkeypatch):
    points = np.random.default_rng(0).choice([-0.3, 0.1, 0.7], (400, 4))
    monkeypatch.setattr(neighbours, "_probes_needed", lambda *_: 1)
    buckets = CrossPolytopeTables(4, 4, n_bits=6).buckets(points)

    def get_top_candidates(query):
        ranked = brute_force_neighbours(points, query, len(points))
        candidates = [
            row[2:] for row in ranked if (buckets[row[2]] == buckets[query]).any()
        ]
        return [(query, rank, *row) for rank, row in enumerate(candidates[:6], 1)]

    expected = {
        query: rows
        for query in range(80)
        if len(rows := get_top_candidates(query)) == 6
    }
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    queries_df = vectors_df.filter(col("vec_id").isin(*expected))
    result_df = nearest_neighbours(
        vectors_df, queries_df, 6, SearchConfig(n_tables=4, bucket_size=8)
    )
    assert len(expected) > 60
    assert collect_sorted_rows(result_df) == [
        row for rows in expected.values() for row in rows
    ]


def test_ignores_invalid_rows_and_backfills_incomplete_results(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_embedding_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [1.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(
            spark, [*valid_embedding_rows, *enumerate(invalid_embeddings, 10)]
        ),
        "rank",
        "buckets",
    )
    queries_df = vectors_df.filter(~col("vec_id").isin(1, 2))
    result_df = nearest_neighbours(
        vectors_df, queries_df, search=SearchConfig(n_tables=1, recall=0.01)
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 2, 1.0), (0, 2, 1, 2.0)]
    empty_df = make_vectors_df(spark, [])
    assert nearest_neighbours(empty_df, vectors_df).collect() == []
    assert nearest_neighbours(vectors_df, empty_df).collect() == []


def test_report_meets_recall_target(spark, small_dir):
    rows = sorted(
        read_sample_table(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    actual = collect_sorted_rows(embedding_neighbours(spark, small_dir))
    assert recall(actual, points, range(0, len(points), 100)) >= 0.9
