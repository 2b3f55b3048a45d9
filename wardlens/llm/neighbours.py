"""Approximate nearest neighbour search using multiprobe cross-polytope LSH and exact reranking.

Each vector is hashed to one bucket per table, and each query probes several. Queries and vectors
are cogrouped by bucket, distances are computed with a matrix product, and only the top candidates
are emitted. Oversized buckets are tiled on both sides, so a task holds at most one tile at a time.

Tables are searched sequentially, so only one shuffled copy of the vectors exists at a time and
later tables emit only the candidates that can improve a query's current results.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wardlens.llm.arrays import lists_to_matrix, concat_ranges, matrix_to_lists
from wardlens.llm.cross_polytope import CrossPolytopeTables
from wardlens.llm.joins import find_hot_keys
from wardlens.operators.skew import join_lookup
from wardlens.session import get_shuffle_partitions, create_small_dataframe
from wardlens.storage.scratch import ScratchWorkspace, materialize

log = logging.getLogger(__name__)

RESULT_COLUMNS = "query_id bigint, rank int, vec_id bigint, score double"
PAIR_COLUMNS = "query_id bigint, vec_id bigint, score double"

NUMBERS_AT_ONCE = 1 << 20


class SearchConfig(NamedTuple):
    """LSH index and search parameters.

    The bucket count is chosen so that each bucket holds about `bucket_size` vectors. The probe
    count is the smallest that reaches `recall` on a sample of at most `n_trial_queries` queries.
    """

    n_tables: int = 8
    bucket_size: int = 512
    recall: float = 0.97
    n_trial_queries: int = 128
    tile_size: int = 2_048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate `k` nearest vectors: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`. The score is the exact Euclidean distance, ranks
    start at 1, and ties go to the smaller id. A query never matches its own id, and gets fewer
    than `k` rows only if there are not enough vectors.

    Rows are skipped if the id is null, or if the vector is null, is all zeros, has a non-finite
    value or does not have the most common dimension. Duplicate ids count once, at their minimum
    distance. Other columns are ignored. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    length = size("embedding").alias("length")
    most_common = (
        vectors.groupBy(length).count().orderBy(desc("count"), "length").first()
    )
    if most_common is None:
        return create_small_dataframe(spark, [], RESULT_COLUMNS)
    dimension, n_vectors = most_common
    vectors, queries = (df.filter(length == dimension) for df in (vectors, queries))
    n_bits = math.ceil(math.log2(max(1, n_vectors / search.bucket_size)))
    tables = CrossPolytopeTables(dimension, search.n_tables, n_bits, search.seed)
    n_probes = _probes_needed(vectors, queries, tables, k, search)
    with ScratchWorkspace(spark) as workspace:
        index = workspace.store(_with_buckets(vectors, tables))
        results = []
        while True:
            hashed_queries = workspace.store(_with_buckets(queries, tables, n_probes))
            top_k = _search_buckets(
                index, hashed_queries, dimension, k, search, workspace
            )
            completed_ids = top_k.filter(col("rank") == k).select("query_id")
            queries = hashed_queries.join(
                completed_ids.toDF("vec_id"), "vec_id", "left_anti"
            ).drop("buckets")
            if n_probes >= tables.n_buckets or queries.isEmpty():
                return materialize(reduce(DataFrame.unionByName, [top_k, *results]))
            results.append(top_k.join(completed_ids, "query_id", "left_semi"))
            n_probes = min(16 * n_probes, tables.n_buckets)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_df = df.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("bigint"), "embedding")


def _with_buckets(
    df: DataFrame, tables: CrossPolytopeTables, n_probes: int | None = None
) -> DataFrame:
    """Add `buckets`: each vector's hash buckets, or the buckets to probe if `n_probes` is set."""
    batch_size = max(1, NUMBERS_AT_ONCE // (2 * tables.padded * (n_probes or 1)))

    @arrow_udf("array<bigint>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        results = []
        for start in range(0, len(embeddings), batch_size):
            batch = lists_to_matrix(
                embeddings[start : start + batch_size], tables.dimension
            ).astype(np.float64)
            bucket_ids = (
                tables.probes(batch, n_probes) if n_probes else tables.buckets(batch)
            )
            results.append(bucket_ids.reshape(len(batch), -1))
        return matrix_to_lists(np.concatenate(results))

    return df.withColumn("buckets", compute_buckets("embedding"))


def _search_buckets(
    index: DataFrame,
    hashed_queries: DataFrame,
    dimension: int,
    k: int,
    search: SearchConfig,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return each query's top `k` vectors across its probed buckets, stored in the workspace."""
    probe_counts, entry_counts = (
        df.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(count("*").alias(name))
        for df, name in ((hashed_queries, "n_visits"), (index, "n_entries"))
    )
    bucket_sizes = workspace.store(
        probe_counts.join(entry_counts, "bucket").withColumn(
            "size", greatest("n_visits", "n_entries")
        )
    )
    hot_buckets = find_hot_keys(bucket_sizes, "bucket")

    def group_by_tile(df: DataFrame, salted_side: str, other_side: str) -> GroupedData:
        n_salts, n_replicas = (
            ceil(col(f"n_{side}") / search.tile_size)
            for side in (salted_side, other_side)
        )
        tile = xxhash64("bucket", "visits", "entries")
        return (
            join_lookup(df, bucket_sizes, "bucket", hot_buckets)
            .withColumn(salted_side, pmod(xxhash64("vec_id"), n_salts))
            .withColumn(other_side, explode(sequence(lit(0), n_replicas - 1)))
            .select(tile.alias("tile"), *df.drop("bucket").columns)
            .repartition(get_shuffle_partitions(df.sparkSession), "tile")
            .groupBy("tile")
        )

    def rerank(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        radii = queries["radius"].fill_null(math.inf).to_numpy()
        return _exact_knn(queries, vectors, dimension, k, radii).drop_columns(
            "embedding"
        )

    top_k = create_small_dataframe(index.sparkSession, [], RESULT_COLUMNS)
    for table_index in range(search.n_tables):
        radii = (
            top_k.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "radius")
        )
        probes = _explode_table_buckets(
            hashed_queries.join(radii, "vec_id", "left"), table_index, search.n_tables
        )
        entries = _explode_table_buckets(index, table_index, search.n_tables)
        pairs = (
            group_by_tile(probes, "visits", "entries")
            .cogroup(group_by_tile(entries, "entries", "visits"))
            .applyInArrow(rerank, PAIR_COLUMNS)
        )
        previous = top_k
        top_k = workspace.store(
            _top_k_per_query(pairs.unionByName(top_k.drop("rank")), k)
        )
        workspace.release(previous)
    return top_k


def _explode_table_buckets(df: DataFrame, table_index: int, n_tables: int) -> DataFrame:
    """Explode one hash table's slice of `buckets` into a row per `bucket`, and drop `buckets`."""
    n_per_table = (size("buckets") / n_tables).cast("int")
    table_buckets = F.slice("buckets", table_index * n_per_table + 1, n_per_table)
    return df.withColumn("bucket", explode(table_buckets)).drop("buckets")


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        pairs.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _exact_knn(
    queries: pa.Table, vectors: pa.Table, dimension: int, k: int, radii: np.ndarray
) -> pa.Table:
    """Return each query's exact `k` nearest neighbours in `vectors`, with their embeddings.

    Vectors that exceed the query's radius by more than the rounding tolerance are pruned.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    left, right = (
        lists_to_matrix(table["embedding"], dimension).astype(np.float64)
        for table in (queries, vectors)
    )
    k = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
    batch_size = max(1, NUMBERS_AT_ONCE // len(vec_ids))
    results = []
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        rows, columns = _find_candidate_pairs(
            left[batch], right, query_ids[batch, None] == vec_ids, k, radii[batch]
        )
        scores = _pair_distances(left, start + rows, right, columns)
        order = np.lexsort((vec_ids[columns], scores, rows))
        top_k = order[concat_ranges(0, np.bincount(rows)) < k]
        results.append((start + rows[top_k], columns[top_k], scores[top_k]))
    rows, columns, scores = map(np.concatenate, zip(*results, strict=True))
    pairs = {"query_id": query_ids[rows], "vec_id": vec_ids[columns], "score": scores}
    return pa.table({**pairs, "embedding": matrix_to_lists(right[columns])})


def _find_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    is_excluded: np.ndarray,
    k: int,
    radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that may be in a row's top `k`, allowing for matrix product rounding."""
    squared_norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    approx_sq_dist = np.where(is_excluded, np.inf, squared_norms - 2 * left @ right.T)
    tolerance = squared_norms * (4 * left.shape[1] * np.finfo(float).eps)
    cutoff = np.minimum(
        np.partition(approx_sq_dist + tolerance, k - 1, axis=1)[:, k - 1],
        np.square(radii),
    )
    return np.nonzero(~(approx_sq_dist - tolerance > cutoff[:, None]) & ~is_excluded)


def _pair_distances(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(rows))
    batch_size = max(1, NUMBERS_AT_ONCE // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.sqrt(
            np.square(left[rows[batch]] - right[columns[batch]]).sum(axis=1)
        )
    return distances


def _probes_needed(
    vectors: DataFrame,
    queries: DataFrame,
    tables: CrossPolytopeTables,
    k: int,
    search: SearchConfig,
) -> int:
    """Estimate the probe count for the target recall, using brute-force kNN on sampled queries."""
    sample = queries.orderBy(xxhash64("vec_id")).limit(search.n_trial_queries).toArrow()
    if not len(sample):
        return 1
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    scan = partial(_scan_knn_batches, sample, tables.dimension, k)
    ground_truth = (
        vectors.mapInArrow(scan, f"{PAIR_COLUMNS}, embedding array<double>")
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    neighbour_buckets = tables.buckets(
        lists_to_matrix(ground_truth["embedding"], tables.dimension)
    )
    query_ids = ground_truth["query_id"].to_numpy()
    query_vectors = lists_to_matrix(sample["embedding"], tables.dimension).astype(
        np.float64
    )
    first_hit_probe = np.full(len(ground_truth), np.inf)
    probe_limit = 16
    while np.isfinite(first_hit_probe).mean() < search.recall:
        probe_limit *= 4
        for query_id, vector in zip(
            sample["vec_id"].to_numpy(), query_vectors, strict=True
        ):
            mask = query_ids == query_id
            hits = (
                neighbour_buckets[mask, :, None]
                == tables.probes(vector[None], probe_limit)
            ).any(axis=1)
            first_hit_probe[mask] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
    n_probes = int(
        np.sort(first_hit_probe)[math.ceil(search.recall * len(ground_truth)) - 1]
    )
    log.info(
        "%d probes per table give a recall of %.3f",
        n_probes,
        (first_hit_probe <= n_probes).mean(),
    )
    return n_probes


def _scan_knn_batches(
    queries: pa.Table, dimension: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unbounded_radii = np.full(len(queries), np.inf)
    for batch in batches:
        yield from _exact_knn(
            queries, pa.table(batch), dimension, k, unbounded_radii
        ).to_batches()
