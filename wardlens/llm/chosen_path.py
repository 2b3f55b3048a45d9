"""Set similarity candidate search with chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

All sets start at the root of each tree. A node randomly samples MinHash signature positions and,
for each position, partitions its sets into children by the token there. With 1 / threshold
positions on average, a pair at the threshold shares one child in expectation, while less similar
pairs tend to be separated. A small enough node becomes a leaf, whose sets are compared pairwise.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from wardlens.llm.arrays import (
    lists_to_matrix,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slices_by_size,
)
from wardlens.llm.components import EDGE_COLUMNS, to_star_edges
from wardlens.llm.joins import skew_join_groups
from wardlens.llm.shingles import N_HASHES
from wardlens.storage.scratch import ScratchWorkspace

# Counting the sets in each node requires a shuffle, so it is only done at every second level.
LEVELS_PER_COUNT = 2
TREE_DEPTH = 6

PAIRS_PER_BATCH = 1 << 16


def plan_search(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of trees and the minimum token matches for a candidate pair in a leaf.

    With these, a pair exactly at the threshold is found with probability `recall` even if it must
    share a node down to the maximum depth. Most pairs reach a leaf much earlier.
    """
    match_counts = np.arange(N_HASHES + 1)
    binomial_coeffs = np.array(
        [float(math.comb(N_HASHES, count)) for count in match_counts]
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (N_HASHES - match_counts)
    )
    min_matches = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 100))
    min_positions, p_extra = divmod(1 / threshold, 1)
    p_found = (match_counts >= min_matches).astype(float)
    for _ in range(TREE_DEPTH):
        p_miss = 1 - p_found * match_counts / N_HASHES
        p_found = 1 - p_miss**min_positions * (1 - p_extra + p_extra * p_miss)
    return (
        next(
            n
            for n in itertools.count(1)
            if match_pmf @ (1 - p_found) ** n <= 1 - recall
        ),
        min_matches,
    )


def find_candidate_edges(
    signatures: DataFrame,
    threshold: float,
    recall: float,
    max_leaf_size: int,
    workspace: ScratchWorkspace,
) -> tuple[DataFrame, DataFrame]:
    """Find candidate edges between potentially similar sets, given by `doc_id` and `signature`.

    The edges span the matches found in the leaves without listing every pair. A node that is still
    oversized at the maximum depth holds many near-duplicates, so all its sets are connected as
    candidates. The second DataFrame gives each of these sets a `centrality`: the total size of the
    oversized nodes that contain it.
    """
    n_trees, min_matches = plan_search(threshold, recall)
    roots = sequence(lit(1).cast("bigint"), lit(n_trees))
    frontier = signatures.withColumn("nodes", roots)
    leaves = []
    for _ in range(TREE_DEPTH // LEVELS_PER_COUNT):
        paths = frontier.select("doc_id", "signature", explode("nodes").alias("node"))
        for _ in range(LEVELS_PER_COUNT):
            paths = _extend_paths(paths, threshold)
        paths = paths.select("doc_id", "node")
        node_stats = workspace.store(
            paths.groupBy("node")
            .agg(F.count("*").alias("size"), F.min("doc_id").alias("first"))
            .filter(col("size") > 1)
        )
        assignments = workspace.store(skew_join_groups(paths, node_stats, "node"))
        leaves.append(assignments.filter(col("size") <= max_leaf_size))
        oversized = assignments.filter(col("size") > max_leaf_size)
        if oversized.isEmpty():
            break
        frontier = oversized.groupBy("doc_id").agg(collect_set("node").alias("nodes"))
        frontier = frontier.join(signatures, "doc_id")
    leaf_edges = (
        reduce(DataFrame.unionByName, leaves)
        .groupBy("node")
        .agg(sort_array(collect_set("doc_id")).alias("ids"))
        .select("ids")
        .distinct()
        .select(xxhash64("ids").alias("leaf"), explode("ids").alias("doc_id"))
        .join(signatures, "doc_id")
        .groupBy("leaf")
        .agg(collect_list(struct("doc_id", "signature")).alias("members"))
        .mapInArrow(partial(_compare_leaves, min_matches), EDGE_COLUMNS)
    )
    oversized_node_edges = oversized.select(
        col("doc_id").alias("high"), col("first").alias("low")
    )
    centrality = oversized.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
    return leaf_edges.unionByName(oversized_node_edges), centrality


def _extend_paths(paths: DataFrame, threshold: float) -> DataFrame:
    """Extend every path by one level. A node's hash determines which positions it samples."""
    uniform_sample = pmod(xxhash64("node"), lit(1 << 20)) / (1 << 20)
    choices = sequence(lit(1), floor(uniform_sample + 1 / threshold))
    choice_hash = xxhash64("node", "choice")
    token = col("signature")[pmod(choice_hash, lit(N_HASHES)).cast("int")]
    return paths.withColumn("choice", explode(choices)).select(
        "doc_id", "signature", xxhash64(choice_hash, token).alias("node")
    )


def _compare_leaves(
    fewest_equal: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaf_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for row_slice in slices_by_size(
            lengths_to_offsets(leaf_sizes * leaf_sizes), PAIRS_PER_BATCH
        ):
            members = batch["members"][row_slice].flatten()
            doc_ids = members.field("doc_id").to_numpy()
            signatures = lists_to_matrix(members.field("signature"), N_HASHES)
            n_preceding = concat_ranges(0, leaf_sizes[row_slice])
            left = lengths_to_parent_indices(n_preceding)
            right = concat_ranges(np.arange(len(doc_ids)) - n_preceding, n_preceding)
            is_candidate = (signatures[left] == signatures[right]).sum(
                axis=1
            ) >= fewest_equal
            yield to_star_edges(
                doc_ids[left[is_candidate]], doc_ids[right[is_candidate]]
            )
