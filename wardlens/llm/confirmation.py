"""Verify near-duplicate candidates by exact Jaccard similarity of their full shingle sets.

Results are exact within each candidate cluster. A cluster that fits in one block is compared in a
single task. Larger clusters, such as mass near duplicates, are first pruned by two lossless rules:

- A text that shares too few shingles with all other texts combined cannot match any of them.
- Jaccard distance is a metric. With texts bucketed into rings by distance from a central pivot, the
  innermost ring is connected through the pivot, and other matches are at most one ring apart.

The remaining blocks are compared pairwise, across as many tasks as needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlens.llm.arrays import lengths_to_parent_indices
from wardlens.llm.components import EDGE_COLUMNS, to_star_edges
from wardlens.llm.joins import skew_join_groups
from wardlens.llm.shingles import exact_overlaps, hash_shingle_sets
from wardlens.session import get_shuffle_partitions
from wardlens.storage.scratch import ScratchWorkspace

# A text takes one block slot per this many bytes, rounded up.
BYTES_PER_BLOCK_SLOT = 4_096


class JaccardSimilarity(NamedTuple):
    """Match texts whose `width`-word shingles have a Jaccard similarity of at least `percent`."""

    width: int
    percent: int

    def rings(self, texts: pa.ChunkedArray) -> np.ndarray:
        """Bucket pairwise distances: 0 for a match, 1 within twice the match distance, etc."""
        intersection, union = exact_overlaps(texts.combine_chunks(), self.width)
        scaled_difference = 100 * (union - intersection) - 1
        if self.percent == 100:
            return (scaled_difference > 0).astype(np.int64)
        return np.maximum(scaled_difference // ((100 - self.percent) * union), 0)

    def links(self, docs: pa.Table) -> pa.Table:
        """Return spanning edges that connect all matching texts in `docs`."""
        ids = docs["doc_id"].to_numpy()
        left, right = np.nonzero(np.triu(self.rings(docs["text"]) == 0, 1))
        return pa.table(to_star_edges(ids[left], ids[right]))

    def around_pivot(self, block: pa.Table) -> pa.Table:
        """Add each text's distance `ring` relative to the `is_pivot` row, then drop that row."""
        is_pivot = block["is_pivot"].to_numpy()
        docs = block.select(["cluster", "pivot", "doc_id", "text"])
        ring = self.rings(block["text"])[is_pivot.argmax()]
        return docs.append_column("ring", pa.array(ring)).filter(~is_pivot)

    def shingle_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each text into one row per distinct shingle, with the text's shingle count."""
        for batch, hashes, sizes in hash_shingle_sets(batches, self.width):
            doc_indices = lengths_to_parent_indices(sizes)
            rows = batch.select(["cluster", "doc_id", "variant"]).take(doc_indices)
            rows = rows.append_column("n_shingles", pa.array(sizes[doc_indices]))
            yield rows.append_column("shingle", pa.array(hashes.view(np.int64)))


def find_verified_edges(
    members: DataFrame,
    similarity: JaccardSimilarity,
    block_size: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return spanning edges that connect all matching texts within each cluster.

    `members` must be a materialized table with `cluster`, `doc_id` and `text` columns.
    """
    clusters = workspace.store(
        members.groupBy("cluster").agg(*_group_size_aggregates(block_size))
    )
    small_cluster_docs = skew_join_groups(
        members, clusters.filter(col("n_blocks") == 1), "cluster"
    )
    small_cluster_edges = _apply_per_group(
        small_cluster_docs, ["cluster"], similarity.links, EDGE_COLUMNS
    )
    large_clusters = clusters.filter(col("n_blocks") > 1)
    if large_clusters.isEmpty():
        return small_cluster_edges
    large_cluster_docs = skew_join_groups(
        members, large_clusters, "cluster"
    ).withColumn("variant", F.hash("text"))
    candidates = workspace.store(
        _prune_unmatchable_texts(large_cluster_docs, similarity, workspace)
    )
    docs_with_rings = workspace.store(
        _assign_pivot_rings(candidates, similarity, block_size, workspace)
    )
    pivot_edges = (
        docs_with_rings.filter(col("ring") == 0)
        .select("doc_id", "pivot")
        .toDF("high", "low")
    )
    block_pair_edges = _apply_per_group(
        _replicate_to_block_pairs(docs_with_rings, block_size, workspace),
        ["cluster", "tile"],
        similarity.links,
        EDGE_COLUMNS,
    )
    return small_cluster_edges.unionByName(pivot_edges).unionByName(block_pair_edges)


def _group_size_aggregates(block_size: int) -> tuple[Column, Column]:
    n_slots = F.sum(ceil(octet_length("text") / BYTES_PER_BLOCK_SLOT))
    n_blocks = least(ceil(n_slots / block_size), ceil(count("*") / 2))
    return count("*").alias("size"), n_blocks.alias("n_blocks")


def _apply_per_group(df: DataFrame, keys: list[str], func, schema: str) -> DataFrame:
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def _prune_unmatchable_texts(
    docs: DataFrame, similarity: JaccardSimilarity, workspace: ScratchWorkspace
) -> DataFrame:
    """Drop texts whose upper bound on Jaccard similarity is below the threshold.

    The bound assumes the smallest possible match containing all of the text's non-unique shingles.
    """
    shingles = docs.mapInArrow(
        lambda batches: similarity.shingle_rows(batches),
        "cluster bigint, doc_id bigint, variant int, n_shingles bigint, shingle bigint",
    )
    doc_keys = ["doc_id", "variant"]
    min_shingles = F.min("n_shingles").alias("n_shingles")
    doc_keys_if_unique = (
        when(count("*") == 1, F.min(name)).alias(name) for name in doc_keys
    )
    unique_shingle_counts = workspace.store(
        shingles.groupBy("cluster", "shingle")
        .agg(min_shingles, *doc_keys_if_unique)
        .groupBy("cluster", *doc_keys)
        .agg(min_shingles, count("*").alias("n_own"))
    )
    clusters = workspace.store(
        unique_shingle_counts.groupBy("cluster").agg(
            F.min("n_shingles").alias("fewest"), count("*").alias("size")
        )
    )
    max_intersection = col("n_shingles") - col("n_own")
    min_union = col("n_own") + greatest("fewest", max_intersection)
    unmatchable_docs = skew_join_groups(
        unique_shingle_counts, clusters, "cluster"
    ).filter(100 * max_intersection < similarity.percent * min_union)
    return docs.join(unmatchable_docs, doc_keys, "left_anti").drop("size", "n_blocks")


def _assign_pivot_rings(
    candidates: DataFrame,
    similarity: JaccardSimilarity,
    block_size: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    most_central = F.max(struct("centrality", "doc_id", "text"))
    pivots = workspace.store(
        candidates.groupBy("cluster").agg(
            *_group_size_aggregates(block_size),
            most_central["doc_id"].alias("pivot"),
            most_central["text"].alias("text"),
        )
    )
    blocks = skew_join_groups(candidates, pivots.drop("text"), "cluster").withColumns(
        {"block": pmod(xxhash64("doc_id"), "n_blocks"), "is_pivot": lit(False)}
    )
    replicated_pivots = pivots.withColumn(
        "block", explode(_index_sequence("n_blocks"))
    ).withColumns({"doc_id": col("pivot"), "is_pivot": lit(True)})
    return _apply_per_group(
        blocks.select(replicated_pivots.columns).unionByName(replicated_pivots),
        ["cluster", "block"],
        similarity.around_pivot,
        "cluster bigint, pivot bigint, doc_id bigint, text binary, ring bigint",
    )


def _replicate_to_block_pairs(
    docs_with_rings: DataFrame, block_size: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Replicate each text to every block pair (`tile`) in which it must be compared."""
    layouts = workspace.store(
        docs_with_rings.groupBy("cluster", "ring")
        .agg(*_group_size_aggregates(block_size))
        .groupBy("cluster")
        .agg(
            F.sum("size").alias("size"),
            map_from_entries(collect_list(struct("ring", "n_blocks"))).alias(
                "n_blocks"
            ),
        )
    )
    ring = col("ring")
    other_ring = col("other_ring")
    block_key = array(ring, pmod(xxhash64("doc_id"), col("n_blocks")[ring]))
    other_block_key = array(other_ring, "other_block")
    return (
        skew_join_groups(docs_with_rings, layouts, "cluster")
        .select("*", explode("n_blocks").alias("other_ring", "n_others"))
        .filter((F.abs(ring - other_ring) <= 1) & (ring + other_ring > 0))
        .withColumn("other_block", explode(_index_sequence("n_others")))
        .select(
            "cluster",
            sort_array(array(block_key, other_block_key)).alias("tile"),
            "doc_id",
            "text",
        )
    )


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)
