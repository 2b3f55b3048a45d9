"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from wardlens.llm.joins import find_hot_keys
from wardlens.operators.skew import join_lookup
from wardlens.storage.scratch import ScratchWorkspace

EDGE_COLUMNS = "high bigint, low bigint"

# Approximate number of edges each task compacts into star graphs before the first iteration.
EDGES_PER_TASK = 250_000
BATCHES_AT_ONCE = 50


def connected_components(edges: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Label each node `id` with the smallest id in its `component`, ignoring self-loops.

    Each iteration links every node to its grandparent and reattaches its other smaller neighbours
    to its parent (its smallest neighbour). Path lengths halve until only star graphs remain. Each
    task holds a bounded part of the graph, and none holds all edges of a high-degree node.
    """
    # The spanning edges of a group depend on row order, so a retried task could produce different
    # ones. Materialize them before any shuffle.
    input_edges = workspace.store(edges)
    n_tasks = max(1, math.ceil(input_edges.count() / EDGES_PER_TASK))
    edges = workspace.store(
        input_edges.coalesce(n_tasks).mapInArrow(_compact_edges, EDGE_COLUMNS)
    )
    workspace.release(input_edges)
    while True:
        endpoints = edges.select(explode(array("high", "low")).alias("id"), "low")
        nodes = workspace.store(
            endpoints.groupBy("id").agg(
                F.min("low").alias("parent"), count("*").alias("size")
            )
        )
        if nodes.filter((col("parent") < col("id")) & (col("size") > 1)).isEmpty():
            workspace.release(edges)
            return nodes.select("id", col("parent").alias("component"))
        hot_keys = find_hot_keys(nodes, "id")
        joined = edges
        for endpoint in ("high", "low"):
            parents = nodes.select(
                col("id").alias(endpoint), col("parent").alias(f"above_{endpoint}")
            )
            joined = join_lookup(joined, parents, endpoint, hot_keys)
        is_parent_edge = col("low") == col("above_high")
        rewired_edges = joined.select(
            when(is_parent_edge, col("high")).otherwise(col("low")).alias("high"),
            when(is_parent_edge, col("above_low"))
            .otherwise(col("above_high"))
            .alias("low"),
        )
        previous_edges = edges
        edges = workspace.store(rewired_edges.distinct())
        workspace.release(previous_edges, nodes)


def to_star_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest id in its connected component."""
    ids, endpoints = np.unique(np.concatenate([src_ids, dst_ids]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parents != np.arange(len(ids)))
    return pa.record_batch({"high": ids[non_roots], "low": ids[parents[non_roots]]})


def _compact_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in itertools.batched(batches, BATCHES_AT_ONCE):
        yield to_star_edges(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(batch_group).columns
            )
        )
