"""Load and apply a saved tree ensemble whose leaf values sum to the log-odds of death."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from wardlens.functions.numbers import sigmoid
from wardlens.models.batches import broadcast_model, with_computed_columns
from wardlens.operators.sequences import DISCHARGE, flatten_windows, window_input_names

# Ensembles are broadcast to every executor. This is twice 1,000 full depth-9 trees, about 100 MB.
MAX_NODES = 2_000_000

LEAF = -1

# Window anchor and length to use when a tree table does not specify them.
DEFAULT_WINDOW = (DISCHARGE, 2)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """The nodes of all trees as parallel arrays. A leaf has no feature and is its own child."""

    inputs: tuple[str, ...]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    leaf: np.ndarray
    cover: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's log-odds, traversing all trees for all rows one level at a time."""
        nodes = np.tile(self.roots, (len(rows), 1))
        while ((split_features := self.feature[nodes]) != LEAF).any():
            is_below = (
                np.take_along_axis(rows, split_features, axis=1) < self.threshold[nodes]
            )
            nodes = np.where(is_below, self.below[nodes], self.above[nodes])
        return self.leaf[nodes].sum(axis=1)


class WindowTrees(NamedTuple):
    """An ensemble and its training window, whose anchor cannot be inferred from input names."""

    anchor: str
    n_days: int
    ensemble: TreeEnsemble

    def windows(self, steps: DataFrame) -> DataFrame:
        """Build the model inputs for each stay that is long enough to fill the window."""
        return flatten_windows(steps, self.n_days, self.anchor)

    def require_window(self, anchor: str | None, n_days: int | None) -> WindowTrees:
        """Return self, or raise ValueError if a given anchor or length differs from the model's."""
        if anchor not in (None, self.anchor) or n_days not in (None, self.n_days):
            raise ValueError(
                f"The model reads {self.n_days} days from {self.anchor}, no other window"
            )
        return self


def with_window(df: DataFrame, anchor: str, n_days: int) -> DataFrame:
    """Add the window's `anchor` and `n_days` columns to a tree table or its results."""
    return df.withColumns({"anchor": lit(anchor), "n_days": lit(n_days)})


def load_window_trees(trees: DataFrame, features: Sequence[str]) -> WindowTrees:
    """Load an ensemble over `features`, using the tree table's stored window or the default."""
    stored_window = (
        trees.select("anchor", "n_days").first() if "anchor" in trees.columns else None
    )
    anchor, n_days = stored_window or DEFAULT_WINDOW
    return WindowTrees(
        anchor, n_days, load_ensemble(trees, window_input_names(features, n_days))
    )


def load_ensemble(trees: DataFrame, inputs: Sequence[str]) -> TreeEnsemble:
    """Load a tree table, mapping its features to indices in `inputs`; raise if any is missing."""
    exploded = trees.select("tree_id", posexplode("nodes").alias("position", "node"))
    nodes = (
        exploded.select("tree_id", "position", "node.*").limit(MAX_NODES + 1).toArrow()
    )
    if len(nodes) > MAX_NODES:
        raise ValueError(f"The ensemble has more than {MAX_NODES} nodes")
    missing = set(nodes["feature"].drop_null().unique().to_pylist()) - set(inputs)
    if missing:
        raise ValueError(
            f"The model needs inputs that are missing: {', '.join(sorted(missing))}"
        )

    nodes = nodes.sort_by([("tree_id", "ascending"), ("position", "ascending")])
    position = nodes["position"].to_numpy()
    root_index = np.arange(len(nodes)) - position
    return TreeEnsemble(
        inputs=tuple(inputs),
        roots=np.flatnonzero(position == 0),
        feature=pc.index_in(nodes["feature"], pa.array(inputs))
        .fill_null(LEAF)
        .to_numpy(),
        threshold=nodes["threshold"].to_numpy(),
        below=root_index + pc.coalesce(nodes["below"], nodes["position"]).to_numpy(),
        above=root_index + pc.coalesce(nodes["above"], nodes["position"]).to_numpy(),
        leaf=nodes["leaf"].to_numpy(),
        cover=nodes["cover"].to_numpy(),
    )


def score_with_trees(windows: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Add each row's log-odds (`margin`) and probability of death (`score`)."""
    model_broadcast = broadcast_model(windows.sparkSession, ensemble)
    scored = with_computed_columns(
        windows, lambda rows: [model_broadcast.value.margins(rows)], "margin double"
    )
    return scored.withColumn("score", sigmoid(col("margin")))
