"""Gradient-boosted trees for the log-odds of death, trained with MLlib's `GBTClassifier`.

Features are binned once. The first tree is fitted to the labels and gives the initial prediction.
Each later tree is fitted to the ensemble's pseudo-residuals and scaled by the learning rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from wardlens.operators.columns import text_array
from wardlens.operators.splits import class_weight, count_outcomes, is_training_row
from wardlens.session import choose_partition_count
from wardlens.storage.files import join_path
from wardlens.storage.scratch import (
    enable_checkpoints,
    materialize,
    create_scratch_folder,
)
from wardlens.vocabulary import STAY_KEY

# Cross-validated AUC plateaus by this many trees in cohorts of a few thousand stays.
DEFAULT_TREES = 60

# Minimum stay count and minimum fraction of the training weight per leaf, per unit of penalty.
LEAF_STAYS, LEAF_SHARE = 2, 0.003

# MLlib requires a fraction below 0.5; at 0.5 or above, no node could be split anyway.
LARGEST_LEAF_SHARE = 0.499

# Minimum and maximum number of stays per task.
STAYS_PER_TASK = (10_000, 200_000)

# A fit is a series of short Spark jobs, so independent fits run concurrently to use idle cores.
FITS_AT_ONCE = 20


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a single fit.

    `penalty` approximates L1 regularization, which MLlib lacks. L1 zeroes a leaf whose gradients
    sum to less than the penalty. A stay's gradient is about 0.5, so a leaf needs `2 * penalty`
    stays. L1 also shrinks the remaining leaves. MLlib does not, so overfitting is limited instead
    by a minimum fraction of the training weight per leaf, tuned on training folds.
    """

    max_depth: int = 5
    penalty: int = 15
    row_share: float = 1.0
    feature_share: float = 0.4
    n_trees: int = DEFAULT_TREES
    learning_rate: float = 0.05
    seed: int = 1


class TrainingSet:
    """Stays with `features` and `death`, materialized once for reuse across fits.

    Each level of each tree costs two tasks per partition. When `at_once` concurrent fits saturate
    the cluster, each fit therefore gets only its share of the partitions.
    """

    def __init__(self, train: DataFrame, weighted: bool = True, at_once: int = 1):
        n_survivors, n_deaths = count_outcomes(train)
        self.has_both_outcomes = n_survivors > 0 and n_deaths > 0
        weight = class_weight(n_survivors, n_deaths) if weighted else lit(1.0)
        examples = _with_vectors(
            train.select(STAY_KEY, "features", "death", weight.alias("weight"))
        )
        # Fixed partitioning and order make MLlib's seeded sampling depend only on the training set.
        n_partitions = choose_partition_count(
            train.sparkSession, n_survivors + n_deaths, *STAYS_PER_TASK, at_once
        )
        self.examples = materialize(
            examples.repartition(n_partitions, STAY_KEY).sortWithinPartitions(STAY_KEY)
        )
        enable_checkpoints(train.sparkSession)

    def fit(self, params: BoostingParams) -> GBTClassificationModel | None:
        """Fit a mortality classifier, or return None if either class is missing."""
        if not self.has_both_outcomes:
            return None
        return GBTClassifier(
            labelCol="death",
            weightCol="weight",
            maxIter=params.n_trees,
            stepSize=params.learning_rate,
            maxDepth=params.max_depth,
            minInstancesPerNode=max(1, LEAF_STAYS * params.penalty),
            minWeightFractionPerNode=min(
                LEAF_SHARE * params.penalty, LARGEST_LEAF_SHARE
            ),
            subsamplingRate=params.row_share,
            featureSubsetStrategy=str(float(params.feature_share)),
            seed=params.seed,
        ).fit(self.examples)


def predict(windows: DataFrame, model: GBTClassificationModel | None) -> DataFrame:
    """Replace `features` with `score`, the probability of death (null if `model` is None)."""
    passthrough_cols = windows.drop("features").columns
    if model is None:
        return windows.select(
            *passthrough_cols, lit(None).cast("double").alias("score")
        )
    score = vector_to_array(col("probability"))[1]
    return model.transform(_with_vectors(windows)).select(
        *passthrough_cols, score.alias("score")
    )


def fit_and_score(
    windows: DataFrame, params: BoostingParams, at_once: int = 1
) -> DataFrame:
    """Fit on the training windows and return materialized scores for all windows."""
    windows = materialize(windows)
    training_set = TrainingSet(windows.where(is_training_row()), at_once=at_once)
    return materialize(predict(windows, training_set.fit(params)))


def export_tree_table(
    spark: SparkSession, model: GBTClassificationModel, inputs: Sequence[str]
) -> DataFrame:
    """Convert a fitted model to the `boosted_trees` schema for storage and attribution.

    MLlib exposes node training weights only in the saved model. Its leaf values sum to half the
    log-odds, and it routes a value equal to the threshold to `below`, whereas this schema routes
    it to `above`.
    """
    path = join_path(create_scratch_folder(spark, "trees"), "model")
    model.save(path)

    @pandas_udf("double")
    def next_float_up(thresholds: pd.Series) -> pd.Series:
        return np.nextafter(thresholds, np.inf)

    is_internal = col("leftChild") >= 0
    log_odds = 2 * get(lit(model.treeWeights), "treeID") * col("prediction")
    node = struct(
        get(text_array(inputs), "split.featureIndex").alias("feature"),
        next_float_up(get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        when(is_internal, col("leftChild")).alias("below"),
        when(is_internal, col("rightChild")).alias("above"),
        when(~is_internal, log_odds).alias("leaf"),
        col("impurityStats")[0].alias("cover"),
    )
    return (
        spark.read.parquet(join_path(path, "data"))
        .select("treeID", "nodeData.*")
        .select(col("treeID").cast("bigint").alias("tree_id"), "id", node.alias("node"))
        .groupBy("tree_id")
        .agg(sort_array(collect_list(struct("id", "node")))["node"].alias("nodes"))
    )


def _with_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
