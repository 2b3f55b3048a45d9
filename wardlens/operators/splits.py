"""Deterministic train/test splits and cross-validation folds for stays."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardlens.operators.columns import union_labelled
from wardlens.operators.ordering import with_rank
from wardlens.vocabulary import STAY_KEY

TRAIN, TEST = "train", "test"


def is_training_row() -> Column:
    """Return a predicate that matches rows in the training split."""
    return col("split") == TRAIN


def held_out() -> Column:
    """Return a predicate that matches rows in the test split."""
    return col("split") == TEST


def assign_split(
    stays: DataFrame, test_fraction: float = 0.2, order_by: str = STAY_KEY
) -> DataFrame:
    """Number stays as `stay_no` and put the first `test_fraction`, rounded down, in the test split."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    ratio = Fraction(test_fraction).limit_denominator(100_000)
    ranked = with_rank(stays, "stay_no", [order_by], size="_n")
    is_test = col("stay_no") * ratio.denominator <= col("_n") * ratio.numerator
    return ranked.withColumn("split", when(is_test, TEST).otherwise(TRAIN)).drop("_n")


def count_outcomes(stays: DataFrame) -> tuple[int, int]:
    """Return the survivor count and the death count."""
    return tuple(
        stays.agg(*(count_if(col("death") == label) for label in (0, 1))).first()
    )


def class_weight(n_survivors: int, n_deaths: int) -> Column:
    """Return the class weight: 1 for a survivor and sqrt(n_survivors / n_deaths) for a death."""
    death_weight = (n_survivors / n_deaths) ** 0.5 if n_deaths else 1.0
    return when(col("death") == 1, death_weight).otherwise(1.0)


def with_class_weights(stays: DataFrame) -> DataFrame:
    """Add a class `weight` computed from the training split only. Test stays get null."""
    weight = class_weight(*count_outcomes(stays.filter(is_training_row())))
    return stays.withColumn("weight", when(is_training_row(), weight))


def assign_folds(stays: DataFrame, n_folds: int) -> DataFrame:
    """Assign a 0-based `fold`, stratified by outcome and round-robin by ascending stay id."""
    ranked = with_rank(stays, "fold", [STAY_KEY], group_by=["death"])
    return ranked.withColumn("fold", ((col("fold") - 1) % n_folds).cast("int"))


def check_leakage(checks: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """For each named table and id column, count the ids and rows that overlap between splits."""
    return union_labelled(
        {name: _count_split_overlap(*check) for name, check in checks.items()},
        "check_name",
    )


def _count_split_overlap(df: DataFrame, id_col: str) -> DataFrame:
    id_counts = df.groupBy(id_col).agg(
        count_if(is_training_row()).alias(TRAIN), count_if(held_out()).alias(TEST)
    )
    in_both_splits = (col(TRAIN) > 0) & (col(TEST) > 0)

    def summarise_split(split: str) -> Column:
        return struct(
            lit(split).alias("split"),
            zeroifnull(F.sum(split)).alias("n_rows"),
            count_if(col(split) > 0).alias("n_ids"),
            zeroifnull(F.sum(when(in_both_splits, col(split)))).alias("shared_rows"),
            count_if(in_both_splits).alias("shared_ids"),
        )

    return id_counts.agg(
        array(summarise_split(TRAIN), summarise_split(TEST)).alias("sides")
    ).select(inline("sides"))
