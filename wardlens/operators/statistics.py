"""Feature distributions and correlations.

Measurement values repeat heavily, so a wide table is first aggregated in one pass to a count `n`
per `feature` and `value`. Later steps operate on these value counts, and the tables broadcast to
join with them have one row per feature.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    floor,
    isnotnull,
    percentile_approx,
    posexplode,
    signum,
    sqrt,
    try_divide,
    when,
)

from wardlens.functions.numbers import equal_width_bin, pearson
from wardlens.operators.columns import columns_of_type, explode_features, feature_vector
from wardlens.operators.ordering import with_running_totals
from wardlens.session import create_small_dataframe
from wardlens.storage.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def measured_columns(df: DataFrame) -> list[str]:
    """Return the names of the int and double columns. This excludes ids, which are bigint."""
    return columns_of_type(df, "int", "double")


def count_values(
    df: DataFrame, features: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each non-null value, per feature and `group_by` combination."""
    exploded = explode_features(df, features, group_by, value=feature_vector(features))
    values = exploded.filter(isnotnull("value"))
    return values.groupBy(*group_by, "feature", "value").agg(count("*").alias("n"))


def compute_moments(
    value_counts: DataFrame, by: Sequence[str] = ("feature",)
) -> DataFrame:
    """Compute each feature's count, mean, sample stddev and range, in two passes for precision."""
    value, n = col("value"), col("n")
    means = value_counts.groupBy(*by).agg((F.sum(n * value) / F.sum(n)).alias("mean"))
    sum_of_squares = F.sum(n * F.pow(value - col("mean"), 2))
    counts_with_means = value_counts.join(broadcast(means), list(by))
    return counts_with_means.groupBy(*by).agg(
        F.sum(n).alias("n"),
        F.max("mean").alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("sd"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def exact_quantiles(
    value_counts: DataFrame,
    value_col: str,
    by: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute interpolated quantiles per group from distinct non-null values and their counts `n`.

    Spark's `percentile` holds all of a group's distinct values in one task. This function ranks
    them across the cluster instead, and looks up each quantile by position.
    """

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (col("n_total") - 1)
        lower = F.max(when(col("n_before") <= floor(position), col(value_col)))
        upper = F.max(when(col("n_before") <= ceil(position), col(value_col)))
        return lower + F.max(position % 1) * (upper - lower)

    ranked = with_running_totals(value_counts, ["n"], [value_col], by)
    return ranked.groupBy(*by).agg(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )


def approximate_quartiles(
    df: DataFrame, value_col: str, group_by: Sequence[str], accuracy: int = 5_000
) -> DataFrame:
    """Compute approximate quartiles and the exact count, mean and range in one pass.

    The relative rank error of the quartiles is at most 1/`accuracy`.
    """
    quartiles = percentile_approx(value_col, list(QUARTILES.values()), accuracy)
    summary = df.groupBy(*group_by).agg(
        count(value_col).alias("n"),
        avg(value_col).alias("mean"),
        F.min(value_col).alias("min_value"),
        *(quartiles[position].alias(name) for position, name in enumerate(QUARTILES)),
        F.max(value_col).alias("max_value"),
    )
    return summary.filter(col("n") > 0)


def describe(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's count, moments, range, exact quartiles and `is_continuous` flag."""
    value_counts = materialize(count_values(df, features))
    is_binary = _spans_zero_to_one(col("min_value"), col("max_value"))
    return (
        create_small_dataframe(df.sparkSession, zip(features), "feature string")
        .join(broadcast(compute_moments(value_counts)), "feature", "left")
        .join(
            broadcast(exact_quantiles(value_counts, "value", ["feature"])),
            "feature",
            "left",
        )
        .select("feature", "n", "mean", "sd", "min_value", *QUARTILES, "max_value")
        .fillna(0, ["n"])
        .withColumn("is_continuous", (col("n") > 0) & ~is_binary)
    )


def trim_outliers(
    value_counts: DataFrame, max_z_score: float, by: Sequence[str] = ("feature",)
) -> DataFrame:
    """Keep continuous feature values within `max_z_score` sample standard deviations of the mean.

    Drops binary features and those with a single observation, whose standard deviation is
    undefined. `value_counts` is read several times, so it should be materialized.
    """
    lo, hi = col("min_value"), col("max_value")
    is_continuous = (col("n") > 1) & ~_spans_zero_to_one(lo, hi)
    moments = compute_moments(value_counts, by).filter(is_continuous).drop("n")
    is_inlier = F.abs(col("value") - col("mean")) <= max_z_score * col("sd")
    inliers = value_counts.join(broadcast(moments), list(by)).filter(
        (lo == hi) | is_inlier
    )
    return inliers.select(value_counts.columns)


def with_bins(
    values: DataFrame, n_bins: int, by: Sequence[str] = ("feature",)
) -> DataFrame:
    """Add each feature's range (`lo`, `hi`) and each value's equal-width `bin` in that range."""
    ranges = values.groupBy(*by).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    return values.join(broadcast(ranges), list(by)).withColumn(
        "bin", equal_width_bin(col("value"), col("lo"), col("hi"), n_bins)
    )


def compute_histograms(
    value_counts: DataFrame, n_bins: int, by: Sequence[str] = ("feature",)
) -> DataFrame:
    """Compute a histogram per feature and outcome, using the same bin edges for both outcomes."""
    binned = with_bins(value_counts, n_bins, by)
    return binned.groupBy(*by, "death", "bin", "lo", "hi").agg(F.sum("n").alias("n"))


def drop_binary_features(binned: DataFrame) -> DataFrame:
    """Drop features with a minimum of exactly 0 and a maximum of exactly 1."""
    return binned.filter(~_spans_zero_to_one(col("lo"), col("hi")))


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation matrix of `features` using pairwise complete observations."""
    exploded = df.select(feature_vector(features).alias("vector")).select(
        "vector", posexplode("vector").alias("first", "x")
    )
    vector_tail = F.slice("vector", col("first") + 1, len(features))
    upper_triangle = (
        exploded.select("first", "x", posexplode(vector_tail).alias("distance", "y"))
        .dropna()
        .groupBy("first", "distance")
        .agg(pearson(col("x"), col("y")).alias("correlation"))
    )
    feature_pairs = create_small_dataframe(
        df.sparkSession,
        [
            (a, b, min(i, j), abs(i - j))
            for (i, a), (j, b) in product(enumerate(features), repeat=2)
        ],
        "feature_a string, feature_b string, first int, distance int",
    )
    # Floating-point error can leave a perfect correlation slightly above or below 1.
    r = col("correlation")
    clamped = when((col("distance") == 0) | (F.abs(r) > 1), signum(r)).otherwise(r)
    return feature_pairs.join(
        broadcast(upper_triangle), ["first", "distance"], "left"
    ).select("feature_a", "feature_b", clamped.alias("correlation"))


def trend_outcomes(windows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute death rates by feature and direction of change between a window's last two days."""
    n_features = len(features)
    changes = explode_features(
        windows,
        features,
        ["death"],
        before=F.slice("features", -2 * n_features, n_features),
        after=F.slice("features", -n_features, n_features),
    )
    direction = when(col("after") < col("before"), "fell").otherwise("rose")
    return (
        changes.filter(col("after") != col("before"))
        .groupBy("feature", direction.alias("direction"))
        .agg(
            count("*").alias("n_stays"),
            F.sum("death").alias("deaths"),
            avg("death").alias("death_rate"),
        )
    )


def _spans_zero_to_one(lo: Column, hi: Column) -> Column:
    return (lo == 0) & (hi == 1)
