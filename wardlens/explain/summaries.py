"""Model-agnostic summary tables for standard attribution plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    get,
    inline,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardlens.functions.numbers import pearson
from wardlens.operators.columns import explode_features
from wardlens.operators.statistics import QUARTILES, exact_quantiles, with_bins

VALUE_BINS = 10

# Round importances to this many decimals so that floating-point error does not break ties.
IMPORTANCE_DECIMALS = 9

# Attribution ranges and strength differences below this are treated as floating-point noise.
NEGLIGIBLE_THRESHOLD = 1e-6


def explode_attributions(
    explained: DataFrame, feature_names: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode to one row per input row and feature, with `value`, `phi` and `base` columns.

    Extra `phi` entries with no matching feature, such as the history term, have a null value.
    """
    exploded = explode_features(
        explained, feature_names, [*keep_cols, "base"], value="features", phi="phi"
    )
    return exploded.select(*keep_cols, "feature", "value", "phi", "base")


def mean_attributions(
    attributions: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's mean value, mean attribution and mean absolute attribution."""
    return attributions.groupBy(*group_by, "feature").agg(
        count("*").alias("n"),
        avg("value").alias("mean_value"),
        F.max("base").alias("base"),
        avg("phi").alias("mean_phi"),
        avg(F.abs("phi")).alias("mean_abs_phi"),
    )


def rank_features(attributions: DataFrame, top: int) -> DataFrame:
    """Return the `top` features by mean absolute attribution, breaking ties by name."""
    sort_keys = [F.round("mean_abs_phi", IMPORTANCE_DECIMALS).desc(), "feature"]
    top_features = mean_attributions(attributions).orderBy(*sort_keys).limit(top)
    rank = row_number().over(Window.orderBy(*sort_keys))
    return top_features.select(
        "feature", rank.alias("importance_rank"), "mean_abs_phi", "n"
    )


def attribution_distribution_by_value(
    attributions: DataFrame, group_by: Sequence[str] = ("feature",)
) -> DataFrame:
    """Summarise each feature's attribution distribution over equal-width bins of its value.

    `attributions` is read several times, so it should be materialized.
    """
    binned = with_bins(attributions, VALUE_BINS, group_by)
    bin_keys = [*group_by, "bin"]
    means = binned.groupBy(*bin_keys).agg(
        count("*").alias("n"),
        avg("value").alias("mean_value"),
        avg("phi").alias("phi_mean"),
    )
    quantiles = {
        f"phi_{name}": p for name, p in {"min": 0.0, **QUARTILES, "max": 1.0}.items()
    }
    phi_counts = binned.groupBy(*bin_keys, "phi").agg(count("*").alias("n"))
    return means.join(exact_quantiles(phi_counts, "phi", bin_keys, quantiles), bin_keys)


def feature_dependence(
    explained: DataFrame,
    feature_names: Sequence[str],
    pairs: Sequence[tuple[str, str | None]],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each selected feature's value and attribution, and its partner's value, if any."""
    unknown = {name for pair in pairs for name in pair} - {None, *feature_names}
    if unknown:
        raise ValueError(f"Unknown features: {', '.join(sorted(unknown))}")
    feature_index = {name: index for index, name in enumerate(feature_names)}
    points = (
        struct(
            lit(feature).alias("feature"),
            lit(partner).cast("string").alias("partner"),
            col("features")[feature_index[feature]].alias("value"),
            col("phi")[feature_index[feature]].alias("phi"),
            get("features", lit(feature_index.get(partner)).cast("int")).alias(
                "partner_value"
            ),
        )
        for feature, partner in pairs
    )
    return explained.select(*keep_cols, inline(array(*points)))


def find_strongest_interactions(
    explained: DataFrame, feature_names: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Find, for each feature, the partner that best explains the variation in its attributions.

    Variation within a bin of the feature's own value is attributed to other features.
    A partner's strength is its absolute correlation with the attribution, summed over the bins.
    `explained` is read twice, so it should be materialized.
    """
    keys = [*group_by, "feature"]
    attributions = explode_features(
        explained, feature_names, [*group_by, "features"], value="features", phi="phi"
    )
    binned = with_bins(attributions, VALUE_BINS, keys)
    feature_pairs = explode_features(
        binned, feature_names, [*keys, "bin", "phi"], "partner", other="features"
    )
    is_measurable = (count("*") >= 3) & (
        F.max("phi") - F.min("phi") >= NEGLIGIBLE_THRESHOLD
    )
    strengths = (
        feature_pairs.filter(col("partner") != col("feature"))
        .groupBy(*keys, "partner", "bin")
        .agg(
            when(is_measurable, F.abs(pearson(col("phi"), col("other")))).alias(
                "strength"
            )
        )
        .groupBy(*keys, "partner")
        .agg(zeroifnull(F.sum("strength")).alias("strength"))
    )
    max_strength = F.max("strength")
    return (
        strengths.withColumn("_largest", max_strength.over(Window.partitionBy(*keys)))
        .filter(col("strength") >= col("_largest") - NEGLIGIBLE_THRESHOLD)
        .groupBy(*keys)
        .agg(
            when(max_strength >= NEGLIGIBLE_THRESHOLD, F.min("partner")).alias(
                "partner"
            ),
            when(max_strength >= NEGLIGIBLE_THRESHOLD, max_strength)
            .otherwise(0.0)
            .alias("strength"),
        )
    )


def summarise_interactions(interactions: DataFrame) -> DataFrame:
    """Summarise the magnitude and range of each main effect and pairwise interaction."""
    is_main_effect = (col("feature_a") == col("feature_b")).alias("is_main_effect")
    return interactions.groupBy("feature_a", "feature_b").agg(
        is_main_effect,
        avg(F.abs("phi")).alias("mean_abs_phi"),
        avg("phi").alias("mean_phi"),
        F.min("phi").alias("min_phi"),
        F.max("phi").alias("max_phi"),
    )


def with_cumulative_attributions(
    attributions: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Rank each explained row's attributions by magnitude and add a running total from `base`."""
    magnitude_window = Window.partitionBy(*row_key).orderBy(
        F.abs("phi").desc(), "feature"
    )
    return attributions.withColumns(
        {
            "push_rank": row_number().over(magnitude_window),
            "running_total": col("base") + F.sum("phi").over(magnitude_window),
        }
    )


def compare_feature_reliance(attributions: DataFrame) -> DataFrame:
    """Compute feature importance per `model`, and flag whether all trends have the same sign.

    `trend` is the change in attribution per standard deviation of the feature value.
    """
    slope = try_divide(covar_pop("phi", "value"), stddev_pop("value"))
    feature_stats = attributions.groupBy("model", "feature").agg(
        count("*").alias("n_stays"),
        avg(F.abs("phi")).alias("importance"),
        when(F.min("value") < F.max("value"), slope).alias("trend"),
    )
    sort_keys = [F.round("importance", IMPORTANCE_DECIMALS).desc(), "feature"]
    feature_window = Window.partitionBy("feature")
    same_direction = (F.min("trend").over(feature_window) > 0) | (
        F.max("trend").over(feature_window) < 0
    )
    return feature_stats.select(
        *feature_stats.drop("trend").columns,
        row_number()
        .over(Window.partitionBy("model").orderBy(*sort_keys))
        .alias("importance_rank"),
        "trend",
        same_direction.alias("same_direction"),
    )
