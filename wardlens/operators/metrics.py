"""Evaluation metrics for DataFrames with a `death` label and a predicted `score`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    percentile,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
)

from wardlens.functions.numbers import predicted_class, divide_or_zero
from wardlens.operators.ordering import with_rank, with_running_totals
from wardlens.storage.scratch import materialize
from wardlens.vocabulary import STAY_KEY

CLASS_LABELS = {"discharge": 0, "death": 1}

# A run is overfit if its training accuracy exceeds its test accuracy by more than this.
OVERFIT_GAP = 0.02
RUN_QUANTILES = {"test_q1": 0.25, "test_median": 0.5, "test_p70": 0.7, "test_q3": 0.75}


def with_prediction(scores_df: DataFrame) -> DataFrame:
    """Add a `predicted` class column derived from `score`."""
    return scores_df.withColumn("predicted", predicted_class(col("score")))


def is_correct() -> Column:
    """Return whether a row's predicted class matches its label."""
    return predicted_class(col("score")) == col("death")


def evaluate(scores_df: DataFrame, group_by: Sequence[str] = ("split",)) -> DataFrame:
    """Compute counts, accuracy, F1, MSE and exact ROC AUC for each group's scored stays.

    Stays are first counted per distinct score. AUC is then computed from a running total of the
    survivors below each score, which avoids enumerating all death-survivor pairs.
    `auc_classes` ranks by predicted class instead, so it equals the mean of the two recalls.
    """
    score = col("score")
    positives = col("died")
    negatives = col("lived")
    counts_by_score = (
        scores_df.filter(score.isNotNull())
        .groupBy(*group_by, "score")
        .agg(F.sum("death").alias("died"), F.sum(1 - col("death")).alias("lived"))
    )
    deaths = F.sum(positives)
    survivors = F.sum(negatives)
    n_stays = deaths + survivors
    tp = F.sum(positives * predicted_class(score))
    fp = F.sum(negatives * predicted_class(score))
    tn = survivors - fp
    errors = n_stays - tp - tn
    share_below = try_divide(col("lived_before") + negatives / 2, col("lived_total"))
    recall_sum = try_divide(tp, deaths) + try_divide(tn, survivors)
    squared_errors = positives * F.pow(1 - score, 2) + negatives * F.pow(score, 2)
    return (
        with_running_totals(counts_by_score, ["lived"], ["score"], group_by)
        .groupBy(*group_by)
        .agg(
            n_stays.alias("n_stays"),
            deaths.alias("deaths"),
            tp.alias("true_positives"),
            fp.alias("false_positives"),
            ((tp + tn) / n_stays).alias("accuracy"),
            (survivors / n_stays).alias("baseline"),
            divide_or_zero(2 * tp, 2 * tp + errors).alias("f1_death"),
            divide_or_zero(2 * tn, 2 * tn + errors).alias("f1_discharge"),
            try_divide(F.sum(positives * share_below), deaths).alias("auc_scores"),
            (recall_sum / 2).alias("auc_classes"),
            (F.sum(squared_errors) / n_stays).alias("mean_squared_error"),
        )
    )


def class_report(
    scores_df: DataFrame, group_by: Sequence[str] = ("split",)
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages."""
    n_stays = count("*")
    metrics = {}
    for label, outcome in CLASS_LABELS.items():
        actual = col("death") == outcome
        predicted = predicted_class(col("score")) == outcome
        tp = count_if(actual & predicted)
        support = count_if(actual)
        n_predicted = count_if(predicted)
        metrics[label] = {
            "precision": divide_or_zero(tp, n_predicted),
            "recall": divide_or_zero(tp, support),
            "f1": divide_or_zero(2 * tp, n_predicted + support),
            "support": support,
        }
    discharge, death = metrics.values()
    metrics["macro"], metrics["weighted"] = {}, {}
    for metric in ("precision", "recall", "f1"):
        metrics["macro"][metric] = (discharge[metric] + death[metric]) / 2
        weighted_sum = (
            discharge[metric] * discharge["support"] + death[metric] * death["support"]
        )
        metrics["weighted"][metric] = divide_or_zero(weighted_sum, n_stays)
    metrics["macro"]["support"] = metrics["weighted"]["support"] = n_stays
    report = (
        struct(
            lit(label).alias("label"),
            *(value.alias(name) for name, value in row.items()),
        )
        for label, row in metrics.items()
    )
    groups = scores_df.filter(isnotnull("score")).groupBy(*group_by)
    return groups.agg(array(*report).alias("lines")).select(*group_by, inline("lines"))


def calibration(
    scores_df: DataFrame, n_bins: int, group_by: Sequence[str] = ("split",)
) -> DataFrame:
    """Compare mean predicted risk with the observed death rate, per group and risk bin (`band`).

    Bins are equal-width and numbered from 1. Each includes its lower bound, and the last also
    includes a score of 1. `z_score` is observed minus expected deaths, divided by the standard
    deviation implied by the scores; it is null if all scores are 0 or 1. Empty bins and stays
    with a null score are excluded.
    """
    if n_bins < 1:
        raise ValueError("There must be at least one band")
    score = col("score")
    bin_index = least(floor(score * n_bins) + 1, lit(n_bins)).cast("int")
    excess_deaths = F.sum(col("death") - score)
    variance = F.sum(score * (1 - score))
    return (
        scores_df.filter(score.isNotNull())
        .groupBy(*group_by, bin_index.alias("band"))
        .agg(
            count("*").alias("n_stays"),
            F.sum("death").alias("deaths"),
            avg(score).alias("mean_score"),
            avg("death").alias("death_rate"),
            try_divide(excess_deaths, sqrt(variance)).alias("z_score"),
        )
    )


def squared_error(
    scores_df: DataFrame, target: str, group_by: Sequence[str] = ("split",)
) -> DataFrame:
    """Compute regression MSE and the baseline MSE of always predicting the mean."""
    return scores_df.groupBy(*group_by).agg(
        count("*").alias("n_sequences"),
        avg(F.pow(col("score") - col(target), 2)).alias("mean_squared_error"),
        var_pop(target).alias("target_variance"),
    )


def rank_predictions(scores_df: DataFrame) -> DataFrame:
    """Rank stays by ascending score, and separately by outcome (deaths first) then score."""
    predictions = with_prediction(scores_df.select(STAY_KEY, "death", "score"))
    evaluated = materialize(predictions.withColumn("correct", is_correct()))
    ranked_by_score = with_rank(evaluated, "score_rank", ["score", STAY_KEY])
    return with_rank(ranked_by_score, "outcome_rank", [desc("death"), "score_rank"])


def count_errors_by_length(scores_df: DataFrame) -> DataFrame:
    """Count correct and incorrect predictions per sequence length, overall and by outcome."""
    correct, died = is_correct(), col("death") == 1
    return scores_df.groupBy("length").agg(
        count_if(correct).alias("n_correct"),
        count_if(~correct).alias("n_wrong"),
        count_if(died & correct).alias("died_correct"),
        count_if(died & ~correct).alias("died_wrong"),
        count_if(~died & correct).alias("discharged_correct"),
        count_if(~died & ~correct).alias("discharged_wrong"),
    )


def accuracy_by_observed_days(scores_df: DataFrame) -> DataFrame:
    """Compute accuracy using k steps of each stay, for every k below the maximum stay length.

    `scores_df` has one row per stay and `k` up to its `length`. For larger k, a running total
    carries the stay's full-sequence prediction forward without duplicating rows.
    """
    is_full_sequence = col("k") == col("length")
    per_k = scores_df.groupBy("k").agg(
        count_if(is_correct()).alias("right"),
        count_if(is_full_sequence).alias("ended"),
        count_if(is_full_sequence & is_correct()).alias("ended_right"),
        count_if(is_full_sequence & (col("death") == 0)).alias("ended_alive"),
    )
    n_stays = col("ended_total")
    n_correct = col("right") + col("ended_right_before")
    n_complete = col("ended") + col("ended_before")
    n_complete_survivors = col("ended_alive") + col("ended_alive_before")
    return (
        with_running_totals(per_k, ["ended", "ended_right", "ended_alive"], ["k"])
        .filter(n_complete < n_stays)
        .select(
            "k",
            n_stays.alias("n_stays"),
            n_correct.alias("n_correct"),
            (n_correct / n_stays).alias("accuracy"),
            (n_complete / n_stays).alias("complete_share"),
            try_divide(n_complete_survivors, n_complete).alias(
                "complete_survival_share"
            ),
        )
    )


def accuracy_by_withheld_days(step_scores: DataFrame, empty_score: float) -> DataFrame:
    """Compute accuracy with each stay's last k steps withheld, using per-step running scores.

    A stay with no remaining steps gets `empty_score` and counts towards `accuracy_all` only.
    """
    is_first_step = col("step") == 1
    is_default_correct = predicted_class(lit(empty_score)) == col("death")
    per_k = step_scores.groupBy((col("length") - col("step")).alias("k")).agg(
        count("*").alias("eligible_stays"),
        count_if(is_correct()).alias("right"),
        count_if(col("death") == 0).alias("alive"),
        count_if(is_first_step).alias("stays"),
        count_if(is_first_step & is_default_correct).alias("lucky"),
    )
    return with_running_totals(per_k, ["stays", "lucky"], ["k"]).select(
        "k",
        "eligible_stays",
        ((col("right") + col("lucky_before")) / col("stays_total")).alias(
            "accuracy_all"
        ),
        (col("right") / col("eligible_stays")).alias("accuracy_eligible"),
        (col("alive") / col("eligible_stays")).alias("baseline"),
    )


def compare_step_scores(step_scores: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Compute the mean stateless and stateful scores per split, and how often each is higher."""
    score_diff = col("stateful_score") - col("stateless_score")
    return step_scores.groupBy("split").agg(
        count("*").alias("n_steps"),
        avg("stateless_score").alias("mean_stateless"),
        avg("stateful_score").alias("mean_stateful"),
        count_if(score_diff > tolerance).alias("stateful_higher"),
        count_if(score_diff < -tolerance).alias("stateless_higher"),
        count_if(F.abs(score_diff) <= tolerance).alias("n_equal"),
    )


def summarise_runs(runs: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add per-group test accuracy statistics and flag overfit and above-70th-percentile runs."""
    accuracy = col("test_accuracy")
    window = Window.partitionBy(*group_by)
    quantiles = {
        name: percentile(accuracy, p).over(window) for name, p in RUN_QUANTILES.items()
    }
    return runs.withColumns(
        {
            "overfit": col("train_accuracy") - accuracy > OVERFIT_GAP,
            "above_p70": accuracy > quantiles["test_p70"],
            "test_mean": avg(accuracy).over(window),
            "test_sd": stddev_samp(accuracy).over(window),
            **quantiles,
        }
    )
