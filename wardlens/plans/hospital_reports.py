"""Scoring, case review and tree model comparison jobs for the saved hospital sequence model.

`model` is a name in the `hospital_models` input table, and `trees` defaults to the `boosted_trees`
input table; either can be the path of a model saved by a study. If `cohort` gives the path of a
stored cohort, the raw exports are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    lag,
    zip_with,
)

from wardlens.explain import summaries
from wardlens.explain.sequences import (
    METHODS,
    STATELESS,
    explain_with_both_methods,
    explain_steps,
    cumulative_attributions_by_step,
)
from wardlens.explain.trees import explain_trees
from wardlens.models.lstm import SequenceModel
from wardlens.models.scoring import score_stays
from wardlens.models.trees import WindowTrees, score_with_trees
from wardlens.operators import metrics
from wardlens.operators.columns import text_array, union_labelled
from wardlens.operators.sequences import is_last_step, nth_longest, take_window
from wardlens.operators.splits import held_out
from wardlens.plans.cohorts import model_cohort
from wardlens.plans.datasets import (
    HOSPITAL_MODEL,
    Hospital,
    load_hospital_model,
    load_tree_model,
)
from wardlens.plans.extraction import daily_table
from wardlens.sources.outputs import OutputFolder
from wardlens.storage.files import Location
from wardlens.storage.scratch import materialize
from wardlens.vocabulary import HOSPITAL_FEATURES, STAY_KEY

REVIEW_COLUMNS = (
    STAY_KEY,
    "step",
    "chartdate",
    "day",
    "death",
    "features",
    "stateless_score",
    "stateful_score",
    "history",
    "base",
    "stateless_phi",
    "stateful_phi",
    "jump",
    "jump_feature",
)


def stored_cohort_scoring(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    panel: Location | None = None,
    cohort: Location | None = None,
    model: str = HOSPITAL_MODEL,
    trees: str | None = None,
) -> DataFrame:
    """Score every stay in the stored hospital cohort with both saved models.

    Without `cohort`, `model_cohort` first builds and writes one from the panel. If `panel` is also
    omitted, `daily_table` builds and writes that too. Also writes each model's evaluation metrics
    per split. Stays shorter than the tree model's window have a null tree score.
    """
    lstm = load_hospital_model(spark, input_dir, model).model
    tree_model = load_tree_model(spark, input_dir, trees)
    output = OutputFolder(spark, output_dir)
    if not (cohort or panel):
        daily_table(spark, input_dir, output.path)
    if not cohort:
        model_cohort(
            spark,
            input_dir,
            output.path,
            panel=panel or output.table_path("daily_panel"),
        )
    hospital = Hospital(spark, input_dir, cohort=cohort or output.table_path("cohort"))
    scores = _scores_by_model(hospital, tree_model, lstm)
    stays = hospital.stays.select(STAY_KEY, "split", "length", "death")
    for name, scores_df in scores.items():
        predictions = metrics.with_prediction(scores_df.select(STAY_KEY, "score"))
        stays = stays.join(
            predictions.toDF(STAY_KEY, f"{name}_score", f"{name}_predicted"),
            STAY_KEY,
            "left",
        )
    metrics_df = metrics.evaluate(union_labelled(scores, "model"), ["model", "split"])
    output.write_csv(model_quality=metrics_df)
    return stays


def risk_calibration(
    spark: SparkSession,
    input_dir: Location,
    n_bands: int = 10,
    model: str = HOSPITAL_MODEL,
    trees: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """Compare each saved model's predicted risk with observed mortality, per split and risk bin.

    A model can rank stays well yet overestimate their risk, as when trained with class weights.
    """
    lstm = load_hospital_model(spark, input_dir, model).model
    tree_model = load_tree_model(spark, input_dir, trees)
    scores = _scores_by_model(
        Hospital(spark, input_dir, cohort=cohort), tree_model, lstm
    )
    return metrics.calibration(
        union_labelled(scores, "model"), n_bands, ["model", "split"]
    )


def icu_case_review(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    model: str = HOSPITAL_MODEL,
    cohort: Location | None = None,
) -> DataFrame:
    """Return stateless and stateful risk scores, attributions and score deltas for each test day.

    `jump` is the change in the stateless score since the previous step, and `jump_feature` is the
    feature whose attribution increased most. Writes how much and how often history raises the risk.
    Use `icu_local_explanation` for the feature contributions of a single stay.
    """
    steps = materialize(Hospital(spark, input_dir, cohort=cohort).test_steps)
    saved_model = load_hospital_model(spark, input_dir, model)
    output = OutputFolder(spark, output_dir)
    stateless_df, stateful_df = (
        explain_steps(steps, saved_model, method).withColumnsRenamed(
            {"score": f"{method}_score", "phi": f"{method}_phi"}
        )
        for method in METHODS
    )
    joined_df = stateless_df.join(
        stateful_df.select(STAY_KEY, "step", "stateful_score", "stateful_phi"),
        [STAY_KEY, "step"],
    )
    review_df = materialize(joined_df)
    output.write_csv(icu_history_effect=metrics.compare_step_scores(review_df))

    stay_window = Window.partitionBy(STAY_KEY).orderBy("step")
    phi_deltas = zip_with("stateless_phi", "phi_before", lambda curr, prev: curr - prev)
    max_delta_position = array_position(phi_deltas, array_max(phi_deltas)).cast("int")
    delta_columns = {
        "history": col("stateful_score") - col("stateless_score"),
        "jump": col("stateless_score") - lag("stateless_score").over(stay_window),
        "jump_feature": element_at(text_array(HOSPITAL_FEATURES), max_delta_position),
    }
    review_df = review_df.withColumn(
        "phi_before", lag("stateless_phi").over(stay_window)
    )
    return review_df.withColumns(delta_columns).select(*REVIEW_COLUMNS)


def icu_local_explanation(
    spark: SparkSession,
    input_dir: Location,
    stay: int | None = None,
    model: str = HOSPITAL_MODEL,
    cohort: Location | None = None,
) -> DataFrame:
    """Explain one stay's daily risk scores as cumulative feature attributions, ordered by size.

    `stay` is the ID of any stay in the cohort and defaults to the longest test stay.
    """
    hospital = Hospital(spark, input_dir, cohort=cohort)
    if stay is None:
        selected_stay = nth_longest(hospital.stays.filter(held_out()), 0)
    else:
        selected_stay = hospital.stays.filter(col(STAY_KEY) == stay)
    saved_model = load_hospital_model(spark, input_dir, model)
    return cumulative_attributions_by_step(
        explain_with_both_methods(hospital.steps_of(selected_stay), saved_model),
        HOSPITAL_FEATURES,
    )


def explanation_agreement(
    spark: SparkSession,
    input_dir: Location,
    model: str = HOSPITAL_MODEL,
    trees: str | None = None,
    cohort: Location | None = None,
) -> DataFrame:
    """Compare feature importance and effect direction between the tree and sequence models.

    Both are explained on the test stays long enough for the tree model's window. Tree attributions
    are summed per feature over the window; the sequence model is explained on its last day only.
    """
    tree_model = load_tree_model(spark, input_dir, trees)
    sequence_model = load_hospital_model(spark, input_dir, model)
    steps = Hospital(spark, input_dir, cohort=cohort).test_steps
    n_features = len(HOSPITAL_FEATURES)
    window_steps = materialize(take_window(steps, tree_model.n_days, tree_model.anchor))
    summed_phi = array(
        *(
            sum(
                col("phi")[day * n_features + feature_index]
                for day in range(tree_model.n_days)
            )
            for feature_index in range(n_features)
        )
    )
    explanations = {
        "trees": explain_trees(
            tree_model.windows(window_steps), tree_model.ensemble
        ).withColumns(
            {
                "phi": summed_phi,
                "features": F.slice("features", -n_features, n_features),
            }
        ),
        "sequence": explain_steps(
            window_steps, sequence_model, STATELESS, only=is_last_step()
        ),
    }
    attributions = {
        name: summaries.explode_attributions(df, HOSPITAL_FEATURES)
        for name, df in explanations.items()
    }
    return summaries.compare_feature_reliance(union_labelled(attributions, "model"))


def _scores_by_model(
    hospital: Hospital, tree_model: WindowTrees, lstm: SequenceModel
) -> dict[str, DataFrame]:
    """Return a materialized DataFrame of scores per model, covering the stays it can score."""
    steps = materialize(hospital.steps)
    scores = {
        "tree": score_with_trees(tree_model.windows(steps), tree_model.ensemble),
        "sequence": score_stays(steps, lstm),
    }
    columns = (STAY_KEY, "split", "death", "score")
    return {
        name: materialize(scores_df.select(*columns))
        for name, scores_df in scores.items()
    }
