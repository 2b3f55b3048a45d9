from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.brute_force import lstm_score, lstm_state, random_model, random_sequences
from tests.helpers import collect_by_key, collect_sorted_rows, make_steps_df
from wardlens.explain.sequences import explain_steps
from wardlens.models import lstm, scoring
from wardlens.models.custom import StepFunctionModel
from wardlens.models.segments import with_segment_states
from wardlens.models.store import Background, SavedModel
from wardlens.models.suffixes import score_suffixes
from wardlens.operators.sequences import assign_segments

MODEL = random_model()
SEQUENCES = random_sequences([1, 2, 3, 11, 1, 4, 3, 7])
SEQUENCES["padded"] = np.insert(SEQUENCES["s2"], [0, 2, 3, 3], 0.0, axis=0)
SEQUENCES["blank"] = np.zeros((2, 3))


def close_to(expected):
    return pytest.approx(expected, abs=1e-12)


def model_with_forget_bias(bias):
    model = random_model()
    model.weights.bias[model.units : 2 * model.units] = bias
    return model


@pytest.fixture
def steps(spark, fragmented):
    return make_steps_df(spark, SEQUENCES)


def test_stateless_and_stateful_step_scores_match_reference(steps):
    scored_rows = scoring.score_each_step(steps, MODEL).collect()
    assert len(scored_rows) == sum(map(len, SEQUENCES.values()))
    for row in scored_rows:
        prefix = SEQUENCES[row.hadm_id][: row.step]
        assert row.stateful_score == close_to(lstm_score(MODEL, prefix))
        assert row.stateless_score == close_to(lstm_score(MODEL, prefix[-1:]))


def test_final_state_matches_reference_and_padding_is_ignored(steps):
    stay_scores = collect_by_key(
        scoring.score_stays(steps, MODEL, keep_state=True), "hadm_id"
    )
    assert stay_scores.keys() == SEQUENCES.keys()
    for hadm_id, sequence in SEQUENCES.items():
        assert stay_scores[hadm_id].h + stay_scores[hadm_id].c == close_to(
            np.ravel(lstm_state(MODEL, sequence))
        )
    assert stay_scores["padded"].score == stay_scores["s2"].score
    assert stay_scores["blank"].score == MODEL.empty_score


def test_score_is_independent_of_batch_composition(spark):
    model = random_model(16, 128)
    sequences = random_sequences([5, *range(1, 40)], 16)
    batch_results = collect_by_key(
        scoring.score_stays(make_steps_df(spark, sequences), model), "hadm_id"
    )
    single_result = scoring.score_stays(
        make_steps_df(spark, {"s0": sequences["s0"]}), model
    ).first()
    assert single_result.score == batch_results["s0"].score


@pytest.mark.parametrize(
    ("forget_bias", "stays_cut"), [(-6.0, {"s0", "s3"}), (30.0, {"s3"})]
)
def test_segmentation_preserves_scores_across_forget_biases(
    spark, fragmented, forget_bias, stays_cut
):
    model = model_with_forget_bias(forget_bias)
    sequences = random_sequences([170, 3, 40, 41])
    steps_df = assign_segments(make_steps_df(spark, sequences), size=40)
    later_segments_df = with_segment_states(steps_df, model, "hadm_id").filter(
        "segment > 1"
    )
    assert {row.hadm_id for row in later_segments_df.collect()} == stays_cut
    prefix_scores = collect_by_key(
        scoring.score_prefixes(steps_df, model), "hadm_id", "step"
    )
    assert len(prefix_scores) == 254
    for (hadm_id, step), row in prefix_scores.items():
        assert row.score == close_to(lstm_score(model, sequences[hadm_id][:step]))
    stay_scores = collect_sorted_rows(
        scoring.score_stays(steps_df, model), "hadm_id", "score"
    )
    assert stay_scores == [
        (hadm_id, close_to(lstm_score(model, sequence)))
        for hadm_id, sequence in sequences.items()
    ]


def test_every_suffix_starts_from_zero_state(steps):
    suffix_scores = collect_by_key(
        score_suffixes(steps, MODEL, block_size=4), "hadm_id", "k"
    )
    assert len(suffix_scores) == sum(map(len, SEQUENCES.values()))
    for (hadm_id, k), row in suffix_scores.items():
        assert row.score == close_to(lstm_score(MODEL, SEQUENCES[hadm_id][-k:]))


@pytest.mark.parametrize("forget_bias", [-6.0, -1.0, 30.0])
def test_long_suffix_scores_match_reference_across_forget_biases(spark, forget_bias):
    model = model_with_forget_bias(forget_bias)
    sequences = random_sequences([220, 3, 50, 51, 101])
    suffix_scores = collect_sorted_rows(
        score_suffixes(make_steps_df(spark, sequences), model, block_size=50),
        "hadm_id",
        "k",
        "score",
    )
    assert suffix_scores == [
        (hadm_id, k, close_to(lstm_score(model, sequence[-k:])))
        for hadm_id, sequence in sequences.items()
        for k in range(1, len(sequence) + 1)
    ]


def test_custom_model_with_three_state_vectors_is_scored_and_explained(steps):
    def running_mean_step(inputs, sums, count, prev_inputs):
        return (
            (sums + inputs)[:, 0] / (count[:, 0] + 1) + prev_inputs[:, 0],
            sums + inputs,
            count + 1,
            inputs[:, 1:],
        )

    model = StepFunctionModel(MODEL.features, running_mean_step, widths=(3, 1, 2))
    saved_model = SavedModel(model, Background(np.ones((1, 3)), np.ones(1)))
    for row in explain_steps(steps, saved_model, "stateful").collect():
        prefix = SEQUENCES[row.hadm_id][: row.step]
        assert row.score == close_to(prefix[:, 0].mean() + prefix[-2:-1, 1].sum())
        assert row.base + sum(row.phi) == close_to(row.score)


@pytest.mark.parametrize("n_variants", [1, 3, 17])
def test_score_variants_matches_single_steps_and_computes_only_required_gates(
    monkeypatch, n_variants
):
    def tanh_spy(values, **kwargs):
        input_sizes.append(values.size)
        return original_tanh(values, **kwargs)

    rng = np.random.default_rng(0)
    original_tanh = np.tanh
    input_sizes = []
    variants = rng.normal(size=(5, n_variants, 3))
    variants[1, 0] = 0
    monkeypatch.setattr(lstm, "VARIANT_BLOCK", 7)
    monkeypatch.setattr(np, "tanh", tanh_spy)
    for state, activations_per_unit in (
        ((), 4),
        (rng.normal(size=(2, 5, MODEL.units)), 5),
    ):
        expected = lstm.RecurrentModel.score_variants(MODEL, variants, *state)
        input_sizes.clear()
        assert MODEL.score_variants(variants, *state) == close_to(expected)
        assert sum(input_sizes) == activations_per_unit * MODEL.units * 5 * n_variants


def test_score_stays_raises_on_non_contiguous_steps(steps):
    with pytest.raises(Exception, match="without gaps"):
        scoring.score_stays(steps.filter(col("step") != 2), MODEL).collect()


def training_batches(sequences, targets, weights, batch_size):
    records = [
        {
            "features": list(x),
            "target": y,
            "weight": w,
            "is_last": step == len(sequence),
        }
        for sequence, y, w in zip(sequences, targets, weights, strict=True)
        for step, x in enumerate(sequence, start=1)
    ]
    return pa.Table.from_pylist(records).to_batches(batch_size)


@pytest.fixture
def collected(spark, monkeypatch):
    """Capture the Arrow tables returned by `DataFrame.toArrow` during a test."""
    dataframe_cls, tables = type(spark.range(0)), []
    to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(
        dataframe_cls, "toArrow", lambda df: tables.append(to_arrow(df)) or tables[-1]
    )
    return tables


def test_stay_rows_remain_colocated_after_aqe_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    sequences = random_sequences([600, *[1] * 20])
    stays_df = spark.createDataFrame(zip(sequences), "hadm_id string")
    scored_df = scoring.score_stays(
        make_steps_df(spark, sequences).join(stays_df, "hadm_id", "left"), MODEL
    )
    expected = {
        hadm_id: lstm_score(MODEL, sequence) for hadm_id, sequence in sequences.items()
    }
    assert dict(collect_sorted_rows(scored_df, "hadm_id", "score")) == close_to(
        expected
    )
