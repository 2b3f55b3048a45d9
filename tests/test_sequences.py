from datetime import date

import pytest

from tests.helpers import (
    collect_by_key,
    physical_plan,
    collect_sorted_rows,
    make_steps_df,
)
from wardlens.operators import sequences
from wardlens.session import create_small_dataframe

STAYS = [
    ("a", "test", 2, 1),
    ("b", "test", 5, 2),
    ("c", "test", 5, 3),
    ("d", "train", 1, 4),
]


@pytest.fixture
def steps(spark):
    return make_steps_df(
        spark, {"long": [[1, 10], [2, 20], [3, 30]], "short": [[9, 90]]}
    )


@pytest.fixture
def stays(spark):
    return create_small_dataframe(
        spark, STAYS, "hadm_id string, split string, length int, stay_no bigint"
    )


def test_build_daily_steps_numbers_days_without_broadcasting_small_inputs(spark):
    daily_df = create_small_dataframe(
        spark,
        [
            (hadm_id, date(2101, 3, day), 70.0 + day)
            for hadm_id, day in [(1, 9), (2, 5), (1, 2), (3, 1)]
        ],
        "hadm_id bigint, chartdate date, hr double",
    )
    selected_stays_df = create_small_dataframe(
        spark,
        [(1, "test", 2, 0), (2, "train", 1, 1)],
        "hadm_id bigint, split string, length int, death int",
    )
    steps_df = sequences.build_daily_steps(daily_df, selected_stays_df, ["hr"])
    plan = physical_plan(steps_df)
    assert (
        "BroadcastExchange" not in plan and plan.count("Exchange hashpartitioning") == 2
    )
    assert collect_sorted_rows(steps_df, "hadm_id", "step", "split", "features") == [
        (1, 1, "test", [72.0]),
        (1, 2, "test", [79.0]),
        (2, 1, "train", [75.0]),
    ]


@pytest.mark.parametrize(
    ("anchor", "expected"),
    [("admission", [1, 10, 2, 20]), ("discharge", [2, 20, 3, 30])],
)
def test_windows_keep_time_order_and_drop_short_stays(steps, anchor, expected):
    assert collect_sorted_rows(
        sequences.flatten_windows(steps, 2, anchor), "features"
    ) == [(expected,)]


def test_window_input_names_have_no_suffix_for_one_day():
    assert sequences.window_input_names(["a", "b"], 1) == ["a", "b"]
    assert sequences.window_input_names(["a", "b"], 2) == [
        "a_day1",
        "b_day1",
        "a_day2",
        "b_day2",
    ]


@pytest.mark.parametrize(("n_days", "anchor"), [(0, "admission"), (2, "middle")])
def test_take_window_rejects_invalid_arguments(steps, n_days, anchor):
    with pytest.raises(ValueError):
        sequences.take_window(steps, n_days, anchor)


@pytest.mark.parametrize(("min_length", "length"), [(0, 3), (2, 3), (5, 5)])
def test_padding_never_truncates(steps, min_length, length):
    padded = collect_by_key(
        sequences.pad_sequences(sequences.assemble_sequences(steps), steps, min_length),
        "hadm_id",
    )
    assert padded["short"].steps == [[9, 90]] + [[0, 0]] * (length - 1)
    assert padded["long"].steps == [[1, 10], [2, 20], [3, 30]] + [[0, 0]] * (length - 3)


def test_slices_reconstruct_original_sequence(steps):
    full_sequences = collect_by_key(sequences.assemble_sequences(steps), "hadm_id")
    slices = sequences.slice_sequences(sequences.assemble_sequences(steps)).collect()
    assert len(slices) == 4
    for row in slices:
        assert row.without_last_k + row.last_k == full_sequences[row.hadm_id].steps
        assert (
            row.first_k == full_sequences[row.hadm_id].steps[: row.k]
            and len(row.last_k) == row.k
        )


def test_offsets_are_contiguous_within_each_split(stays, fragmented):
    index = [row[3:] for row in collect_sorted_rows(sequences.index_sequences(stays))]
    assert index == [(0, 0, 2, 2), (1, 2, 7, 0), (2, 7, 12, 1), (0, 0, 1, 0)]


def test_nth_longest_returns_shortest_stay_for_out_of_range_rank(stays):
    selected_ids = [
        sequences.nth_longest(stays, rank).first().hadm_id for rank in (0, 1, 2, 50)
    ]
    assert selected_ids == ["b", "c", "a", "d"]


def test_unpad_sequences_drops_only_all_zero_steps(spark):
    padded_df = create_small_dataframe(
        spark, [([[0, 1], [7, 1], [0, 0]],), ([[0, 0]],)], "steps array<array<int>>"
    )
    rows = collect_sorted_rows(
        sequences.unpad_sequences(padded_df),
        "step",
        "length",
        "features",
        "running_total",
        "total",
    )
    assert rows == [(1, 2, [0, 1], 1, 9), (2, 2, [7, 1], 9, 9)]
