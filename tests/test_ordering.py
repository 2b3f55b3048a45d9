"""Check that operators avoiding a single-task bottleneck match a plain sort across partitions."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.helpers import collect_by_key, physical_plan, collect_sorted_rows
from wardlens.operators.ordering import nth_smallest_ids, with_rank, with_running_totals
from wardlens.operators.skew import find_hot_keys, join_lookup, with_row_number
from wardlens.session import broadcast_if_small, create_small_dataframe

pytestmark = pytest.mark.usefixtures("fragmented")

RNG = np.random.default_rng(1)
ROWS = [
    (row_id, RNG.choice(["hot", "hot", "hot", "a", "b", None]), int(RNG.integers(0, 4)))
    for row_id in RNG.permutation(300).tolist()
]
SORTED_ROWS = sorted(ROWS, key=lambda row: (-row[2], row[0]))


@pytest.fixture
def table(spark):
    return create_small_dataframe(spark, ROWS, "id bigint, key string, amount int")


def test_with_rank_assigns_global_ranks(table):
    ranked_df = with_rank(table, "rank", [desc("amount"), "id"], size="size")
    expected = [(rank, row[0], 300) for rank, row in enumerate(SORTED_ROWS, start=1)]
    assert collect_sorted_rows(ranked_df, "rank", "id", "size") == expected
    assert len(ranked_df.inputFiles()) > 1


def test_running_totals_reset_per_group_including_null_keys(table):
    rows_by_id = collect_by_key(
        with_running_totals(table, ["amount"], [desc("amount"), "id"], ["key"]), "id"
    )
    totals = Counter()
    for row_id, key, amount in SORTED_ROWS:
        assert rows_by_id[row_id].amount_before == totals[key]
        totals[key] += amount
    assert all(row.amount_total == totals[row.key] for row in rows_by_id.values())


def test_with_rank_handles_empty_input(table):
    assert with_rank(table.limit(0), "rank", ["id"]).count() == 0


def test_nth_smallest_ids_handles_sparse_and_dense_ids(spark):
    ids = sorted([-(2**62), -70_000, -1, *range(65_500, 65_600), 2**40, 2**63 - 1])
    ids_df = create_small_dataframe(spark, zip(reversed(ids)), "row_id bigint")
    positions = [1, 2, 3, 4, 39, 40, 41, len(ids)]
    actual = nth_smallest_ids(ids_df, "row_id", [*positions, len(ids) + 1, 2**40])
    assert actual == {position: ids[position - 1] for position in positions}


def test_find_hot_keys_returns_keys_above_threshold(table):
    assert find_hot_keys(table, "key", threshold=100) == ["hot"]
    assert find_hot_keys(table, "key") == []


def test_hot_key_handling_preserves_results(spark, table):
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, extra int"
    )
    expected_df, actual_df = (
        join_lookup(table, lookup_df, "key", hot_keys)
        for hot_keys in ([], ["hot", "b"])
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    expected_df, actual_df = (
        with_row_number(table, "n", "key", ["amount", "id"], hot_keys)
        for hot_keys in ([], ["hot", "b"])
    )
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


def test_broadcast_if_small_respects_row_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    small_join_df, large_join_df = (
        spark.range(9).join(broadcast_if_small(spark.range(n), 5), "id") for n in (5, 6)
    )
    assert (
        "BroadcastHashJoin" in physical_plan(small_join_df)
        and small_join_df.count() == 5
    )
    assert (
        "BroadcastHashJoin" not in physical_plan(large_join_df)
        and large_join_df.count() == 6
    )
