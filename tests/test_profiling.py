from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.helpers import collect_by_key, make_input_df, collect_sorted_rows, run_sql
from wardlens.operators import counts, coverage, statistics
from wardlens.plans import extraction_sql, log_profiles
from wardlens.session import create_small_dataframe


def make_chart_log_df(spark, items_per_day):
    """Build chart events from the given items, with one day per stay and each reading duplicated."""
    readings = [
        (hadm_id, item) for hadm_id, items in enumerate(items_per_day) for item in items
    ] * 2
    records = [
        {
            "row_id": 7 * i - 20,
            "hadm_id": hadm_id,
            "itemid": item,
            "charttime": datetime(2201, 1, 1),
        }
        for i, (hadm_id, item) in enumerate(readings)
    ]
    return make_input_df(spark, "chartevents", records)


def test_quantiles_are_exact_across_partitions(spark, fragmented):
    rng = np.random.default_rng(0)
    groups = {"one": [4.0], "two": [1.0, 2.0], "spread": rng.normal(size=201).tolist()}
    groups["ties"] = rng.choice([0.0, 0.0, 0.0, 1.0, 5.0], 98).tolist()
    rows = [(name, value) for name, values in groups.items() for value in values]
    probabilities = {"lowest": 0.0, "q1": 0.25, "p70": 0.7, "highest": 1.0}
    value_counts_df = create_small_dataframe(
        spark,
        ((*row, n) for row, n in Counter(rows).items()),
        "name string, x double, n long",
    )
    quantiles = collect_by_key(
        statistics.exact_quantiles(value_counts_df, "x", ["name"], probabilities),
        "name",
    )
    for name, values in groups.items():
        assert quantiles[name][1:] == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_describe_handles_all_null_single_value_and_binary_columns(spark):
    rows = [(1, None, 5.0, 0), (2, None, None, 1)]
    df = create_small_dataframe(
        spark, rows, "id bigint, empty double, single double, flag int"
    )
    assert collect_sorted_rows(
        statistics.describe(df, statistics.measured_columns(df))
    ) == [
        ("empty", 0, *[None] * 7, False),
        ("flag", 2, 0.5, pytest.approx(0.5**0.5), 0, 0.25, 0.5, 0.75, 1, False),
        ("single", 1, 5, None, 5, 5, 5, 5, 5, True),
    ]


def test_histograms_trim_outliers_per_feature(spark):
    rows = [(n % 2, 1e6 if n == 0 else float(n), 0.1, None) for n in range(21)]
    df = create_small_dataframe(
        spark, rows, "death int, wild double, constant double, empty double"
    )
    value_counts_df = statistics.count_values(df, df.columns, ["death"])
    assert collect_sorted_rows(
        statistics.compute_histograms(statistics.trim_outliers(value_counts_df, 3), 2)
    ) == [
        ("constant", 0, 0, 0.1, 0.1, 11),
        ("constant", 1, 0, 0.1, 0.1, 10),
        *(("wild", death, bin_idx, 1, 20, 5) for death in (0, 1) for bin_idx in (0, 1)),
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (4.0, 7.0, 0.1), (99.0, None, 0.1)]
    df = create_small_dataframe(spark, rows, "a double, b double, c double")
    matrix = {
        row[:2]: row[2]
        for row in statistics.compute_correlations(df, ["a", "b", "c"]).collect()
    }
    r = pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1])
    expected = {("a", "a"): 1, ("b", "b"): 1, ("a", "b"): r, ("b", "a"): r}
    assert matrix == {(a, b): expected.get((a, b)) for a in "abc" for b in "abc"}


def test_counts_are_zero_for_empty_tables(spark):
    df = create_small_dataframe(
        spark, [(1, None), (1, "x"), (None, "y")], "hadm_id bigint, a string"
    )
    stage_counts_df = counts.count_stages({"all": df, "none": df.limit(0)})
    assert collect_sorted_rows(stage_counts_df) == [(1, "all", 3, 1), (2, "none", 0, 0)]
    assert collect_sorted_rows(counts.count_non_null(df.limit(0))) == [
        ("a", 0, 0, 1),
        ("hadm_id", 0, 0, 2),
    ]


def test_completeness_requires_all_items_when_k_exceeds_item_count(spark):
    events_df = make_chart_log_df(spark, [[1, 2, 3], [1, 2], [1], [3]])
    curve = collect_sorted_rows(
        coverage.compute_completeness(
            events_df, coverage.count_items(events_df), points=5
        )
    )
    assert curve == [(0, None, 4), (1, 1, 3), (2, 2, 2), (3, 3, 1), (4, None, 1)]


def test_completeness_handles_multi_word_bitmasks(spark):
    days = [set(range(n)) for n in (1, 61, 62, 63, 124, 130)] + [set(range(130)) - {70}]
    ranking = sorted(
        range(130), key=lambda item: (-sum(item in day for day in days), item)
    )
    events_df = make_chart_log_df(spark, days)
    curve = collect_sorted_rows(
        coverage.compute_completeness(
            events_df, coverage.count_items(events_df), points=125
        )
    )
    assert [row[2] for row in curve] == [
        sum(day >= set(ranking[:k]) for day in days) for k in range(125)
    ]


def test_event_cap_limits_by_row_count_not_id_value(spark):
    events_df = make_chart_log_df(spark, [[1, 2], [2], [3]])
    report = collect_sorted_rows(coverage.compare_caps(events_df, [100, 1, 3]))
    assert report == [(1, 1, -20, 1, 1), (3, 3, -6, 2, 2), (100, 8, 29, 3, 3)]
    assert collect_sorted_rows(coverage.compare_caps(events_df, [2])) == [
        (2, 2, -13, 1, 2)
    ]
    assert collect_sorted_rows(coverage.take_first_events(events_df, 2), "row_id") == [
        (-20,),
        (-13,),
    ]


def test_coverage_estimates_are_within_tolerance_across_cardinalities(spark):
    stay_counts = {1: 1, 2: 300, 3: 5_000, 4: 200_000}
    stays_df = create_small_dataframe(
        spark, stay_counts.items(), "itemid bigint, n bigint"
    ).select("itemid", explode(sequence(lit(1), "n")).alias("hadm_id"))
    timestamps = ["2201-01-01 01:00:00", "2201-01-01 02:00:00", "2201-01-02 01:00:00"]
    events_df = stays_df.withColumn(
        "charttime", explode(lit(timestamps).cast("array<timestamp_ntz>"))
    )
    events_df = events_df.union(spark.sql("SELECT 5, NULL, NULL"))
    estimates = collect_by_key(coverage.estimate_item_coverage(events_df), "itemid")
    assert estimates[5] == (5, 1, 0, 0)
    for item, n in stay_counts.items():
        assert estimates[item].n_events == 3 * n
        assert estimates[item][2:] == pytest.approx((n, 2 * n), rel=0.04)


def test_approximate_quartiles_are_within_rank_error_bound(spark, small_dir):
    readings_pdf = (
        run_sql(extraction_sql.CONCEPT_EVENTS, small_dir).to_pandas().dropna()
    )
    stats_by_concept = collect_by_key(
        log_profiles.approx_concept_quartiles(spark, small_dir), "concept"
    )
    assert stats_by_concept.keys() == set(readings_pdf.concept)
    for concept, values in readings_pdf.groupby("concept").value:
        row, n = stats_by_concept[concept], len(values)
        assert (row.n, row.min_value, row.max_value) == (n, values.min(), values.max())
        assert row.mean == pytest.approx(values.mean(), abs=1e-9)
        for name, probability in statistics.QUARTILES.items():
            assert (values < row[name]).sum() <= (probability + 0.001) * n + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * n - 1
