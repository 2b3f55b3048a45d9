"""Incremental jobs must match the batch results regardless of arrival order or interruptions."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit

from tests.brute_force import lstm_score, random_model, random_sequences
from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    collect_sorted_rows,
    run_sql,
    make_steps_df,
)
from wardlens.operators import coverage, days, skew
from wardlens.plans import extraction_sql, loads, sequence_reports_sql, streams
from wardlens.plans.datasets import (
    Registry,
    chart_readings,
    load_hospital_model,
    load_registry_model,
)
from wardlens.session import create_small_dataframe
from wardlens.sources.tables import read_table
from wardlens.streaming import daily_risk, feeds, rollups
from wardlens.streaming.landing import LandingZone
from wardlens.streaming.risk import RecurrentStateStore
from wardlens.streaming.rollups import DailyValues, DayBlocks, ItemCoverage
from wardlens.vocabulary import COHORT_MEASUREMENTS, HOSPITAL_FEATURES, MODEL_FLAGS


def run_incrementally(spark, job, input_dir, table_name, output_dir, shuffled):
    """Feed a table to the job in three batches, restarting the job after each one arrives."""
    table = pq.read_table(f"{input_dir}/{table_name}.parquet").sort_by("row_id")
    order = (
        np.random.default_rng(0).permutation(len(table))
        if shuffled
        else np.arange(len(table))
    )
    (output_dir / "inbox").mkdir()
    assert job(spark, input_dir, output_dir, output_dir / "inbox").isEmpty()
    for batch_id, indices in enumerate(np.array_split(order, 3)):
        pq.write_table(
            table.take(indices), output_dir / "inbox" / f"{batch_id}.parquet"
        )
        result = job(spark, input_dir, output_dir, output_dir / "inbox")
    return result


def test_chart_rows_are_ingested_or_quarantined_exactly_once(spark, tiny_dir, tmp_path):
    summary = run_incrementally(
        spark, streams.land_chart_rows, tiny_dir, "chartevents", tmp_path, shuffled=True
    )
    zone = LandingZone(spark, tmp_path / "readings")
    readings = chart_readings(spark, tiny_dir)
    assert collect_sorted_rows(zone.readings()) == collect_sorted_rows(
        readings.dropna()
    )
    unparseable_df = zone.quarantine().filter(
        "status = 'unreadable' AND raw_value IS NOT NULL"
    )
    assert collect_sorted_rows(unparseable_df, "row_id") == collect_sorted_rows(
        readings.filter(isnull("value")), "row_id"
    )
    n_written = zone.readings().count() + zone.quarantine().count()
    assert summary.agg(F.sum("n_rows")).first()[0] == n_written


def test_daily_values_do_not_depend_on_arrival_order(spark, tiny_dir, tmp_path):
    daily_values = run_incrementally(
        spark,
        streams.track_daily_values,
        tiny_dir,
        "chartevents",
        tmp_path,
        shuffled=True,
    )
    assert collect_sorted_rows(daily_values) == collect_sorted_rows(
        days.get_first_readings(chart_readings(spark, tiny_dir))
    )


def test_item_coverage_deduplicates_stay_days_across_batches(spark, tiny_dir, tmp_path):
    items = run_incrementally(
        spark,
        streams.track_item_coverage,
        tiny_dir,
        "chartevents",
        tmp_path,
        shuffled=True,
    )
    expected = coverage.count_items(read_table(spark, tiny_dir, "chartevents"))
    assert collect_sorted_rows(items.drop("label")) == collect_sorted_rows(expected)


def test_batch_replay_is_idempotent(spark, tiny_dir, tmp_path):
    daily_values = DailyValues(spark, tmp_path)
    readings = chart_readings(spark, tiny_dir)
    for batch_id in (0, 1, 1):
        daily_values.add_batch(readings.filter(col("row_id") % 2 == batch_id), batch_id)
    assert collect_sorted_rows(daily_values.read()) == collect_sorted_rows(
        days.get_first_readings(readings)
    )


def test_batch_reads_and_rewrites_only_affected_date_partitions(spark, tmp_path):
    def make_readings_df(row_id, *dates):
        rows = [(row_id, 1, "hr", day, float(row_id)) for day in dates]
        return create_small_dataframe(
            spark,
            rows,
            "row_id long, hadm_id long, concept string, chartdate date, value double",
        )

    old_date = date(2200, 1, 1)
    unaffected_date = date(2200, 6, 1)
    current_date = date(2201, 1, 1)
    daily_values = DailyValues(spark, tmp_path)
    daily_values.add_batch(
        make_readings_df(9, old_date, unaffected_date, current_date), 0
    )
    for part_file in sorted(tmp_path.glob("*/day_number=*"))[1].glob("part-*"):
        # Corrupt the unaffected partition so that any attempt to read it fails.
        part_file.write_bytes(b"")
    daily_values.add_batch(make_readings_df(5, old_date, current_date), 1)
    assert len(list(tmp_path.glob("*batch1/day_number=*"))) == 2
    assert len(DailyValues(spark, tmp_path).release_superseded()) == 2
    assert (
        daily_values.release_superseded() == []
        and len(list(tmp_path.glob("*/day_number=*"))) == 3
    )
    affected_df = daily_values.read(
        daily_values.dates_of(make_readings_df(0, old_date, current_date))
    )
    assert collect_sorted_rows(affected_df, "chartdate", "value", "n_readings") == [
        (old_date, 5, 2),
        (current_date, 5, 2),
    ]


def test_daily_risk_with_late_rows_matches_in_order_scoring(spark, tiny_dir, tmp_path):
    risks = run_incrementally(
        spark,
        streams.track_daily_risk,
        tiny_dir,
        "chartevents",
        tmp_path,
        shuffled=True,
    )
    model = load_hospital_model(spark, tiny_dir).model
    weight_by_stay = {}
    steps_by_stay = {}
    expected = []
    ordered_query = f"FROM ({extraction_sql.DAILY_TABLE}) ORDER BY hadm_id, chartdate"
    for row in run_sql(ordered_query, tiny_dir).to_pylist():
        hadm_id = row["hadm_id"]
        if weight_by_stay.get(hadm_id) is None:
            weight_by_stay[hadm_id] = row["weight_kg"]
        row |= {"weight_kg": weight_by_stay[hadm_id], "gender": row["gender"] == "M"}
        features = [row[name] for name in HOSPITAL_FEATURES]
        if None not in features and min(row["day"], *features) >= 0:
            steps_by_stay.setdefault(hadm_id, []).append(features)
            risk = pytest.approx(lstm_score(model, steps_by_stay[hadm_id]), abs=1e-12)
            expected.append(
                (
                    hadm_id,
                    row["chartdate"],
                    row["day"],
                    len(steps_by_stay[hadm_id]),
                    features,
                    risk,
                )
            )
    assert expected and collect_sorted_rows(risks) == expected


def make_single_date_chart_df(spark, n_stays):
    """Return one chart row per stay, all with the same timestamp."""
    return spark.range(n_stays).selectExpr(
        "id AS row_id",
        "id AS hadm_id",
        "7L AS itemid",
        "'hr' AS concept",
        "timestamp_ntz'2200-01-01 10:00' AS charttime",
        "date'2200-01-01' AS chartdate",
        "80d AS value",
    )


def file_row_counts(base_dir, pattern):
    return [
        pq.read_metadata(part_file).num_rows
        for part_file in base_dir.glob(f"{pattern}/*/part-*")
    ]


def test_many_input_splits_increase_shuffle_partitions_for_that_batch_only(
    spark, tmp_path, configure
):
    class ShufflePartitionsSpy(DailyValues):
        def add_batch(self, batch_df, batch_id):
            partition_counts.append(
                int(batch_df.sparkSession.conf.get(feeds.SHUFFLE_PARTITIONS_SETTING))
            )

    configure("spark.sql.files.maxPartitionBytes", "1m")
    make_single_date_chart_df(spark, 50).repartition(5).write.parquet(
        str(tmp_path / "inbox")
    )
    stream_df = feeds.read_file_stream(
        spark, tmp_path / "inbox", "chartevents", 1 << 30
    )
    partition_counts = []
    feeds.process_stream(
        stream_df.select("row_id"),
        ShufflePartitionsSpy(spark, tmp_path / "out"),
        tmp_path / "state",
    )
    assert (
        partition_counts == [20]
        and spark.conf.get(feeds.SHUFFLE_PARTITIONS_SETTING) == "8"
    )


def test_daily_risk_partition_count_scales_with_cell_count(
    spark, tmp_path, monkeypatch
):
    def score_spy(cells):
        partition_counts.append(original_score(cells).rdd.getNumPartitions())
        return original_score(cells)

    chart_df = make_single_date_chart_df(spark, 120)
    partition_counts = []
    for module in (daily_risk, rollups):
        monkeypatch.setattr(
            module, "CELLS_PER_TASK", (10 * len(COHORT_MEASUREMENTS),) * 2
        )
    details = chart_df.selectExpr(
        "hadm_id", "charttime AS admittime", "50 AS age", "'M' AS gender"
    )
    flags = chart_df.selectExpr("hadm_id", *(f"0 AS {flag}" for flag in MODEL_FLAGS))
    tracker = daily_risk.DailyRisk(tmp_path, details, flags, random_model(16))
    original_score, tracker._score = tracker._score, score_spy
    tracker.add_batch(
        chart_df.withColumn("concept", explode(lit(list(COHORT_MEASUREMENTS)))), 0
    )
    assert partition_counts == [12] and len(file_row_counts(tmp_path, "values/*")) == 12
    assert tracker.read().count() == 120


def test_item_coverage_limits_rows_per_task_for_skewed_date(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rollups, "CELLS_PER_TASK", (50, 50))
    tracker = ItemCoverage(spark, tmp_path)
    for batch_id, n_stays in enumerate((200, 600)):
        tracker.add_batch(make_single_date_chart_df(spark, n_stays), batch_id)
    assert collect_sorted_rows(tracker.read()) == [(7, 800, 600)]
    assert max(file_row_counts(tmp_path, "seen/*batch1")) <= 60


def test_daily_values_write_preserves_merge_partitioning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rollups, "CELLS_PER_TASK", (50, 50))
    daily_values = DailyValues(spark, tmp_path)
    for batch_id in (0, 1):
        daily_values.add_batch(make_single_date_chart_df(spark, 100), batch_id)
    assert collect_sorted_rows(daily_values.read(), "hadm_id", "n_readings") == [
        (hadm_id, 2) for hadm_id in range(100)
    ]
    assert file_row_counts(tmp_path, "*batch1") == [25] * 4


def test_item_coverage_recovers_from_failure_between_writes(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def interrupt_write(*_):
        raise InterruptedError

    events = read_table(spark, tiny_dir, "chartevents")
    tracker = ItemCoverage(spark, tmp_path)
    tracker.add_batch(events.filter("row_id % 2 = 0"), 0)
    monkeypatch.setattr(tracker.counts, "replace", interrupt_write)
    with pytest.raises(InterruptedError):
        tracker.add_batch(events.filter("row_id % 2 = 1"), 1)
    restarted_tracker = ItemCoverage(spark, tmp_path)
    for _ in range(2):
        restarted_tracker.add_batch(events.filter("row_id % 2 = 1"), 1)
    assert collect_sorted_rows(restarted_tracker.read()) == collect_sorted_rows(
        coverage.count_items(events)
    )


def test_running_risk_resumes_after_restart_and_skips_late_forms(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 8)
    risks = run_incrementally(
        spark,
        streams.track_running_risk,
        tiny_dir,
        "registry_daily",
        tmp_path,
        shuffled=False,
    )
    model, risks, accepted_by_stay = (
        load_registry_model(spark, tiny_dir).model,
        collect_by_key(risks, "row_id"),
        {},
    )
    forms = Registry(spark, tiny_dir).steps.orderBy("row_id").collect()
    for form in forms:
        history = accepted_by_stay.setdefault(form.hadm_id, [])
        if history and form.day < history[-1].day:
            assert risks[form.row_id][3:] == (True, None, None)
        else:
            history.append(form)
            score = lstm_score(model, [step.features for step in history])
            assert risks[form.row_id][3:] == (
                False,
                len(history),
                pytest.approx(score, abs=1e-12),
            )
    assert len(risks) == len(forms) and any(row.is_late for row in risks.values())


@pytest.mark.parametrize("day", [date(2201, 1, 1), date(1, 1, 2)])
def test_late_rows_update_day_blocks_only_if_first_reading_changes(
    spark, tmp_path, day
):
    def make_readings_df(*rows):
        df = create_small_dataframe(
            spark, rows, "hadm_id bigint, concept string, row_id bigint, value double"
        )
        return df.withColumn("chartdate", lit(day.isoformat()).cast("date"))

    blocks = DayBlocks(spark, tmp_path, ["hr", "rr"])
    blocks.build(
        make_readings_df(
            *((hadm_id, "hr", 50 + hadm_id, 80.0) for hadm_id in range(1, 6))
        )
    )
    late_df = make_readings_df(
        (1, "hr", 99, 90.0),
        (2, "hr", 2, 90.0),
        (3, "hr", 3, 80.0),
        (4, "rr", 98, 12.0),
        (6, "rr", 6, 9.0),
    )
    for batch_df in (
        late_df,
        late_df,
        make_readings_df(),
        make_readings_df((3, "hr", 30, 70.0), (5, "hr", 1, None)),
    ):
        blocks.merge(batch_df)
        assert collect_sorted_rows(blocks.read().drop("chartdate")) == [
            (1, 80, None, "unchanged"),
            (2, 90, None, "updated"),
            (3, 80, None, "unchanged"),
            (4, 80, 12, "updated"),
            (5, 80, None, "unchanged"),
            (6, None, 9, "inserted"),
        ]


def test_state_store_resumes_exactly_and_ignores_replayed_loads(
    spark, tmp_path, fragmented
):
    model = random_model()
    sequences = random_sequences([1, 2, 9, 4])
    steps = make_steps_df(spark, sequences).selectExpr(
        "*", "bigint(step) AS row_id", "step AS day"
    )
    state_store = RecurrentStateStore(spark, tmp_path, model)
    in_first_load = (col("step") <= 2) & (col("hadm_id") != "s3")
    for load_filter in (
        in_first_load,
        in_first_load,
        ~in_first_load,
        ~in_first_load,
        in_first_load,
    ):
        final_states = state_store.advance(steps.filter(load_filter))
    assert collect_sorted_rows(final_states, "hadm_id", "step", "score") == [
        (hadm_id, len(sequence), pytest.approx(lstm_score(model, sequence), abs=1e-12))
        for hadm_id, sequence in sequences.items()
    ]


def test_incremental_loads_with_late_rows_match_batch_run(spark, tiny_dir, tmp_path):
    def run_load(name, chart_filters, form_filters):
        input_dir = tmp_path / name
        input_dir.mkdir()
        filters = {"chartevents": chart_filters, "registry_daily": form_filters}
        for table_name in (
            *filters,
            "concept_entries",
            "registry_patients",
            "sequence_models",
        ):
            table = pq.read_table(
                f"{tiny_dir}/{table_name}.parquet", filters=filters.get(table_name)
            )
            pq.write_table(table, input_dir / f"{table_name}.parquet")
        jobs = (loads.merge_chart_load, loads.advance_registry_states)
        return [job(spark, input_dir, tmp_path / "out") for job in jobs]

    run_load("first", [("row_id", ">", 5_000)], [("day", "<=", 4), ("day", "!=", 2)])
    blocks, states = run_load("second", [("row_id", "<=", 5_000)], None)
    assert_matches_sql(
        blocks.drop("change"), extraction_sql.DAILY_FIRST_PIVOT, tiny_dir
    )
    scores_query = (
        f"SELECT hadm_id, score FROM ({sequence_reports_sql.SCORE_SEQUENCES})"
    )
    assert_matches_sql(states.select("hadm_id", "score"), scores_query, tiny_dir)
