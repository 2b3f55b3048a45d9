import math
import random
from datetime import UTC, datetime

from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from wardlens.llm.jobs import listed_captures
from wardlens.llm.url_lists import apply_blocklists, validity_intervals
from wardlens.llm.web_packages import read_records, write_packages


def make_intervals_df(spark, rows):
    """Build validity intervals from synthetic blocklist entries with times in epoch seconds."""
    schema = "list_name string, pattern string, action string, effective_at int, expires_at int"
    timestamp_cols = {
        name: timestamp_seconds(name) for name in ("effective_at", "expires_at")
    }
    return validity_intervals(
        spark.createDataFrame(rows, schema).withColumns(timestamp_cols)
    )


def make_captures_df(spark, rows):
    captures = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "id int, url string, fetched_at int"
    )
    return captures.withColumn("fetched_at", timestamp_seconds("fetched_at"))


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "A.org", "add", 10, None),
        ("spam", "http://a.org/", "remove", 20, None),
        ("spam", "a.org", "add", 30, 35),
        ("spam", "a.org", "add", 30, 45),
        ("spam", "a.org", "add", 50, None),
        ("spam", "a.org", "remove", 50, None),
        ("spam", "a.org", "add", 60, 60),
        *[("ads", "a.org/x/", "add", 15, None)] * 2,
        *[
            (None, "b", "add", 1, 9),
            ("ads", None, "add", 1, 9),
            ("ads", "", "add", 1, 9),
        ],
        *[
            ("ads", "b", "maybe", 1, 9),
            ("ads", "b", None, 1, 9),
            ("ads", "b", "add", None, 9),
        ],
    ]
    epoch_cols = (unix_seconds(name) for name in ("valid_from", "valid_to"))
    assert collect_sorted_rows(
        make_intervals_df(spark, entries), "list_name", "rule", *epoch_cols
    ) == [
        ("ads", "a.org/x", 15, None),
        ("spam", "a.org", 10, 20),
        ("spam", "a.org", 30, 45),
    ]


def test_matching_respects_interval_and_url_boundaries(spark):
    intervals = make_intervals_df(
        spark, [("ads", "a.org/x", "add", 10, 20), ("ads", "[::1]", "add", 0, 5)]
    )
    cases = {
        True: [
            ("a.org/x", 10),
            ("a.org/x", 10),
            ("HTTPS://me@WWW.A.org.:80//x/y?z#w", 19),
        ]
        + [
            ("http://[::1]:8080/", 1),
            ("http://" + "s." * 9_000 + "a.org/x" + "/y" * 9_000, 15),
        ],
        False: [
            ("a.org/x", 9),
            ("a.org/x", 20),
            ("a.org/x", None),
            (None, 15),
            ("", 15),
            ("://", 15),
        ]
        + [
            (url, 15)
            for url in ("ba.org/x", "a.org/xy", "a.org/X", "a.org.b/x", "a.org?/x")
        ],
    }
    rows = [(row, blocked) for blocked, case_rows in cases.items() for row in case_rows]
    captures = make_captures_df(spark, [row for row, _ in rows])
    captures = with_conflicting_columns(
        captures, "rule", "time", "found", "matches", "blocked"
    )
    actual = collect_sorted_rows(
        apply_blocklists(captures, intervals), "id", "blocked", "found", "time"
    )
    assert actual == [
        (n, blocked, "found", "time") for n, (_, blocked) in enumerate(rows)
    ]
    assert not any(
        row.blocked
        for row in apply_blocklists(captures, make_intervals_df(spark, [])).collect()
    )
    assert apply_blocklists(make_captures_df(spark, []), intervals).collect() == []


def test_skewed_host_with_long_history_matches_log_replay(spark, fragmented):
    rng = random.Random(0)
    url_by_rule = {
        "hot.org": "hot.org/a/b",
        "hot.org/a": "www.hot.org/a",
        "cold.org": "cold.org/a",
    }
    entries = [
        (
            name,
            rng.choice([*url_by_rule, "hot.org"]),
            rng.choice(["add", "remove"]),
            effective_at,
            expires_at,
        )
        for name in ("ads", "spam")
        for effective_at in range(0, 1_000, 7 if name == "ads" else 190)
        for expires_at in [rng.choice([None, effective_at + 5])]
    ]
    captures = [
        (rng.choice(list(url_by_rule.values())), rng.randrange(1_100))
        for _ in range(600)
    ]

    def replay_log(url, fetched_at):
        expirations = {}
        for name, rule, action, effective_at, expires_at in entries:
            if effective_at <= fetched_at and rule in url:
                expirations[name, rule] = (
                    (expires_at or math.inf) if action == "add" else 0
                )
        return sorted(
            key for key, expires_at in expirations.items() if fetched_at < expires_at
        )

    result_df = apply_blocklists(
        make_captures_df(spark, captures), make_intervals_df(spark, entries)
    )
    matches = [
        [match[:2] for match in row[1]]
        for row in collect_sorted_rows(result_df, "id", "matches")
    ]
    assert matches == [replay_log(*capture) for capture in captures]


def test_job_flags_same_urls_from_captures_table_and_package_indexes(spark, tmp_path):
    effective_at = 1_720_094_400
    entry = ("ads", "a.org", "add", datetime.fromtimestamp(effective_at, UTC))
    schema = "list_name string, pattern string, action string, effective_at timestamp"
    spark.createDataFrame([entry], schema).write.parquet(
        str(tmp_path / "list_entries.parquet")
    )
    capture_rows = [
        ("http://a.org/1", effective_at - 1),
        ("http://a.org/2", effective_at),
        ("http://b.org/", effective_at),
    ]
    captures = make_captures_df(spark, capture_rows)
    captures.write.parquet(str(tmp_path / "captures.parquet"))
    pages = captures.withColumns({"page_id": col("id"), "html": col("url")})
    write_packages(pages, tmp_path / "crawl", col("fetched_at"))

    expected = [
        ("http://a.org/1", False),
        ("http://a.org/2", True),
        ("http://b.org/", False),
    ]
    assert (
        collect_sorted_rows(listed_captures(spark, tmp_path), "url", "blocked")
        == expected
    )
    flagged_df = listed_captures(spark, tmp_path, tmp_path / "crawl")
    assert collect_sorted_rows(flagged_df, "url", "blocked") == expected
    assert collect_sorted_rows(
        read_records(flagged_df.filter("blocked")), "payload"
    ) == [(b"http://a.org/2",)]
