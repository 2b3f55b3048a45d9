"""Judging web captures by block lists as these stood when each page was fetched.

A list is a log of entries with `list_name`, `pattern`, `action` (`add` or `remove`), `effective_at`
and, if wanted, `expires_at`. A pattern is a domain, which covers its subdomains, and may go on with
a path, which covers what lies below it: `example.org/ads` covers `www.example.org/ads/1`, but
neither `notexample.org/ads` nor `example.org/adsl`. Schemes, users, ports, queries, fragments,
doubled slashes and the case of hosts are ignored. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    regexp_extract,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unix_micros,
    when,
)

from wardlens.llm.joins import (
    left_join_as_struct,
    unique_column_name,
    with_previous_non_null,
)
from wardlens.operators.skew import find_hot_keys, join_lookup
from wardlens.storage.scratch import ScratchWorkspace, materialize

HOST_PATH_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
RULE_KEY = ["rule", "list_name"]
MATCHES_SCHEMA = "array<struct<list_name: string, rule: string, valid_from: timestamp, valid_to: timestamp>>"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each `rule` of each `list_name` holds: from `valid_from` up to, not at, `valid_to`.

    An addition holds until it expires or the next entry for its rule takes effect; if neither
    happens, `valid_to` is null. Of entries at the same instant a removal wins, and else the one
    that expires last. An entry without a list, a host, a known action or a time is ignored.
    """
    has_expiry = "expires_at" in entries.columns
    expiry = (col("expires_at") if has_expiry else lit(None)).try_cast("timestamp")
    labels, segments = _split_url("pattern")
    changes = (
        entries.filter(col("action").isin("add", "remove") & (size(labels) > 0))
        .groupBy(
            _format_rule(labels, segments).alias("rule"),
            "list_name",
            col("effective_at").try_cast("timestamp").alias("valid_from"),
        )
        .agg(
            bool_and(col("action") == "add").alias("adds"),
            when(bool_and(isnotnull(expiry)), F.max(expiry)).alias("expiry"),
        )
        .dropna(subset=["list_name", "valid_from"])
        .withColumn("newest_first", -unix_micros("valid_from"))
    )
    with ScratchWorkspace(entries.sparkSession) as work:
        followed = with_previous_non_null(
            changes, RULE_KEY, ["newest_first"], "valid_from", work
        )
        intervals = followed.filter("adds").select(
            "list_name",
            "rule",
            "valid_from",
            least("expiry", "before").alias("valid_to"),
        )
        return materialize(
            intervals.filter(_is_before(col("valid_from"), col("valid_to")))
        )


def apply_blocklists(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add `matches`, the intervals that cover each `url` at its `fetched_at`, and `blocked`.

    `intervals` comes from `validity_intervals`. Each capture looks up its domains and the paths
    above it, and an as-of join finds the latest interval of each that began by the time of the
    fetch. Neither a host with most of the captures nor a rule with a long history gathers in a
    task.

    A capture without a host or a time matches nothing, as do all if there are no intervals. Every
    row stays, repeated or not, with its other columns; those with the new names are replaced.
    """
    fetched_at = col("fetched_at").try_cast("timestamp")
    lookups = (
        captures.select("url", fetched_at.alias("time"))
        .dropna()
        .withColumn("rule", explode(_candidate_rules("url", intervals)))
    )
    with ScratchWorkspace(captures.sparkSession) as work:
        lists = work.store(
            intervals.groupBy("rule").agg(collect_set("list_name").alias("lists"))
        )
        listed = work.store(
            join_lookup(lookups, lists, "rule", find_hot_keys(lookups, "rule"))
            .select("rule", explode("lists").alias("list_name"), "time", "url")
            .distinct()
        )
        # An interval has no url, and so sorts ahead of the captures at its first instant.
        timeline = intervals.select(
            *RULE_KEY, col("valid_from").alias("time"), struct("*").alias("interval")
        ).unionByName(listed, allowMissingColumns=True)
        findings = materialize(
            with_previous_non_null(
                timeline, RULE_KEY, ["time", "url"], "interval", work
            )
            .dropna(subset=["url", "before"])
            .filter(_is_before(col("time"), col("before.valid_to")))
            .groupBy("url", "time")
            .agg(sort_array(collect_list("before")).alias("matches"))
        )
    found = unique_column_name(captures, "found")
    return (
        left_join_as_struct(
            captures, findings, {"url": col("url"), "time": fetched_at}, found
        )
        .withColumn(
            "matches", coalesce(col(found)["matches"], array().cast(MATCHES_SCHEMA))
        )
        .withColumn("blocked", isnotnull(found))
        .drop(found)
    )


def _is_before(time: Column, end: Column) -> Column:
    return isnull(end) | (time < end)


def _split_url(url: str) -> tuple[Column, Column]:
    """The labels of an address's host and the segments of its path."""
    host, path = (regexp_extract(url, HOST_PATH_PATTERN, group) for group in (1, 2))
    labels = split(lower(host), r"\.")
    segments = split(rtrim(path), "/")
    return array_remove(labels, ""), array_remove(segments, "")


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _candidate_rules(url: str, intervals: DataFrame) -> Column:
    """Every rule that would cover an address and is no deeper than the deepest on any list."""
    deepest = intervals.agg(*(F.max(size(part)) for part in _split_url("rule"))).first()
    max_labels, max_segments = (depth or 0 for depth in deepest)

    def rules(parts: Column) -> Column:
        labels = parts["labels"]
        segments = parts["segments"]
        n_labels = sequence(lit(0), least(size(labels), lit(max_labels)))
        n_segments = sequence(lit(0), least(size(segments), lit(max_segments)))
        by_domain = transform(
            array_remove(n_labels, 0),
            lambda n: transform(
                n_segments,
                lambda m: _format_rule(F.slice(labels, -n, n), F.slice(segments, 1, m)),
            ),
        )
        return flatten(by_domain)

    # Binding the parts to a lambda's argument has the address parsed once, not once per rule.
    labels, segments = _split_url(url)
    parsed = struct(labels.alias("labels"), segments.alias("segments"))
    return transform(array(parsed), rules)[0]
