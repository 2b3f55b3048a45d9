"""Map chart items to clinical concepts and parse charted text into numeric values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from wardlens.functions.clinical import tobacco_use
from wardlens.functions.numbers import finite, parse_decimal
from wardlens.functions.text import null_if_empty
from wardlens.functions.times import chart_date
from wardlens.session import create_small_dataframe
from wardlens.vocabulary import BUILT_IN_ITEMS, STAY_KEY

Converters = Mapping[str, Callable[[Column], Column]]

# Converters for concepts with categorical rather than numeric values.
DEFAULT_CONVERTERS: Converters = {"tobacco": tobacco_use}

MAX_BROADCAST_ITEMS = 10_000
DICTIONARY_SALTS = 64


def deduplicate_dictionary(entries: DataFrame) -> DataFrame:
    """Keep each chart item's last entry by line number, falling back to the built-in entry."""
    chart_entries = entries.filter(col("linksto") == "chartevents").dropna(
        subset=["name", "itemid"]
    )
    built_in = create_small_dataframe(
        entries.sparkSession,
        [(itemid, name, None) for itemid, name in BUILT_IN_ITEMS.items()],
        "itemid bigint, name string, line_no bigint",
    )
    return (
        built_in.unionByName(chart_entries.select(built_in.columns))
        .groupBy("itemid")
        .agg(
            F.max(struct("line_no", "name"))["name"].alias("concept"),
            F.max("line_no").alias("line_no"),
            count_distinct("name").cast("int").alias("n_names"),
        )
    )


def append_entries(entries: DataFrame, extra: Sequence[tuple[int, str]]) -> DataFrame:
    """Append (itemid, concept) pairs to the dictionary, continuing its line numbering."""
    last_line = entries.agg(F.max("line_no")).first()[0] or 0
    new_entries = create_small_dataframe(
        entries.sparkSession,
        [
            (line, *entry, "chartevents")
            for line, entry in enumerate(extra, last_line + 1)
        ],
        "line_no bigint, itemid bigint, name string, linksto string",
    )
    return entries.unionByName(new_entries, allowMissingColumns=True)


def fingerprint_converters(converters: Converters | None) -> str:
    """Return a fingerprint of the custom converters' column expressions and pickled functions."""
    sorted_converters = sorted((converters or {}).items())
    return repr(
        [
            (name, fn(col("value")), cloudpickle.dumps(fn))
            for name, fn in sorted_converters
        ]
    )


def with_sibling_items(dictionary: DataFrame) -> DataFrame:
    """Add `concept_itemids`, listing all item IDs that are merged into each entry's concept."""
    items = dictionary.groupBy("concept").agg(
        sort_array(collect_list("itemid")).alias("concept_itemids")
    )
    return dictionary.join(items, "concept").select(
        *dictionary.columns, "concept_itemids"
    )


def join_concepts(
    events: DataFrame,
    dictionary: DataFrame,
    max_broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Inner join batch or streaming events to the dictionary to add `concept`.

    A small dictionary is broadcast, and its item IDs are pushed down as a scan filter.
    A larger one uses a salted shuffle join, because events can be heavily skewed to one item.
    """
    item_concepts = dictionary.select("itemid", "concept")
    entries = item_concepts.limit(max_broadcast_items + 1).collect()
    if len(entries) <= max_broadcast_items:
        lookup = create_small_dataframe(
            events.sparkSession, entries, "itemid bigint, concept string"
        )
        matched_events = events.filter(
            col("itemid").isin([entry.itemid for entry in entries])
        )
        return matched_events.join(broadcast(lookup), "itemid")
    salted_lookup = item_concepts.withColumn(
        "_salt", explode(sequence(lit(0), lit(DICTIONARY_SALTS - 1)))
    )
    salted_events = events.withColumn(
        "_salt", pmod(F.hash("row_id"), lit(DICTIONARY_SALTS))
    )
    return salted_events.join(salted_lookup, ["itemid", "_salt"]).drop("_salt")


def convert_events(
    events: DataFrame, dictionary: DataFrame, converters: Converters | None = None
) -> DataFrame:
    """Convert events with a known concept, stay, timestamp and non-empty value to numeric readings.

    Rows that cannot be parsed are kept with a null value. `converters` overrides parsing per
    concept with a function from the string column to a numeric column.
    """
    complete_events = events.filter(
        isnotnull(STAY_KEY) & isnotnull("charttime") & (col("value") != "")
    )
    return _as_readings(join_concepts(complete_events, dictionary), converters).drop(
        "raw_value"
    )


def validate_events(
    events: DataFrame, dictionary: DataFrame, converters: Converters | None = None
) -> DataFrame:
    """Convert all known-concept events, keeping `raw_value` and adding a validation `status`."""
    return _as_readings(join_concepts(events, dictionary), converters).withColumn(
        "status",
        when(isnull(STAY_KEY), "no_stay")
        .when(isnull("charttime"), "no_time")
        .when(null_if_empty(col("raw_value")).isNull(), "no_value")
        .when(isnull("value"), "unreadable")
        .otherwise("landed"),
    )


def _as_readings(mapped_events: DataFrame, converters: Converters | None) -> DataFrame:
    text = col("value")
    parsed = parse_decimal(text)
    for concept, convert in {**DEFAULT_CONVERTERS, **(converters or {})}.items():
        parsed = when(
            col("concept") == concept, convert(text).cast("double")
        ).otherwise(parsed)
    readings = mapped_events.select(
        "row_id",
        STAY_KEY,
        "concept",
        "charttime",
        chart_date(col("charttime")).alias("chartdate"),
        parsed.alias("value"),
        text.alias("raw_value"),
    )
    return readings.withColumn("value", finite(col("value")))
