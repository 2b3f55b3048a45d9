"""Build the daily panel with columns determined by the concept dictionary."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from wardlens.operators import concepts, days, stays
from wardlens.operators.columns import explode_features, feature_vector
from wardlens.plans.datasets import Hospital
from wardlens.plans.extraction import CSV_DECIMALS
from wardlens.session import create_small_dataframe
from wardlens.sources.outputs import OutputFolder
from wardlens.storage.files import Location
from wardlens.storage.scratch import materialize
from wardlens.vocabulary import STAY_DAY_KEYS

# One charting system records inspired oxygen (FiO2) as a percentage, the other as a fraction.
SEPARATE_OXYGEN_UNITS = ((610152, "fio2_percent"),)

MAX_COLUMNS = 10_000


def dictionary_panel(
    spark: SparkSession,
    input_dir: Location,
    output_dir: Location | None = None,
    extra_entries: Sequence[tuple[int, str]] = SEPARATE_OXYGEN_UNITS,
) -> DataFrame:
    """Build the daily panel with one measurement column per concept in the dictionary.

    `extra_entries` are (item, concept) pairs that override the dictionary. Writes the panel and its
    admission snapshot as CSV, adding a numeric suffix to concept names that collide with another
    column. Returns the measurements in long format, including nulls.
    """
    hospital = Hospital(spark, input_dir)
    entries = concepts.append_entries(hospital.tables["concept_entries"], extra_entries)
    dictionary = materialize(concepts.deduplicate_dictionary(entries))
    concept_rows = (
        dictionary.select("concept").distinct().orderBy("concept").head(MAX_COLUMNS + 1)
    )
    if len(concept_rows) > MAX_COLUMNS:
        raise ValueError(f"A panel cannot have more than {MAX_COLUMNS} concepts")

    # Concept names may differ only by case, so use numbered column aliases until write time.
    aliases = {name: f"concept_{index}" for index, (name,) in enumerate(concept_rows)}
    readings = concepts.convert_events(hospital.tables["chartevents"], dictionary)
    lookup = create_small_dataframe(
        spark, aliases.items(), "concept string, slot string"
    )
    readings = readings.join(broadcast(lookup), "concept").withColumn(
        "concept", col("slot")
    )
    ratios = {
        name: (formula, [aliases[concept] for concept in inputs])
        for name, (formula, inputs) in days.DERIVED_COLUMNS.items()
        if aliases.keys() >= set(inputs)
    }
    daily_values = days.with_derived_columns(
        days.pivot_daily_values(readings, list(aliases.values())), ratios
    )
    panel = materialize(stays.build_daily_panel(daily_values, *hospital.side_tables))

    snapshot = stays.first_known_values(panel)
    OutputFolder(spark, output_dir).write_csv(
        CSV_DECIMALS,
        dictionary_panel=_with_concept_names(panel, aliases),
        dictionary_snapshot=_with_concept_names(snapshot, aliases),
    )
    values = feature_vector(list(aliases.values()))
    measurements = explode_features(
        panel, list(aliases), [*STAY_DAY_KEYS, "day"], "concept", value=values
    )
    return measurements.select(*STAY_DAY_KEYS, "concept", "day", "value")


def _with_concept_names(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    used_names = {name.lower() for name in df.columns} - set(aliases.values())
    headers = {}
    for concept, alias in sorted(aliases.items(), reverse=True):
        candidates = itertools.chain(
            [concept], (f"{concept}_{n}" for n in itertools.count(2))
        )
        headers[alias] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(headers[alias].lower())
    return df.toDF(*(headers.get(name, name) for name in df.columns))
