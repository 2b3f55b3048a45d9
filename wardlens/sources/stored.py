"""Read a panel or cohort saved by an earlier job instead of the raw exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.cohort import COHORT_COLUMNS
from wardlens.operators.columns import require_columns
from wardlens.sources.csv_files import read_csv
from wardlens.storage.files import Location, join_path, exists, is_folder
from wardlens.vocabulary import BODY_MEASUREMENTS, COHORT_MEASUREMENTS, STAY_KEY

COHORT_TYPES: Mapping[str, str] = {
    **dict.fromkeys(COHORT_COLUMNS, "int"),
    **dict.fromkeys(COHORT_MEASUREMENTS, "double"),
    STAY_KEY: "bigint",
    "chartdate": "date",
}


def read_panel(spark: SparkSession, path: Location) -> DataFrame:
    """Read a daily panel from Parquet. The rounded CSV copy would produce a different cohort."""
    _require_success_marker(spark, path, "panel")
    panel = spark.read.parquet(str(path))
    require_columns(
        panel, [*COHORT_COLUMNS, *BODY_MEASUREMENTS], f"The panel at {path}"
    )
    return panel


def read_cohort(spark: SparkSession, path: Location) -> DataFrame:
    """Read a hospital cohort from Parquet, or from CSV if the path ends in `.csv` or `.csv.gz`."""
    _require_success_marker(spark, path, "cohort")
    is_csv = str(path).rstrip("/").endswith((".csv", ".csv.gz"))
    cohort = (
        read_csv(spark, path, COHORT_TYPES) if is_csv else spark.read.parquet(str(path))
    )
    require_columns(cohort, COHORT_COLUMNS, f"The cohort at {path}")
    return cohort.select(*COHORT_COLUMNS)


def _require_success_marker(
    spark: SparkSession, path: Location, dataset_name: str
) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no stored {dataset_name} at {path}")
    if is_folder(spark, path) and not exists(spark, join_path(path, "_SUCCESS")):
        raise FileNotFoundError(f"The {dataset_name} at {path} is only half written")
