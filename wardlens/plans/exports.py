"""Profile the raw exports to check that they load completely before downstream jobs use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.columns import union_labelled
from wardlens.operators.counts import count_distinct_values, profile_numeric_columns
from wardlens.plans.datasets import REGISTRY_TABLES
from wardlens.sources.csv_files import read_inferred_csv
from wardlens.sources.schemas import TABLE_SCHEMAS
from wardlens.sources.tables import locate_tables, read_table, read_tables
from wardlens.storage.files import Location

CLINICAL_TABLES = (
    "admissions",
    "patients",
    "diagnoses_icd",
    "procedureevents",
    "d_items",
)


def chart_log(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Read the required, typed columns of the chart log without dropping or modifying rows."""
    return read_table(spark, input_dir, "chartevents").select(
        TABLE_SCHEMAS["chartevents"].required
    )


def clinical_table_inventory(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Report the data type and the populated and distinct counts of each clinical table column."""
    tables = read_tables(spark, input_dir, *CLINICAL_TABLES)
    reports = dict(
        zip(CLINICAL_TABLES, map(count_distinct_values, tables), strict=True)
    )
    return union_labelled(reports, "table_name")


def registry_csv_inventory(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Report which columns of the registry CSV files are numeric, using schema inference."""
    paths = locate_tables(spark, input_dir, *REGISTRY_TABLES)
    reports = {
        table: profile_numeric_columns(read_inferred_csv(spark, path))
        for table, path in paths.items()
    }
    return union_labelled(reports, "table_name")
