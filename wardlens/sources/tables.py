"""Locate and read input tables stored as Parquet or as raw CSV exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.columns import require_columns
from wardlens.session import run_concurrently
from wardlens.sources.csv_files import read_csv
from wardlens.sources.schemas import TABLE_SCHEMAS
from wardlens.storage.files import Location, join_path, exists
from wardlens.storage.scratch import materialize

SUFFIXES = (".parquet", ".csv.gz", ".csv")


def locate_tables(
    spark: SparkSession, input_dir: Location, *tables: str
) -> dict[str, str]:
    """Return each table's path in `input_dir`, or raise one error listing all missing tables."""
    paths, missing = {}, []
    for table in tables:
        candidates = [
            *(table + suffix for suffix in SUFFIXES),
            *TABLE_SCHEMAS[table].export_names,
        ]
        file_name = next(
            (name for name in candidates if exists(spark, join_path(input_dir, name))),
            None,
        )
        if file_name:
            paths[table] = join_path(input_dir, file_name)
        else:
            missing.append(f"{table} ({' or '.join(candidates)})")
    if missing:
        raise FileNotFoundError(f"Missing input in {input_dir}: {'; '.join(missing)}")
    return paths


def read_tables(
    spark: SparkSession, input_dir: Location, *tables: str
) -> list[DataFrame]:
    """Read several tables, validating that each exists and has its required columns."""
    paths = locate_tables(spark, input_dir, *tables)
    return run_concurrently(
        spark, (partial(_read, spark, table, paths[table]) for table in tables)
    )


def read_table(spark: SparkSession, input_dir: Location, table: str) -> DataFrame:
    """Read one table, validating that it exists and has its required columns."""
    return _read(spark, table, locate_tables(spark, input_dir, table)[table])


def read_table_staged(
    spark: SparkSession, input_dir: Location, table: str
) -> DataFrame:
    """Read one table, staging a CSV export as Parquet so that it is parsed only once."""
    path = locate_tables(spark, input_dir, table)[table]
    df = _read(spark, table, path)
    return df if path.endswith(".parquet") else materialize(df)


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    schema = TABLE_SCHEMAS[table]
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = read_csv(spark, path, schema.columns, schema.file_order)
    require_columns(df, schema.required, path)
    return df
