"""Read and write clinical CSV exports, which use a header, doubled quotes and multiline fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from wardlens.functions.text import format_fixed_point
from wardlens.functions.times import TIME_FORMAT
from wardlens.operators.columns import (
    column,
    columns_of_type,
    infer_numeric_types,
    normalise_missing_values,
    quoted,
)
from wardlens.operators.ordering import with_rank
from wardlens.storage.files import Location, exists

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIME_FORMAT,
}

# Fail the job on a malformed row or a header mismatch between files.
STRICT_READ_OPTIONS = {"mode": "FAILFAST", "enforceSchema": False}

# Set to false if no field contains a line break, so uncompressed files can be split across tasks.
MULTI_LINE_SETTING = "spark.wardlens.csv.multiLine"


def read_csv(
    spark: SparkSession,
    path: Location,
    column_types: Mapping[str, str],
    order_column: str | None = None,
) -> DataFrame:
    """Read the declared columns present in the files, matching header names case-insensitively.

    Empty strings, NaN and infinities are read as null. If `order_column` is missing, as in manually
    maintained files, it is generated as a 1-based row number ordered by file path and row position.
    """
    header = [name.lower() for name in _csv_reader(spark, path).csv(str(path)).columns]
    schema = ", ".join(
        f"{quoted(name)} {column_types.get(name, 'string')}" for name in header
    )
    df = _csv_reader(spark, path).schema(schema).csv(str(path))
    selected_columns = [
        name for name in column_types if name in header or name == order_column
    ]
    if order_column and order_column not in header:
        sort_keys = {
            "_file": col("_metadata.file_path"),
            "_line": monotonically_increasing_id(),
        }
        df = with_rank(df.withColumns(sort_keys), order_column, list(sort_keys))
    return normalise_missing_values(df.select(selected_columns))


def read_inferred_csv(spark: SparkSession, path: Location) -> DataFrame:
    """Read CSV files without a declared schema, inferring each column's type from all rows.

    A column is numeric only if it has non-null values and all are decimal numbers. Spark's built-in
    inference would also parse values such as '98F' or '1d' as numbers, corrupting them.
    """
    return infer_numeric_types(
        normalise_missing_values(_csv_reader(spark, path).csv(str(path)))
    )


def csv_writer(df: DataFrame, decimals: int | None = None) -> DataFrameWriter:
    """Return a CSV writer that leaves missing values empty, with optional fixed-point doubles."""
    df = normalise_missing_values(df)
    if decimals is not None:
        double_columns = columns_of_type(df, "double")
        df = df.withColumns(
            {
                name: format_fixed_point(column(name), decimals)
                for name in double_columns
            }
        )
    return df.write.format("csv").options(**CSV_OPTIONS)


def write_export(df: DataFrame, path: Location) -> None:
    """Write a new hospital-style export: gzip CSV with upper-case column names."""
    renamed_df = df.toDF(*(name.upper() for name in df.columns))
    csv_writer(renamed_df).option("compression", "gzip").save(str(path))


def _csv_reader(spark: SparkSession, path: Location) -> DataFrameReader:
    if not exists(spark, path):
        raise FileNotFoundError(f"No CSV files at {path}")
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "true")
    return spark.read.options(
        **CSV_OPTIONS, **STRICT_READ_OPTIONS, multiLine=multi_line
    )
