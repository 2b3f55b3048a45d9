"""Helpers for selecting, renaming, casting and reshaping DataFrame columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, from_json, inline, lit, when
from pyspark.sql.types import NumericType

from wardlens.functions.numbers import finite, parse_number
from wardlens.functions.text import null_if_empty

INTEGER_PATTERN = r"\A[+-]?\d{1,18}\z"


def quoted(name: str) -> str:
    """Quote an identifier with backticks, since external headers may contain dots."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    existing_columns = set(df.columns)
    missing = [name for name in names if name not in existing_columns]
    if missing:
        raise ValueError(f"{table_name} lacks these columns: {', '.join(missing)}")


def select_and_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `mapping`, preserving its order."""
    require_columns(df, mapping)
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in mapping.items())
    )


def move_columns_first(df: DataFrame, *names: str) -> DataFrame:
    """Move the given columns to the front."""
    return df.selectExpr(*map(quoted, dict.fromkeys([*names, *df.columns])))


def columns_of_type(df: DataFrame, *data_types: str) -> list[str]:
    """Return the names of columns with any of the given types, such as 'int' or 'double'."""
    return [name for name, data_type in df.dtypes if data_type in data_types]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, including IDs."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def normalise_missing_values(df: DataFrame) -> DataFrame:
    """Replace empty strings, NaN and infinities with null."""
    string_exprs = {
        name: null_if_empty(column(name)) for name in columns_of_type(df, "string")
    }
    float_exprs = {
        name: finite(column(name)) for name in columns_of_type(df, "double", "float")
    }
    return df.withColumns(string_exprs | float_exprs)


def infer_numeric_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest of bigint, double or string that fits all values."""
    types = ("bigint", "double", "string")

    def infer_type_index(text: Column) -> Column:
        return (
            when(text.rlike(INTEGER_PATTERN), types.index("bigint"))
            .when(parse_number(text).isNotNull(), types.index("double"))
            .when(text.isNotNull(), types.index("string"))
        )

    type_indices = df.agg(
        *(F.max(infer_type_index(column(name))) for name in df.columns)
    ).first()
    return df.withColumns(
        {
            name: column(name).cast(types[type_index])
            for name, type_index in zip(df.columns, type_indices, strict=True)
            if type_index is not None
        }
    )


def feature_vector(names: Sequence[str]) -> Column:
    """Assemble the named columns into an array of doubles for model input."""
    elements = ", ".join(f"double({quoted(name)})" for name in names)
    return expr(f"array({elements})")


def text_array(values: Sequence[str]) -> Column:
    """Build a constant string array, passed to Spark as a single literal regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def explode_features(
    df: DataFrame,
    names: Sequence[str],
    keep: Sequence[str] = (),
    label: str = "feature",
    **vectors: Column | str,
) -> DataFrame:
    """Explode `vectors` to one row per input row and feature, with the feature name in `label`."""
    arrays = {label: text_array(names)} | {
        name: col(vector) if isinstance(vector, str) else vector
        for name, vector in vectors.items()
    }
    return df.withColumns(arrays).select(*keep, inline(arrays_zip(*arrays)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union the DataFrames, adding each one's name in a leading `label` column."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())
