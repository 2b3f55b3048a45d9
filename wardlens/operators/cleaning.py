"""Data cleaning filters that drop invalid rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from wardlens.operators.columns import numeric_columns, quoted

NON_MISSING_PREDICATES = {"string": "{} <> ''", "double": "abs({}) < double('inf')"}


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows in which any column is null, empty, NaN or infinite."""
    predicates = (
        NON_MISSING_PREDICATES.get(dtype, "{} IS NOT NULL").format(quoted(name))
        for name, dtype in df.dtypes
    )
    return _where_all(df, predicates)


def drop_negative_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a negative value in `columns` (default: all numeric). Nulls are kept."""
    checked_cols = numeric_columns(df) if columns is None else columns
    return _where_all(
        df, (f"({quoted(name)} < 0) IS NOT TRUE" for name in checked_cols)
    )


def drop_outliers(
    df: DataFrame, columns: Sequence[str], n_stddevs: float = 4.0
) -> DataFrame:
    """Keep rows with all values strictly within `n_stddevs` sample standard deviations of the mean.

    Statistics are computed once, before filtering. Constant columns are skipped.
    `df` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    quoted_cols = list(map(quoted, columns))
    stats_template = "struct(avg({0}), stddev_samp({0}), min({0}) < max({0}))"
    statistics = df.selectExpr(*map(stats_template.format, quoted_cols)).first()
    predicates = (
        f"abs({name} - double('{mean!r}')) < double('{n_stddevs * stddev!r}')"
        for name, (mean, stddev, has_variance) in zip(
            quoted_cols, statistics, strict=True
        )
        if has_variance
    )
    return _where_all(df, predicates)


def _where_all(df: DataFrame, predicates: Iterable[str]) -> DataFrame:
    return df.filter(" AND ".join(predicates) or "true")
