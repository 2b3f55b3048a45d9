"""Numeric expressions that use null for all missing values and never raise on invalid input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    covar_pop,
    exp,
    floor,
    forall,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

# Decimal or scientific notation. Possessive quantifiers keep matching linear on long notes.
DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < math.inf, number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; a plain cast would also accept '98.6F', '1d' and 'NaN'."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double; overflowing values such as '1e999' become null."""
    return finite(parse_decimal(text))


def divide_or_null(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or null if it is undefined or not finite."""
    return finite(try_divide(dividend, divisor))


def divide_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if it is undefined (the convention for precision, recall and F1)."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def equal_width_bin(value: Column, lo: Column, hi: Column, n_bins: int) -> Column:
    """Return the zero-based bin index, or 0 if `lo` equals `hi`. The last bin includes `hi`."""
    bin_index = floor(n_bins * (value - lo) / (hi - lo))
    return when(lo == hi, 0).otherwise(least(bin_index, lit(n_bins - 1))).cast("int")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def predicted_class(score: Column) -> Column:
    """Return 1 for a probability above 0.5, otherwise 0. Exactly 0.5 predicts survival."""
    return (score > 0.5).cast("int")


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def is_padding(features: Column) -> Column:
    """Check whether a feature vector is all zeros, which marks padding in a sequence."""
    return forall(features, lambda x: x == 0)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns to their Pearson correlation, or null if either is constant.

    Constant columns are detected by min and max, since rounding can give them nonzero variance.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        both_vary, divide_or_null(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
