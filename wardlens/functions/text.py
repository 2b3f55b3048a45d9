"""String expressions. Codes and labels are matched exactly, without trimming or case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, when


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def indicator(text: Column, category: str) -> Column:
    """Return 1 if the value equals `category`, and 0 for anything else, including null."""
    return text.eqNullSafe(category).cast("int")


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number to `decimals` places.

    Falls back to the slower `format_string` only for values that do not fit in a decimal type.
    """
    text = number.try_cast(f"decimal(38, {decimals})").cast("string")
    return when(
        number.isNotNull(), coalesce(text, format_string(f"%.{decimals}f", number))
    )
