"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, extract, lit, make_dt_interval, when

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for padded, partial or invalid dates."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def chart_date(timestamp: Column) -> Column:
    """Return the calendar date of a reading's timestamp."""
    return timestamp.cast("date")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count elapsed 24-hour periods, rounding down: an `end` one hour before `start` gives -1."""
    interval = end - start
    truncated_days = extract(lit("DAY"), interval)
    return truncated_days - (interval < make_dt_interval(truncated_days)).cast("int")


def calendar_days_between(start: Column, end: Column) -> Column:
    """Count calendar days between two timestamps or dates, ignoring the time of day."""
    return datediff(chart_date(end), chart_date(start))


def days_between_texts(start: Column, end: Column) -> Column:
    """Count calendar days between two yyyy-MM-dd strings, returning null if either is invalid."""
    return datediff(parse_date(end), parse_date(start))
