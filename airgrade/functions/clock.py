"""Column expressions for parsing and converting dates and hours.

All loggers use the same clock, with no daylight saving time. Time series are therefore computed on
an *hour index* (hours since 1970-01-01 00:00) and are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    sequence,
    timestamp_add,
    timestamp_seconds,
    trunc,
    try_element_at,
    try_to_date,
    unix_date,
)

from airgrade.functions.numbers import to_measure
from airgrade.layout import DATE_FORMAT, DATE_PATTERN

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def extract_date_token(text: Column, pattern: str = DATE_PATTERN) -> Column:
    """Extract the first match of the date pattern, or an empty string if there is none."""
    return regexp_extract(text, pattern, 0)


def parse_date(token: Column, date_format: str = DATE_FORMAT) -> Column:
    """Parse the token as a date, returning null if it is not a valid calendar date."""
    return try_to_date(nullif(token, lit("")), date_format)


def is_valid_hour(hour: Column) -> Column:
    """Return whether the hour is between 0 and 23, inclusive."""
    return hour.between(0, HOURS_PER_DAY - 1)


def parse_hour(text: Column) -> Column:
    """Parse an hour of day such as ``7``, ``07`` or ``7.0``, returning null if invalid."""
    hours = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    return try_element_at(
        map_from_arrays(hours.cast("array<double>"), hours), to_measure(text)
    )


def has_valid_date_and_hour() -> Column:
    """Return whether ``obs_date`` is non-null and ``obs_time`` is a valid hour."""
    return col("obs_date").isNotNull() & is_valid_hour(col("obs_time"))


def hour_index(date: Column | str, hour: Column | int = 0) -> Column:
    """Convert a date and an hour of day to an hour index."""
    return unix_date(date).cast("long") * HOURS_PER_DAY + hour


def hour_index_of(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to an hour index, truncating to the hour."""
    return hour_index(timestamp.cast("date"), F.hour(timestamp))


def hour_start(index: Column | str) -> Column:
    """Convert an hour index to the ``timestamp_ntz`` at the start of that hour."""
    return timestamp_add("HOUR", index, expr(_EPOCH))


def to_utc_timestamp(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC, since watermarks require timezone-aware timestamps."""
    return timestamp_seconds((timestamp - expr(_EPOCH)).cast("decimal(18, 6)"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
