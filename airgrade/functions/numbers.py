"""Numeric parsing, validation and missing-value handling for sensor data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    try_divide,
    when,
)

from airgrade.layout import SPREADSHEET_ERRORS

# Spark's casts also accept "0.4d", "NaN" and surrounding tabs, so validate text before casting.
INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_TEXT = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

SIGNIFICANT_DECIMALS = 9


def is_finite(value: Column | str) -> Column:
    """Return true for finite values and false for null, NaN and infinities."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    column = col(value) if isinstance(value, str) else value
    return when(F.abs(column) < math.inf, column)


def sentinel_to_null(
    text: Column, tokens: Sequence[str] = SPREADSHEET_ERRORS
) -> Column:
    """Replace exact matches of the source's missing-value sentinels with null.

    :func:`to_measure` needs this only for numeric sentinels, such as ``-999``.
    """
    return when(~text.isin(*tokens), text)


def is_number(text: Column) -> Column:
    """Return whether the text is a finite ASCII decimal, ignoring leading and trailing spaces."""
    return text.rlike(DECIMAL_TEXT) & is_finite(text.try_cast("double"))


def to_measure(text: Column) -> Column:
    """Parse text as a double, returning null unless it satisfies :func:`is_number`."""
    parsed = when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    # Values such as 1e999 overflow. Unlike CASE, NULLIF evaluates its argument only once.
    return nullif(nullif(parsed, lit(math.inf)), lit(-math.inf))


def to_code(text: Column) -> Column:
    """Parse a flag as a 32-bit integer, truncating toward zero (null if invalid or on overflow)."""
    return to_measure(text).try_cast("int")


def round_float_noise(value: Column) -> Column:
    """Round off floating-point error, which would push the mean of 0.2, 0.2 and 0.2 above 0.2."""
    return F.round(value, SIGNIFICANT_DECIMALS)


def clamp_mean(mean: Column, min_value: Column, max_value: Column) -> Column:
    """Clamp a computed mean to its input range, so the mean of a constant column is exact."""
    return least(greatest(mean, min_value), max_value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
