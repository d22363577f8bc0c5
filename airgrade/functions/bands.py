"""Risk bands of the 8-hour average."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, when

from airgrade.functions.numbers import is_finite
from airgrade.layout import BAND_EDGES, BAND_NAMES, VERY_HIGH_THRESHOLD


def risk_band(value: Column, edges: Sequence[float | Column] = BAND_EDGES) -> Column:
    """Return the value's zero-based band index, treating each edge as an inclusive upper bound.

    Null, NaN and infinite values return null rather than the highest band.
    """
    return when(
        is_finite(value), sum(((value > edge).cast("int") for edge in edges), lit(0))
    )


def band_name(band: Column, names: Sequence[str] = BAND_NAMES) -> Column:
    """Return the band's name, or null for a null or unknown band."""
    return get(lit(list(names)), band)


def is_very_high(value: Column) -> Column:
    """Return whether an 8-hour average is in the highest band (false if null or non-finite)."""
    return is_finite(value) & (value > VERY_HIGH_THRESHOLD)


def stratum_key(bands: Sequence[Column], separator: str = "_") -> Column:
    """Concatenate site bands into a stratification key such as ``1_3`` (null if any is null)."""
    parts = [band.cast("string") for band in bands]
    return reduce(lambda acc, part: concat(acc, lit(separator), part), parts)
