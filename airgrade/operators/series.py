"""Window functions for time series with one row per ``pair_id``, ``site`` and ``hour`` index.

Frames are range-based, so missing hours never widen them. Each series is partitioned into blocks
of hours, and the few rows near a boundary are replicated into the adjacent block. This bounds
each window partition to roughly one block, regardless of the length of a site's history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from airgrade.functions.bands import risk_band
from airgrade.functions.clock import hour_start
from airgrade.functions.numbers import round_float_noise
from airgrade.layout import AVERAGE_HOURS, VERY_HIGH_THRESHOLD
from airgrade.operators.versions import SITE_KEY

BLOCK_HOURS = 2048
HISTORY_LAGS = (1, 2, 3, 24)
HISTORY_HOURS = 24
HORIZON_HOURS = 8


def hour_block_id(hour: Column) -> Column:
    """Return the ID of the block containing ``hour``."""
    return floor(hour / BLOCK_HOURS)


def hour_range_window(start: int, end: int) -> WindowSpec:
    """Build a per-site window over hour offsets ``start`` to ``end``, for :func:`with_windows`."""
    return (
        Window.partitionBy(*SITE_KEY, "block").orderBy("hour").rangeBetween(start, end)
    )


def value_at_offset(name: str, hours: int) -> Column:
    """Return a column's value exactly ``hours`` later (earlier if negative), or null if missing."""
    return F.max(name).over(hour_range_window(hours, hours))


def with_windows(
    df: DataFrame, *column_maps: Mapping[str, Column], back: int = 0, ahead: int = 0
) -> DataFrame:
    """Add window columns in order, given their total look-``back`` and look-``ahead`` in hours."""
    hour = col("hour")
    block_ids = sequence(hour_block_id(hour - ahead), hour_block_id(hour + back))
    windowed_df = df.withColumn("block", explode(block_ids))
    for columns in column_maps:
        windowed_df = windowed_df.withColumns(dict(columns))
    return windowed_df.filter(col("block") == hour_block_id(hour)).drop("block")


def with_hour_at(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the site key, the hour as a timestamp ``hour_at``, and ``columns``."""
    return df.select(*SITE_KEY, hour_start("hour").alias("hour_at"), *columns)


def rolling_average(
    df: DataFrame, output: str = "co_8h", hours: int = AVERAGE_HOURS, min_count: int = 1
) -> DataFrame:
    """Add the trailing mean of ``co`` and ``n_hours``, the number of readings in the window."""
    window = hour_range_window(1 - hours, 0)
    n_hours = count("co").over(window).cast("int")
    mean = when(n_hours >= min_count, round_float_noise(avg("co").over(window)))
    return with_windows(df, {"n_hours": n_hours, output: mean}, back=hours - 1)


def trailing_columns() -> dict[str, Column]:
    """Return window columns for the count, mean and maximum of the last eight hours' readings."""
    window = hour_range_window(1 - AVERAGE_HOURS, 0)
    return {
        "n_hours": count("co").over(window).cast("int"),
        "co_8h": round_float_noise(avg("co").over(window)),
        "peak_8h": F.max("co").over(window),
    }


def trailing_summary(df: DataFrame) -> DataFrame:
    """Add the columns from :func:`trailing_columns`."""
    return with_windows(df, trailing_columns(), back=AVERAGE_HOURS - 1)


def lag_columns(lags: Sequence[int]) -> dict[str, Column]:
    """Return window columns ``co_lag_N`` holding the reading exactly N hours earlier."""
    return {f"co_lag_{lag}": value_at_offset("co", -lag) for lag in lags}


def history_columns() -> dict[str, Column]:
    """Return lag, count and mean window columns for the ``HISTORY_HOURS`` before each hour."""
    window = hour_range_window(-HISTORY_HOURS, -1)
    return lag_columns(HISTORY_LAGS) | {
        f"n_prev_{HISTORY_HOURS}": count("co").over(window).cast("int"),
        f"mean_prev_{HISTORY_HOURS}": round_float_noise(avg("co").over(window)),
    }


def lookahead_columns(
    threshold: float = VERY_HIGH_THRESHOLD, horizon: int = HORIZON_HOURS
) -> dict[str, Column]:
    """Return window columns for whether ``co_8h`` exceeds ``threshold`` within ``horizon`` hours.

    ``will_exceed`` is null (unknown) if no later value exceeds the threshold but some are missing.
    """
    window = hour_range_window(1, horizon)
    n_ahead = count("co_8h").over(window)
    max_ahead = F.max("co_8h").over(window)
    first_exceedance_hour = F.min(when(col("co_8h") > threshold, col("hour"))).over(
        window
    )
    return {
        "n_ahead": n_ahead.cast("int"),
        "max_ahead": max_ahead,
        "will_exceed": when(max_ahead > threshold, 1).when(n_ahead == horizon, 0),
        "hours_to_exceed": (first_exceedance_hour - col("hour")).cast("int"),
    }


def with_history(df: DataFrame) -> DataFrame:
    """Add the columns from :func:`history_columns`."""
    return with_windows(df, history_columns(), back=HISTORY_HOURS)


def exceedance_label(
    df: DataFrame, threshold: float = VERY_HIGH_THRESHOLD, horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Add the columns from :func:`lookahead_columns`."""
    return with_windows(df, lookahead_columns(threshold, horizon), ahead=horizon)


def banded_hours(df: DataFrame) -> DataFrame:
    """Drop hours without an 8-hour value and add the risk ``band``."""
    return df.dropna(subset="co_8h").withColumn("band", risk_band(col("co_8h")))


def transition_counts(df: DataFrame, leads: Sequence[int]) -> DataFrame:
    """Count transitions from ``from_band`` to ``to_band`` per ``lead_hours``, with their share."""
    lead_columns = {f"after_{lead}": value_at_offset("band", lead) for lead in leads}
    transitions = [
        struct(lit(lead).alias("lead_hours"), col(f"after_{lead}").alias("to_band"))
        for lead in leads
    ]
    from_band_window = Window.partitionBy("lead_hours", "from_band")
    return (
        with_windows(banded_hours(df), lead_columns, ahead=max(leads))
        .select(col("band").alias("from_band"), inline(array(*transitions)))
        .dropna(subset="to_band")
        .groupBy("lead_hours", "from_band", "to_band")
        .agg(count("*").alias("n"))
        .withColumn("share", col("n") / F.sum("n").over(from_band_window))
    )
