"""Data quality checks for hourly readings, with 8-hour averages recomputed from valid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from airgrade.functions.numbers import round_float_noise
from airgrade.layout import (
    APPROVED_FLAG,
    AVERAGE_HOURS,
    STUCK_HOURS,
    VERY_HIGH_THRESHOLD,
)
from airgrade.operators.series import value_at_offset, hour_range_window, with_windows

VALID = "valid"
# A spike is a Very High reading that exceeds both adjacent readings by more than this factor.
SPIKE_FACTOR = 4
MIN_VALID_HOURS = 6


def screen_readings(df: DataFrame, stuck_hours: int = STUCK_HOURS) -> DataFrame:
    """Add each reading's ``status``, plus rolling ``n_valid`` and ``co_8h`` over valid readings.

    The status is the first match among ``missing``, ``unapproved``, ``negative``, ``stuck`` (one
    of ``stuck_hours`` consecutive equal readings), ``spike`` and ``valid``. Requires one shuffle.
    """
    co, stuck_offset = col("co"), stuck_hours - 1
    stuck_window = hour_range_window(-stuck_offset, 0)
    is_complete = count(co).over(stuck_window) == stuck_hours
    ends_flat_run = is_complete & (
        F.min(co).over(stuck_window) == F.max(co).over(stuck_window)
    )
    spike_vs_prev, spike_vs_next = (
        co > SPIKE_FACTOR * value_at_offset("co", hours) for hours in (-1, 1)
    )
    status = (
        when(co.isNull(), "missing")
        .when(~col("flag").eqNullSafe(APPROVED_FLAG), "unapproved")
        .when(co < 0, "negative")
        .when(F.max("ends_flat_run").over(hour_range_window(0, stuck_offset)), "stuck")
        .when((co > VERY_HIGH_THRESHOLD) & spike_vs_prev & spike_vs_next, "spike")
        .otherwise(VALID)
    )
    valid_co = when(col("status") == VALID, co)
    window = hour_range_window(1 - AVERAGE_HOURS, 0)
    n_valid = count(valid_co).over(window).cast("int")
    average = when(
        n_valid >= MIN_VALID_HOURS, round_float_noise(avg(valid_co).over(window))
    )
    screened_df = with_windows(
        df,
        {"ends_flat_run": ends_flat_run},
        {"status": status},
        {"n_valid": n_valid, "co_8h": average},
        back=stuck_offset + AVERAGE_HOURS - 1,
        ahead=stuck_offset,
    )
    return screened_df.drop("ends_flat_run")
