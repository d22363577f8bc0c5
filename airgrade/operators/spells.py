"""Gaps-and-islands operators for high episodes, stuck readings, outages and alert states.

Intervals are first computed within blocks of hours. Only the first and last interval of a block
can extend into another block, so only those are merged in a second, per-site pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from airgrade.functions.clock import hour_index_of
from airgrade.functions.text import scrub_text
from airgrade.layout import VERY_HIGH_THRESHOLD
from airgrade.operators.series import value_at_offset, hour_block_id, with_windows
from airgrade.operators.versions import SITE_KEY

_BLOCK_KEY = (*SITE_KEY, "block")


def _pool_boundary_intervals(
    intervals: DataFrame, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Set ``block`` to null on each block's first and last interval for the cross-block merge."""
    block_window = Window.partitionBy(*keys, "block").orderBy("first_hour")
    prev_start = lag("first_hour").over(block_window)
    next_start = lead("first_hour").over(block_window)
    is_interior = prev_start.isNotNull() & next_start.isNotNull()
    return intervals.withColumn("block", when(is_interior, col("block")))


def _merge_adjacent_intervals(
    intervals: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Merge contiguous intervals within each block."""
    block_window = Window.partitionBy(*keys, "block").orderBy("first_hour")
    follows_gap = col("first_hour") > lag("last_hour").over(block_window) + 1
    return (
        intervals.withColumn("after_break", follows_gap)
        .withColumn("run", count_if("after_break").over(block_window))
        .groupBy(*keys, "block", "run")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            *agg_exprs,
        )
    )


def _to_intervals(hours: DataFrame) -> DataFrame:
    hour = col("hour")
    return hours.withColumns(
        {"block": hour_block_id(hour), "first_hour": hour, "last_hour": hour}
    )


def consecutive_runs(
    hours: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return ``first_hour`` and ``last_hour`` of each maximal run of consecutive hours per key.

    Each aggregate in ``agg_exprs`` is applied twice (within blocks, then across them), so it must
    preserve its input column's name and meaning.
    """
    block_runs = _merge_adjacent_intervals(_to_intervals(hours), keys, agg_exprs)
    return _merge_adjacent_intervals(
        _pool_boundary_intervals(block_runs, keys), keys, agg_exprs
    ).drop("block", "run")


def episodes_above(
    series: DataFrame, threshold: float = VERY_HIGH_THRESHOLD
) -> DataFrame:
    """Return runs with ``co_8h`` above ``threshold``, with their ``peak`` and its earliest hour."""
    peak_struct = struct(col("co_8h").alias("peak"), (-col("hour")).alias("earliness"))
    high_hours = series.filter(col("co_8h") > threshold).withColumn("top", peak_struct)
    episodes = consecutive_runs(high_hours, SITE_KEY, F.max("top").alias("top"))
    peak_hour = (-col("top.earliness")).alias("peak_hour")
    return episodes.select(*SITE_KEY, "first_hour", "last_hour", "top.peak", peak_hour)


def constant_value_runs(series: DataFrame) -> DataFrame:
    """Return runs of two or more hours in which a site reports an identical ``co`` reading."""
    with_next = with_windows(series, {"next_co": value_at_offset("co", 1)}, ahead=1)
    runs = consecutive_runs(
        with_next.filter(col("co") == col("next_co")), [*SITE_KEY, "co"]
    )
    return runs.withColumn("last_hour", col("last_hour") + 1)


def _merge_outage_segments(segments: DataFrame) -> DataFrame:
    """Merge the segments within a block that share the same preceding reading.

    A segment covers rows with no reading and, optionally, the reading that ends them at hour
    ``until``. ``after`` is the hour of the preceding reading, or null if not yet known.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("first_hour")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_reading_hour = F.max(coalesce("until", "after")).over(preceding_window)
    annotated = segments.withColumns(
        {
            "after": coalesce("after", prev_reading_hour),
            "ends_block": lead("first_hour").over(block_window).isNull(),
        }
    )
    # Consecutive readings bound no outage, but keep a block's last row: the next block needs it.
    is_redundant = (col("until") - col("after")).eqNullSafe(1) & ~col("ends_block")
    return (
        annotated.filter(~is_redundant)
        .groupBy(*_BLOCK_KEY, "after")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.max("until").alias("until"),
            F.sum("n_empty").alias("n_empty"),
            F.min("remark").alias("remark"),
        )
    )


def outages(series: DataFrame) -> DataFrame:
    """Return each maximal interval with no ``co`` reading between a site's first and last row.

    Each outage has the site key, ``first_hour``, ``last_hour``, ``n_empty`` (hours that have a row
    but no reading) and ``first_note``. Outages are derived from the surrounding readings, so no
    rows are generated for missing hours.
    """
    hour = col("hour")
    note = scrub_text(col("note"))
    is_missing = isnull("co")
    hourly_segments = _to_intervals(series).withColumns(
        {
            "after": lit(None).cast("long"),
            "until": when(~is_missing, hour),
            "n_empty": is_missing.cast("long"),
            "remark": when(is_missing & (note != ""), struct(hour, note.alias("note"))),
        }
    )
    intervals = _merge_outage_segments(
        _pool_boundary_intervals(_merge_outage_segments(hourly_segments))
    ).select(
        *SITE_KEY,
        coalesce(col("after") + 1, "first_hour").alias("first_hour"),
        coalesce(col("until") - 1, "last_hour").alias("last_hour"),
        "n_empty",
        col("remark.note").alias("first_note"),
    )
    return intervals.filter(col("first_hour") <= col("last_hour"))


def alert_changes(hours: DataFrame, open_alerts: DataFrame) -> DataFrame:
    """Return the hours a site's ``co_8h`` enters (``raised``) or leaves (``cleared``) Very High.

    Sites start as cleared unless they are in ``open_alerts``. Hours with no value are ignored.
    """
    alert = when(col("co_8h") > VERY_HIGH_THRESHOLD, "raised").otherwise("cleared")
    block_window = Window.partitionBy(
        *SITE_KEY, hour_block_id(hour_index_of(col("hour_at")))
    )
    site_window = Window.partitionBy(*SITE_KEY).orderBy("hour_at")
    initial_states = open_alerts.select(*SITE_KEY, col("alert").alias("at_start"))
    prev_alert = coalesce(lag("alert").over(site_window), "at_start", lit("cleared"))
    return (
        hours.dropna(subset="co_8h")
        .withColumn("alert", alert)
        .withColumn("before", lag("alert").over(block_window.orderBy("hour_at")))
        .filter(~col("alert").eqNullSafe(col("before")))
        .join(initial_states, list(SITE_KEY), "left")
        .withColumn("before", prev_alert)
        .filter(col("alert") != col("before"))
        .select(*SITE_KEY, "hour_at", "alert", "co_8h")
    )
