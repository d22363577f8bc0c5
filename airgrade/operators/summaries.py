"""Per-site and per-pair summaries of deduplicated hourly readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_if,
    covar_pop,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from airgrade.functions.bands import risk_band
from airgrade.functions.clock import hour_index, hour_start, month_start
from airgrade.functions.numbers import round_float_noise
from airgrade.layout import APPROVED_FLAG
from airgrade.operators.versions import SITE_KEY


def monthly_completeness(series: DataFrame) -> DataFrame:
    """Count expected, delivered, measured and approved hours per site and month.

    Months with no rows are included.
    """
    is_approved = isnotnull("co") & (col("flag") == APPROVED_FLAG)
    counts = {
        "hours_delivered": F.count("*"),
        "hours_measured": F.count("co"),
        "hours_approved": count_if(is_approved),
    }
    month = month_start(hour_start("hour").cast("date")).alias("month")
    monthly_counts = series.groupBy(*SITE_KEY, month).agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        *[count.alias(name) for name, count in counts.items()],
    )

    # Fill in missing months by expanding each month up to the next one that has data.
    site_window = Window.partitionBy(*SITE_KEY)
    next_data_month = lead("month").over(site_window.orderBy("month"))
    last_fill_month = coalesce(add_months(next_data_month, -1), "month")
    months = monthly_counts.withColumns(
        {
            "first_hour": F.min("first_hour").over(site_window),
            "last_hour": F.max("last_hour").over(site_window),
            "covered": sequence("month", last_fill_month, expr("INTERVAL 1 MONTH")),
        }
    ).withColumn("month_start", explode("covered"))

    start_hour = greatest("first_hour", hour_index("month_start"))
    end_hour = least(col("last_hour") + 1, hour_index(add_months("month_start", 1)))
    has_rows = col("month_start") == col("month")
    return months.select(
        *SITE_KEY,
        "month_start",
        (end_hour - start_hour).cast("int").alias("hours_expected"),
        *[
            when(has_rows, col(name)).otherwise(0).cast("int").alias(name)
            for name in counts
        ],
    ).withColumn("capture", col("hours_measured") / col("hours_expected"))


def _correlation(x: Column, y: Column) -> Column:
    """Return Pearson's r, or null if either column is constant (where Spark's ``corr`` raises)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def site_agreement(hours: DataFrame) -> DataFrame:
    """Compute the correlation of each pair's readings and the share of hours in the same band."""
    both_measured = isnotnull("co_a") & isnotnull("co_b")
    co_a = when(both_measured, col("co_a"))
    co_b = when(both_measured, col("co_b"))
    is_same_band = risk_band(col("co_8h_a")) == risk_band(col("co_8h_b"))
    return hours.groupBy("pair_id").agg(
        count_if(both_measured).alias("n_readings"),
        round_float_noise(_correlation(co_a, co_b)).alias("correlation"),
        F.count(is_same_band).alias("n_banded"),
        avg(is_same_band.cast("int")).alias("same_band_share"),
    )
