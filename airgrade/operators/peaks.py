"""Daily peaks that can be updated incrementally without rescanning the archive.

A revision can lower a peak, so storing only the maximum is not enough. Each daily row also stores
``hours``, the latest version of each of its hours (up to 24), from which the peak is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    max_by,
    struct,
    when,
)

from airgrade.functions.bands import band_name, risk_band
from airgrade.functions.clock import has_valid_date_and_hour
from airgrade.functions.numbers import finite
from airgrade.operators.sites import unpivot_sites, site_columns
from airgrade.operators.versions import (
    ARCHIVE_ORDER,
    HOUR_KEY,
    SITE_KEY,
    get_latest_records,
)

PEAKS_SCHEMA = """
    pair_id bigint, site string, obs_date date, n_hours int, peak double, peak_hour int,
    band int, band_name string,
    hours array<struct<obs_time: int, co_8h: double, loaded_at: timestamp_ntz, row_id: bigint>>
"""
_DAY_KEY = (*SITE_KEY, "obs_date")


def hour_versions(archive_df: DataFrame) -> DataFrame:
    """Return each site's 8-hour value and version columns from the latest archive row per hour."""
    id_cols = [*HOUR_KEY, *ARCHIVE_ORDER]
    valid_df = archive_df.filter(has_valid_date_and_hour()).select(
        *id_cols, *site_columns(["co_8h"])
    )
    site_df = unpivot_sites(
        get_latest_records(valid_df, HOUR_KEY, ARCHIVE_ORDER), id_cols, ["co_8h"]
    )
    return site_df.withColumn("co_8h", finite("co_8h"))


def stored_hour_versions(peaks_df: DataFrame) -> DataFrame:
    """Explode :func:`daily_peaks` rows back into their :func:`hour_versions`."""
    return peaks_df.select(*_DAY_KEY, inline("hours"))


def daily_peaks(versions_df: DataFrame) -> DataFrame:
    """Return each site's highest current 8-hour value per day, with its earliest hour and band."""
    sort_key = when(isnotnull("co_8h"), struct("co_8h", -col("obs_time")))
    # Both aggregations reuse this shuffle. Each hour has at most one stored and one new version.
    partitioned_df = versions_df.repartition("pair_id", "obs_date")
    return (
        get_latest_records(partitioned_df, [*_DAY_KEY, "obs_time"], ARCHIVE_ORDER)
        .groupBy(*_DAY_KEY)
        .agg(
            count("co_8h").cast("int").alias("n_hours"),
            F.max("co_8h").alias("peak"),
            max_by("obs_time", sort_key).alias("peak_hour"),
            collect_list(struct("obs_time", "co_8h", *ARCHIVE_ORDER)).alias("hours"),
        )
        .withColumn("band", risk_band(col("peak")))
        .withColumn("band_name", band_name(col("band")))
    )
