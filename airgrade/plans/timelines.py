"""Per-site time series jobs, using only the latest record for each hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from airgrade.functions.bands import risk_band
from airgrade.functions.clock import hour_start
from airgrade.functions.numbers import round_float_noise
from airgrade.layout import STUCK_HOURS
from airgrade.operators import series
from airgrade.operators.spells import episodes_above, constant_value_runs, outages
from airgrade.operators.versions import (
    SITE_KEY,
    get_latest_messages,
    get_latest_site_hours,
)
from airgrade.sources.tables import read_table

# Maximum allowed difference between a supplied 8-hour value and the mean of the readings.
AUDIT_TOLERANCE = 0.01
TRANSITION_LEADS = (1, 8, 24)


def _read_site_hours(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_latest_site_hours(
        read_table(spark, data_dir, "hourly_readings"), columns
    )


def _interval_columns() -> list[Column]:
    return [
        hour_start("first_hour").alias("start_at"),
        hour_start("last_hour").alias("end_at"),
        (col("last_hour") - col("first_hour") + 1).cast("int").alias("n_hours"),
    ]


def rolling_8h_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 8-hour average and its band from the data loggers' hourly messages."""
    hourly_df = get_latest_messages(read_table(spark, data_dir, "live_readings"))
    band = risk_band(col("co_8h")).alias("band")
    return series.with_hour_at(
        series.rolling_average(hourly_df), "n_hours", "co_8h", band
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from each site's previous 24 hours to give models historical context."""
    features_df = series.with_history(_read_site_hours(spark, data_dir, "co"))
    return series.with_hour_at(features_df, "co", *series.history_columns())


def exceedance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each site and hour with whether it will be Very High within the next eight hours."""
    labelled_df = series.exceedance_label(_read_site_hours(spark, data_dir, "co_8h"))
    return series.with_hour_at(labelled_df, *series.lookahead_columns())


def audit_supplied_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """List supplied 8-hour values (the source of all labels) that are inconsistent with the readings.

    The finding is ``missing`` if there are readings but no value, ``unsupported`` if there is a
    value but no readings, or ``differs`` if the value is not within ``AUDIT_TOLERANCE`` of their mean.
    """
    hourly_df = _read_site_hours(spark, data_dir, "co", "co_8h").withColumnRenamed(
        "co_8h", "supplied"
    )
    supplied = col("supplied")
    computed = col("computed")
    finding = (
        when(supplied.isNull() & computed.isNotNull(), "missing")
        .when(computed.isNull() & supplied.isNotNull(), "unsupported")
        .when(
            round_float_noise(F.abs(supplied - computed)) > AUDIT_TOLERANCE, "differs"
        )
    )
    audited_df = series.rolling_average(hourly_df, output="computed").withColumn(
        "finding", finding
    )
    findings_df = audited_df.dropna(subset="finding")
    return series.with_hour_at(
        findings_df, "supplied", "computed", "n_hours", "finding"
    )


def outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's intervals of consecutive hours without a reading, with the first note in each."""
    outages_df = outages(_read_site_hours(spark, data_dir, "co", "note"))
    n_absent = (col("n_hours") - col("n_empty")).cast("int").alias("n_absent")
    return outages_df.select("*", *_interval_columns()).select(
        *SITE_KEY, "start_at", "end_at", "n_hours", n_absent, "first_note"
    )


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's episodes of consecutive Very High hours, with their duration and peak."""
    episodes_df = episodes_above(_read_site_hours(spark, data_dir, "co_8h"))
    return episodes_df.select(
        *SITE_KEY,
        *_interval_columns(),
        "peak",
        hour_start("peak_hour").alias("peak_at"),
    )


def stuck_sensor_spells(
    spark: SparkSession, data_dir: str, min_hours: int = STUCK_HOURS
) -> DataFrame:
    """Detect stuck sensors by finding runs of identical readings lasting at least ``min_hours``."""
    runs_df = constant_value_runs(_read_site_hours(spark, data_dir, "co")).select(
        *SITE_KEY, *_interval_columns(), "co"
    )
    return runs_df.filter(col("n_hours") >= min_hours)


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute band transition probabilities at lead times of 1, 8 and 24 hours."""
    return series.transition_counts(
        _read_site_hours(spark, data_dir, "co_8h"), TRANSITION_LEADS
    )
