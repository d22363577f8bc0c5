"""Site and pair reports, using only the latest record for each hour and no imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    row_number,
    try_divide,
)

from airgrade.functions.bands import is_very_high
from airgrade.functions.clock import HOURS_PER_DAY
from airgrade.layout import MEASURES
from airgrade.operators.sites import unpivot_sites, with_setting
from airgrade.operators.summaries import monthly_completeness, site_agreement
from airgrade.operators.versions import (
    SITE_KEY,
    get_latest_hours,
    get_latest_site_hours,
)
from airgrade.sources.tables import read_table


def site_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected, delivered, measured and approved hours per site and month."""
    archive_df = read_table(spark, data_dir, "hourly_readings")
    return monthly_completeness(get_latest_site_hours(archive_df, ["co", "flag"]))


def pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and band agreement between the two sites of each pair."""
    return site_agreement(
        get_latest_hours(read_table(spark, data_dir, "hourly_readings"), MEASURES)
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reading and the share of Very High hours by site setting and hour of day."""
    hourly_df = get_latest_site_hours(
        read_table(spark, data_dir, "hourly_readings"), ["co", "co_8h"]
    )
    obs_time = pmod("hour", lit(HOURS_PER_DAY)).cast("int").alias("obs_time")
    # Pre-aggregate to 24 rows per site before joining the site metadata.
    site_stats_df = hourly_df.groupBy(*SITE_KEY, obs_time).agg(
        count("co").alias("n_readings"),
        F.sum("co").alias("total_co"),
        count("co_8h").alias("n_banded"),
        count_if(is_very_high(col("co_8h"))).alias("n_very_high"),
    )
    return (
        with_setting(site_stats_df, read_table(spark, data_dir, "site_pairs"))
        .groupBy("setting", "obs_time")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            try_divide(F.sum("total_co"), F.sum("n_readings")).alias("mean_co"),
            F.sum("n_banded").alias("n_banded"),
            try_divide(F.sum("n_very_high"), F.sum("n_banded")).alias(
                "very_high_share"
            ),
        )
    )


def worst_sites_per_network(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` sites with the most Very High hours in each network."""
    hourly_df = get_latest_site_hours(
        read_table(spark, data_dir, "hourly_readings"), ["co_8h"]
    )
    site_counts_df = hourly_df.groupBy(*SITE_KEY).agg(
        count_if(is_very_high(col("co_8h"))).alias("very_high_hours"),
        count("co_8h").alias("banded_hours"),
    )
    sites_df = unpivot_sites(
        read_table(spark, data_dir, "site_pairs"), ["pair_id", "network_id"], ["name"]
    )
    rank_window = Window.partitionBy("network_id").orderBy(
        desc("very_high_hours"), *SITE_KEY
    )
    return (
        site_counts_df.filter(col("very_high_hours") > 0)
        .join(sites_df.withColumnRenamed("name", "site_name"), list(SITE_KEY))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(read_table(spark, data_dir, "networks"), "network_id", "left")
        .select(
            "network_id",
            "place",
            "network_name",
            *SITE_KEY,
            "site_name",
            "very_high_hours",
            "banded_hours",
        )
    )
