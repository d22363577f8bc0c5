"""Jobs that assign risk bands to the archive and evaluate alternative band edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    xxhash64,
)

from airgrade.functions.bands import band_name, is_very_high
from airgrade.functions.clock import has_valid_date_and_hour, month_start
from airgrade.functions.numbers import is_finite
from airgrade.layout import AVERAGES, READINGS, SITES
from airgrade.operators.labelling import band_counts, with_bands
from airgrade.operators.sites import unpivot_sites, site_columns
from airgrade.operators.thresholds import (
    QUANTILE_ACCURACY,
    finite_values,
    fit_kmeans_edges,
    with_network_band,
)
from airgrade.operators.versions import ARCHIVE_ORDER, HOUR_KEY, SITE_KEY
from airgrade.sources.tables import read_table

QUARTILES_PCT = (25, 50, 75)
READING_PERCENTILES = (50, 95, 99)
# 2**15 registers give a standard error of 0.6% in a 16 KB sketch.
DISTINCT_SKETCH_BITS = 15
_SKETCHES_PER_CORE = 4


def label_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign bands and a stratum to each row's two 8-hour averages. Missing values get no band."""
    banded = with_bands(read_table(spark, data_dir, "hourly_readings"))
    band_names = {f"band_name_{site}": band_name(col(f"band_{site}")) for site in SITES}
    columns = ["row_id", *site_columns(["band", "band_name"]), "stratum"]
    return banded.withColumns(band_names).select(*columns)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's total and imputed hours per site letter and band."""
    counts = band_counts(read_table(spark, data_dir, "hourly_readings"))
    share = col("n") / F.sum("n").over(Window.partitionBy("site"))
    name = band_name(col("band")).alias("band_name")
    return counts.select("site", "band", name, "n", "n_filled", share.alias("share"))


def band_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours with multiple versions, grouped by their first and last band.

    This shows how reliable an initial label is. A null band means the 8-hour average is missing.
    """
    versions = with_bands(
        read_table(spark, data_dir, "hourly_readings").filter(has_valid_date_and_hour())
    )
    version_order = struct(*ARCHIVE_ORDER)
    hours = versions.groupBy(*HOUR_KEY).agg(
        count("*").alias("n_deliveries"),
        *[
            min_by(f"band_{site}", version_order).alias(f"first_band_{site}")
            for site in SITES
        ],
        *[
            max_by(f"band_{site}", version_order).alias(f"last_band_{site}")
            for site in SITES
        ],
    )
    redelivered = unpivot_sites(
        hours.filter(col("n_deliveries") > 1), [], ["first_band", "last_band"]
    )
    return redelivered.groupBy("site", "first_band", "last_band").agg(
        count("*").alias("n")
    )


def bands_by_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours per band using each network's own edges. Any number of edges is supported."""
    sites = unpivot_sites(
        read_table(spark, data_dir, "hourly_readings"), ["network_id"], ["co_8h"]
    )
    values = sites.filter(is_finite("co_8h")).withColumnRenamed("co_8h", "value")
    return (
        with_network_band(values, read_table(spark, data_dir, "networks"))
        .groupBy("network_id", "site", "band", "lower_edge", "upper_edge")
        .agg(count("*").alias("n"))
    )


def approx_band_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edges for four equal-frequency bands from the quartiles of the 8-hour averages.

    Edges are returned per site letter and for ``both``, each with the exact count at or below it.
    """
    sites = unpivot_sites(read_table(spark, data_dir, "hourly_readings"), [], ["co_8h"])
    values = sites.filter(is_finite("co_8h")).select(
        explode(array("site", lit("both"))).alias("site"), col("co_8h").alias("value")
    )
    # Each partition emits a sketch for the final merge, so cap the partition count by cluster size.
    num_partitions = _SKETCHES_PER_CORE * spark.sparkContext.defaultParallelism
    probabilities = [pct / 100 for pct in QUARTILES_PCT]
    quartiles = percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
        "edges"
    )
    site_quartiles = values.coalesce(num_partitions).groupBy("site").agg(quartiles)

    edges = [col("edges")[index] for index in range(len(QUARTILES_PCT))]
    edge_stats = [
        struct(
            lit(pct).alias("pct"),
            count("*").alias("n"),
            F.max(edge).alias("edge"),
            count_if(col("value") <= edge).alias("n_at_or_below"),
        )
        for pct, edge in zip(QUARTILES_PCT, edges)
    ]
    grouped = values.join(broadcast(site_quartiles), "site").groupBy("site")
    return grouped.agg(array(*edge_stats).alias("checks")).select(
        "site", inline("checks")
    )


def refine_band_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each network's band edges with one-dimensional k-means on its 8-hour averages."""
    archive = read_table(spark, data_dir, "hourly_readings")
    return fit_kmeans_edges(
        finite_values(archive, AVERAGES, "network_id"), by="network_id"
    )


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of hourly readings per network and month."""
    readings = read_table(spark, data_dir, "hourly_readings").dropna(subset="obs_date")
    month = month_start("obs_date").alias("month_start")
    probabilities = [pct / 100 for pct in READING_PERCENTILES]
    percentiles = percentile_approx("value", probabilities, QUANTILE_ACCURACY)
    return (
        finite_values(readings, READINGS, "network_id", month)
        .groupBy("network_id", "month_start")
        .agg(
            count("*").alias("n"),
            *[
                percentiles[index].alias(f"p{pct}")
                for index, pct in enumerate(READING_PERCENTILES)
            ],
            F.max("value").alias("max_co"),
        )
    )


def approx_exceedance_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sites, site-days and site-hours ever reported Very High per network.

    HyperLogLog sketches ignore duplicates, so the archive needs no deduplication and only the
    sketches are shuffled.
    """
    readings = read_table(spark, data_dir, "hourly_readings").filter(
        has_valid_date_and_hour()
    )
    sites = unpivot_sites(
        readings, ["network_id", "pair_id", "obs_date", "obs_time"], ["co_8h"]
    )
    keys_by_metric = {
        "n_sites": SITE_KEY,
        "n_site_days": (*SITE_KEY, "obs_date"),
        "n_site_hours": (*SITE_KEY, "obs_date", "obs_time"),
    }
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*key), DISTINCT_SKETCH_BITS)).alias(
            name
        )
        for name, key in keys_by_metric.items()
    ]
    exceedances = sites.filter(is_very_high(col("co_8h")))
    return exceedances.groupBy("network_id").agg(
        count("*").alias("n_reports"), *estimates
    )
