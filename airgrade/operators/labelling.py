"""Risk band labelling and band counts for hourly readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, try_divide, when

from airgrade.functions.bands import risk_band, stratum_key
from airgrade.functions.numbers import clamp_mean, finite
from airgrade.layout import BAND_EDGES, SITES
from airgrade.operators.cleaning import date_parts
from airgrade.operators.imputation import Means, fill_constant, fill_with_means
from airgrade.operators.sites import unpivot_sites


def with_bands(df: DataFrame, edges: Sequence[float] = BAND_EDGES) -> DataFrame:
    """Add ``band_a`` and ``band_b`` from the 8-hour values, and their combination ``stratum``."""
    bands = {f"band_{site}": risk_band(col(f"co_8h_{site}"), edges) for site in SITES}
    return df.withColumns(bands).withColumn("stratum", stratum_key([*map(col, bands)]))


def fill_and_label(
    df: DataFrame, means: Means, edges: Sequence[float] = BAND_EDGES
) -> DataFrame:
    """Impute values and flags, then add date parts and bands; missing values get the mean's band."""
    return with_bands(date_parts(fill_constant(fill_with_means(df, means))), edges)


def aggregate_by_band(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate 8-hour values per group, ``site`` and ``band``; missing values have a null band.

    This is a plain aggregation, so it can also be updated incrementally in a streaming query.
    """
    value = finite("co_8h")
    return (
        unpivot_sites(df, by, ["co_8h"])
        .groupBy(*by, "site", risk_band(col("co_8h")).alias("band"))
        .agg(
            count("*").alias("n"),
            F.sum(value).alias("total"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )


def impute_missing_bands(band_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fill null bands from :func:`aggregate_by_band` using each site letter's overall mean.

    The result has ``n`` hours per group, site and band, of which ``n_filled`` were imputed.
    """
    window = Window.partitionBy("site")
    n_missing = when(isnull("band"), col("n")).otherwise(0)
    mean = clamp_mean(
        try_divide(
            F.sum("total").over(window), F.sum(col("n") - n_missing).over(window)
        ),
        F.min("lowest").over(window),
        F.max("highest").over(window),
    )
    return (
        band_stats.withColumns({"mean": mean, "n_filled": n_missing})
        .withColumn("band", coalesce("band", risk_band(col("mean"))))
        .dropna(subset="band")
        .groupBy(*by, "site", "band")
        .agg(F.sum("n").alias("n"), F.sum("n_filled").alias("n_filled"))
    )


def band_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count hours per site letter and band after mean imputation, in a single scan."""
    return impute_missing_bands(aggregate_by_band(df, by), by)
