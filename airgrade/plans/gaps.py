"""Jobs that profile and impute missing archive values, including duplicate and undated rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, when

from airgrade.functions.draws import portable_draw, split_name, uniform_draw
from airgrade.functions.numbers import finite
from airgrade.layout import MEASURES, READINGS, SITES, TRAIN_RATE
from airgrade.operators import imputation
from airgrade.operators.partner_imputation import impute_from_partner
from airgrade.operators.sites import unpivot_sites, site_columns
from airgrade.sources.store import publish
from airgrade.sources.tables import read_table
from airgrade.sources.workspace import new_shared_path


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's mean and missing count per network, along with its overall mean."""
    archive = read_table(spark, data_dir, "hourly_readings")
    summary = imputation.summarize_missing_values(archive, by=["network_id"])
    return summary.withColumnRenamed("group_mean", "network_mean")


def impute_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing measures with their column's mean and missing flags with zero."""
    archive = read_table(spark, data_dir, "hourly_readings")
    df = archive.select("row_id", *site_columns(["co", "co_8h", "flag"]))
    return imputation.fill_constant(
        imputation.impute_mean(imputation.with_missing_count(df))
    )


def impute_site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with per-site means to avoid bias from other sites."""
    df = read_table(spark, data_dir, "hourly_readings").select(
        "row_id", "pair_id", *MEASURES
    )
    return imputation.impute_mean(imputation.with_missing_count(df), by=["pair_id"])


def impute_training_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing measures in all rows with training set means to avoid holdout leakage.

    The means are written to ``means`` for later scoring.
    """
    out_dir = out_dir or new_shared_path(spark, "training-means")
    archive = read_table(spark, data_dir, "hourly_readings")
    is_train = portable_draw("row_id") < TRAIN_RATE
    means = publish(
        imputation.column_means(archive.filter(is_train)), f"{out_dir}/means"
    )
    df = archive.select("row_id", split_name(is_train).alias("split"), *MEASURES)
    return imputation.fill_with_means(df, means.first().asDict())


def impute_from_partner_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each site's missing readings from its partner site using alternating regression."""
    df = read_table(spark, data_dir, "hourly_readings").select(
        "row_id", "pair_id", *READINGS
    )
    return impute_from_partner(df).drop("pair_id")


def compare_fill_methods(
    spark: SparkSession, data_dir: str, held_out_share: float = 0.1
) -> DataFrame:
    """Compute each imputation method's MAE and RMSE on held-out observed readings.

    Entire days are masked per site to simulate a real outage.
    """
    df = read_table(spark, data_dir, "hourly_readings").select(
        "pair_id", "obs_date", *READINGS
    )
    for site in SITES:
        is_holdout = (
            uniform_draw(["pair_id", "obs_date"], f"held out {site}") < held_out_share
        )
        co = finite(f"co_{site}")
        df = df.withColumns(
            {f"truth_{site}": when(is_holdout, co), f"co_{site}": when(~is_holdout, co)}
        )
    imputed_by_method = {
        "column_mean": imputation.impute_mean(df, READINGS),
        "site_mean": imputation.impute_mean(df, READINGS, by=["pair_id"]),
        "partner_site": impute_from_partner(df),
    }
    long_dfs = [
        unpivot_sites(
            imputed.withColumn("method", lit(method)), ["method"], ["co", "truth"]
        )
        for method, imputed in imputed_by_method.items()
    ]
    error = col("co") - col("truth")
    return (
        reduce(DataFrame.unionByName, long_dfs)
        .groupBy("site", "method")
        .agg(
            count(error).alias("n"),
            avg(F.abs(error)).alias("mean_absolute_error"),
            sqrt(avg(error * error)).alias("root_mean_square_error"),
        )
    )
