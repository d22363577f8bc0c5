"""Jobs that split the archive into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from airgrade.functions.clock import has_valid_date_and_hour, hour_index, hour_start
from airgrade.functions.draws import (
    fold_number,
    portable_draw,
    split_name,
    uniform_draw,
)
from airgrade.layout import AVERAGES, FIELDS, FOLDS, TRAIN_RATE
from airgrade.operators import sampling
from airgrade.operators.imputation import impute_mean
from airgrade.operators.labelling import with_bands
from airgrade.sources.store import publish
from airgrade.sources.tables import read_table
from airgrade.sources.workspace import new_shared_path


def _read_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive row's stratum (its combination of bands) after mean imputation."""
    imputed_df = impute_mean(read_table(spark, data_dir, "hourly_readings"), AVERAGES)
    return sampling.drop_null_strata(with_bands(imputed_df).select("row_id", "stratum"))


def stratum_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stratum and derive a sampling fraction weighted by its share."""
    fractions_df = sampling.stratum_fractions(
        sampling.stratum_counts(_read_strata(spark, data_dir))
    )
    return fractions_df.withColumn("expected_train", col("n") * col("fraction"))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample training rows with a probability proportional to their stratum's share."""
    strata_df = _read_strata(spark, data_dir)
    return sampling.stratified_sample(
        strata_df, sampling.fit_fractions(strata_df), ["row_id"]
    )


def flat_split_with_folds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split every stratum 80/20 to keep rare bands in training, and assign cross-validation folds.

    The output is partitioned by ``split``.
    """
    out_dir = out_dir or new_shared_path(spark, "flat-split")
    is_train = uniform_draw(["row_id"], "train") < TRAIN_RATE
    split_df = _read_strata(spark, data_dir).withColumns(
        {
            "split": split_name(is_train),
            "fold": when(is_train, fold_number(["row_id"], FOLDS)),
        }
    )
    return publish(split_df, f"{out_dir}/split", ["split"])


def holdout_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holdout as a set difference by value, so duplicates of training rows cannot leak."""
    archive_df = read_table(spark, data_dir, "hourly_readings")
    is_train = portable_draw("row_id") < TRAIN_RATE
    return sampling.holdout_except(archive_df, is_train, ["pair_id", *FIELDS])


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split at a cutoff time, with a buffer to prevent leakage from overlapping 8-hour windows."""
    hour = when(has_valid_date_and_hour(), hour_index("obs_date", col("obs_time")))
    archive_df = read_table(spark, data_dir, "hourly_readings").withColumn("hour", hour)
    hour_at = hour_start("hour").alias("hour_at")
    return sampling.split_by_time(archive_df).select("row_id", hour_at, "split")
