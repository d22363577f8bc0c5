"""Model evaluation reports built from the prediction log.

Log rows are deduplicated, and rows whose label or prediction is not a valid band are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from airgrade.functions.bands import risk_band
from airgrade.functions.clock import month_start
from airgrade.functions.numbers import round_float_noise
from airgrade.layout import BANDS, SITES
from airgrade.operators import evaluation, series
from airgrade.operators.versions import get_latest_site_hours
from airgrade.sources.store import publish
from airgrade.sources.tables import read_table
from airgrade.sources.workspace import new_shared_path

MODEL = ("run_id", "site")


def _log(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log")
    return log_df.filter(col("split").isin(*splits)) if splits else log_df


def _confusion_counts_by_split(log_df: DataFrame) -> DataFrame:
    group_keys = [*MODEL, "split"]
    return evaluation.confusion_counts(
        evaluation.deduplicate_valid_predictions(log_df, *group_keys), group_keys
    )


def _build_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = _log(spark, data_dir, *evaluation.REPORTED_METRICS)
    return evaluation.metrics_report(_confusion_counts_by_split(log_df), MODEL)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's holdout rows by true and predicted band."""
    holdout_df = evaluation.deduplicate_valid_predictions(
        _log(spark, data_dir, "holdout"), *MODEL
    )
    return evaluation.confusion_counts(holdout_df, MODEL)


def confusion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's holdout confusion matrix (rows: true band, columns: predicted band)."""
    return evaluation.confusion_pivot(confusion_counts(spark, data_dir), MODEL)


def metrics_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each model's holdout accuracy, precision, recall and F1, plus its training error."""
    return publish(
        _build_metrics_report(spark, data_dir),
        f"{out_dir or new_shared_path(spark, 'report')}/metrics",
    )


def metrics_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's metrics by site, rounded to two decimal places."""
    return evaluation.pivot_report_by_site(
        _build_metrics_report(spark, data_dir), by=["run_id"]
    )


def per_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per band to expose poor performance on rare bands."""
    return evaluation.band_metrics(
        _confusion_counts_by_split(_log(spark, data_dir)), [*MODEL, "split"]
    )


def rank_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by holdout F1 per site (a or b) and report the train-holdout accuracy gap."""

    def metric_for_split(split: str, metric: str) -> Column:
        return F.max(when(col("split") == split, col(metric))).alias(
            f"{split}_{metric}"
        )

    counts_df = _confusion_counts_by_split(_log(spark, data_dir, "train", "holdout"))
    rank_window = Window.partitionBy("site").orderBy(
        round_float_noise(col("holdout_f1")).desc(), "run_id"
    )
    return (
        evaluation.model_metrics(counts_df, [*MODEL, "split"])
        .groupBy(*MODEL)
        .agg(
            metric_for_split("train", "accuracy"),
            metric_for_split("holdout", "accuracy"),
            metric_for_split("holdout", "f1"),
        )
        .dropna(subset="holdout_accuracy")
        .join(read_table(spark, data_dir, "model_runs"), "run_id", "left")
        .select(
            *MODEL,
            "num_trees",
            "max_depth",
            "train_accuracy",
            "holdout_accuracy",
            (col("train_accuracy") - col("holdout_accuracy")).alias("overfit_gap"),
            "holdout_f1",
            row_number().over(rank_window).alias("place"),
        )
    )


def accuracy_by_network_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's holdout accuracy and underprediction rate by network and month."""
    month = month_start("obs_date").alias("month_start")
    holdout_df = evaluation.deduplicate_valid_predictions(
        _log(spark, data_dir, "holdout"), "run_id", "pair_id", month
    )
    pair_counts_df = holdout_df.groupBy("run_id", "pair_id", "month_start").agg(
        count("*").alias("n"),
        count_if(evaluation.is_correct()).alias("correct"),
        count_if(col("prediction") < col("label")).alias("too_low"),
    )
    group_keys = ["run_id", "network_id", "month_start"]
    run_window = Window.partitionBy("run_id")
    return (
        pair_counts_df.join(read_table(spark, data_dir, "site_pairs"), "pair_id")
        .groupBy(*group_keys)
        .agg(
            *[
                F.sum(col_name).alias(col_name)
                for col_name in ("n", "correct", "too_low")
            ]
        )
        .select(
            *group_keys,
            "n",
            (col("correct") / col("n")).alias("accuracy"),
            (col("too_low") / col("n")).alias("understated"),
            (F.sum("correct").over(run_window) / F.sum("n").over(run_window)).alias(
                "run_accuracy"
            ),
        )
    )


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs pairwise, using only the hours in both holdout sets for a fair comparison."""
    return evaluation.compare_runs_pairwise(_log(spark, data_dir, "holdout"))


def alert_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, false alarms and misses for the Very High band at each probability threshold."""
    probability = evaluation.very_high_probability()
    scored_df = _log(spark, data_dir, "holdout").filter(probability.isNotNull())
    predictions_df = evaluation.deduplicate_valid_predictions(
        scored_df, *MODEL, probability.alias("chance")
    )
    return evaluation.alert_curve(predictions_df, MODEL)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's holdout accuracy with its mean confidence in ten equal-width bins.

    Confidence is the probability of the predicted band; an overfitted random forest overstates it.
    """
    confidence = get("probability", "prediction")
    scored_df = _log(spark, data_dir, "holdout").filter(confidence.between(0, 1))
    confidence_bin = least(floor(col("confidence") * 10), lit(9))
    return (
        evaluation.deduplicate_valid_predictions(
            scored_df, *MODEL, confidence.alias("confidence")
        )
        .groupBy(*MODEL, (confidence_bin * 10).cast("int").alias("from_pct"))
        .agg(
            count("*").alias("n"),
            avg("confidence").alias("mean_confidence"),
            avg(evaluation.is_correct().cast("int")).alias("accuracy"),
        )
    )


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of three naive baselines on the archive to benchmark trained models."""
    hourly_df = get_latest_site_hours(
        read_table(spark, data_dir, "hourly_readings"), ["co", "co_8h"]
    )
    baselines = {
        "own_reading": risk_band(col("co")),
        "previous_hour": series.value_at_offset("band", -1),
    }
    predictions_df = series.with_windows(
        series.banded_hours(hourly_df), baselines, back=1
    )
    counts_df = predictions_df.groupBy("site", "band", *baselines).count()

    def build_score_structs(site: str) -> list[Column]:
        def count_where(condition: Column) -> Column:
            matches = (col("site") == site) & condition
            return coalesce(F.sum(when(matches, col("count"))), lit(0))

        band_counts = [count_where(col("band") == band) for band in BANDS]
        baseline_counts = {"commonest_band": (sum(band_counts), greatest(*band_counts))}
        for name in baselines:
            baseline_counts[name] = count_where(isnotnull(name)), count_where(
                col(name) == col("band")
            )
        return [
            struct(
                lit(site).alias("site"),
                lit(name).alias("baseline"),
                n.alias("n"),
                correct.alias("correct"),
            )
            for name, (n, correct) in baseline_counts.items()
        ]

    scores_df = counts_df.agg(
        array(*[row for site in SITES for row in build_score_structs(site)]).alias(
            "scores"
        )
    )
    return scores_df.select(inline("scores")).withColumn(
        "accuracy", try_divide("correct", "n")
    )
