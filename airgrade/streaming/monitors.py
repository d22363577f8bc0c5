"""Streaming aggregations: hour counts per risk band and daily metrics per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airgrade.operators import evaluation
from airgrade.operators.labelling import aggregate_by_band, impute_missing_bands
from airgrade.sources.store import (
    append_batch_if_absent,
    publish,
    read_last_batch,
    read_previous_batch,
    read_published,
)
from airgrade.sources.tables import stream_table
from airgrade.sources.upserts import UpsertLog
from airgrade.sources.workspace import new_shared_path
from airgrade.streaming.runner import start

_BAND_COUNTS_SCHEMA = (
    "network_id bigint, site string, band int, n bigint, n_filled bigint"
)
_DAILY_METRICS_SCHEMA = (
    "run_id bigint, site string, obs_date date, n bigint, accuracy double, f1 double"
)
_DAILY_METRICS_KEY = ("run_id", "site", "obs_date")


def start_band_counts(
    readings: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Publish ``band_counts`` per network and site letter after each batch of archive rows.

    The state holds five aggregates per network and site letter: four bands and the missing values.
    Missing values are re-imputed on every publish, so they track the running mean.
    """

    def publish_counts(band_aggregates: DataFrame, _: int) -> None:
        publish(
            impute_missing_bands(band_aggregates, ["network_id"]),
            f"{out_dir}/band_counts",
        )

    writer = aggregate_by_band(readings, ["network_id"]).writeStream.outputMode(
        "complete"
    )
    return start(writer.foreachBatch(publish_counts), out_dir, "band_counts", interval)


def start_model_metrics(
    prediction_log: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``metrics`` per run, site letter and day from the prediction log.

    Duplicates can arrive arbitrarily late, so seen IDs cannot expire. They are stored in the
    ``counted`` table rather than in memory. Each batch scans only its own dates and ID range there,
    appends the new IDs, and adds their confusion counts to the previous batch's totals.
    """

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        dedup_log = UpsertLog(
            spark, f"{out_dir}/counted", batch_df.schema, DataFrame.distinct
        )
        min_id, max_id = batch_df.agg(F.min("log_id"), F.max("log_id")).first()
        seen_df = dedup_log.read_unmerged(batch_df).filter(
            col("log_id").between(min_id, max_id)
        )
        new_df = dedup_log.append(
            batch_df.join(seen_df, "log_id", "left_anti"), batch_id
        )

        new_counts = evaluation.confusion_counts(new_df, _DAILY_METRICS_KEY)
        previous_counts = read_previous_batch(
            spark, f"{out_dir}/counts", batch_id, new_counts.schema
        )
        grouped = previous_counts.union(new_counts).groupBy(
            *_DAILY_METRICS_KEY, "label", "prediction"
        )
        counts = append_batch_if_absent(
            grouped.agg(F.sum("n").alias("n")), f"{out_dir}/counts", batch_id
        )
        metrics = evaluation.model_metrics(counts, _DAILY_METRICS_KEY)
        output_df = metrics.select(*_DAILY_METRICS_KEY, "n", "accuracy", "f1")
        append_batch_if_absent(output_df, f"{out_dir}/metrics", batch_id)

    holdout_df = prediction_log.filter(
        (col("split") == "holdout") & evaluation.has_valid_bands()
    )
    predictions = holdout_df.select(
        "log_id", *_DAILY_METRICS_KEY, "label", "prediction"
    )
    return start(
        predictions.writeStream.foreachBatch(update_metrics),
        out_dir,
        "metrics",
        interval,
    )


def stream_band_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each network's hours per risk band, imputing missing values with the running mean."""
    out_dir = out_dir or new_shared_path(spark, "running-band-counts")
    start_band_counts(
        stream_table(spark, data_dir, "hourly_readings"), out_dir
    ).awaitTermination()
    return read_published(spark, f"{out_dir}/band_counts", _BAND_COUNTS_SCHEMA)


def stream_model_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each model's daily holdout accuracy and weighted F1 as scored rows arrive."""
    out_dir = out_dir or new_shared_path(spark, "running-metrics")
    start_model_metrics(
        stream_table(spark, data_dir, "prediction_log"), out_dir
    ).awaitTermination()
    return read_last_batch(spark, f"{out_dir}/metrics", _DAILY_METRICS_SCHEMA)
