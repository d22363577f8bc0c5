"""Individual pipeline steps, exposed as jobs for debugging unexpected results.

Conversion steps profile the staged rows: each ``field``'s distinct raw ``text`` values, the
converted ``result``, and the row count ``n``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from airgrade.functions import clock, numbers, text
from airgrade.layout import FLAGS, MEASURES, NOTES
from airgrade.operators import cleaning, evaluation, imputation, parsing, sampling
from airgrade.operators.labelling import with_bands
from airgrade.plans.model_reports import MODEL
from airgrade.sources import lines
from airgrade.sources.landing import export_ids, restored_landing
from airgrade.sources.tables import read_table
from airgrade.sources.workspace import new_shared_path


def _profile_conversion(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str],
    convert: Callable[[Column], Column],
) -> DataFrame:
    unpivoted_df = read_table(spark, data_dir, "staged_rows").unpivot(
        [], list(fields), "field", "text"
    )
    counts_df = unpivoted_df.groupBy("field", "text").agg(count("*").alias("n"))
    return counts_df.select("field", "text", convert(col("text")).alias("result"), "n")


def _compute_metric(
    spark: SparkSession, data_dir: str, split: str, metric: str
) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log").filter(col("split") == split)
    counts_df = evaluation.confusion_counts(
        evaluation.deduplicate_valid_predictions(log_df, *MODEL), MODEL
    )
    return evaluation.model_metrics(counts_df, MODEL).select(
        *MODEL, "n", col(metric).alias("value")
    )


def scan_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Read all export lines without the overhead of assigning line numbers."""
    out_dir = out_dir or new_shared_path(spark, "export-lines")
    landing_dir = landing_dir or restored_landing(spark, data_dir, out_dir)
    return lines.scan_lines(spark, landing_dir, export_ids)


def slice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each stored export that are treated as data rows."""
    files_df = read_table(spark, data_dir, "export_files").select("file_id", "content")
    return parsing.slice_lines(lines.explode_lines(files_df))


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's data lines by field count to detect schema drift."""
    parsed_df = parsing.parse_csv_lines(slice_lines(spark, data_dir))
    return parsed_df.groupBy("file_id", "n_fields").agg(count("*").alias("n"))


def extract_date_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date token extracted from each raw date string."""
    return _profile_conversion(spark, data_dir, ["obs_date"], clock.extract_date_token)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw date string as a day-first date."""
    tokens_df = extract_date_token(spark, data_dir)
    return tokens_df.withColumn("result", clock.parse_date(col("result")))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day, month and year features derived from each raw date string."""
    return cleaning.date_parts(parse_date(spark, data_dir), "result")


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove unwanted characters and leading and trailing spaces from each note."""
    return _profile_conversion(spark, data_dir, NOTES, text.scrub_text)


def null_to_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note as stored: cleaned, with null replaced by an empty string."""
    return _profile_conversion(spark, data_dir, NOTES, text.to_note)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace spreadsheet error sentinels in measurements with null, keeping other invalid values."""
    return _profile_conversion(spark, data_dir, MEASURES, numbers.sentinel_to_null)


def to_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw measurement string as a number."""
    return _profile_conversion(spark, data_dir, MEASURES, numbers.to_measure)


def to_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw flag string as an integer."""
    return _profile_conversion(spark, data_dir, FLAGS, numbers.to_code)


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive row's flags, defaulting missing flags to not approved."""
    archive_df = read_table(spark, data_dir, "hourly_readings")
    return imputation.fill_constant(archive_df).select("row_id", *FLAGS)


def stratum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive rows per stratum before imputation; rows missing a band have a null stratum."""
    return sampling.stratum_counts(
        with_bands(read_table(spark, data_dir, "hourly_readings"))
    )


def drop_null_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the non-null strata, which can be sampled without imputation."""
    return sampling.drop_null_strata(stratum_counts(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's holdout accuracy."""
    return _compute_metric(spark, data_dir, "holdout", "accuracy")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's holdout precision, weighted by band support."""
    return _compute_metric(spark, data_dir, "holdout", "precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's holdout recall, weighted by band support."""
    return _compute_metric(spark, data_dir, "holdout", "recall")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's holdout F1, weighted by band support."""
    return _compute_metric(spark, data_dir, "holdout", "f1")


def training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's accuracy on its training set."""
    return _compute_metric(spark, data_dir, "train", "accuracy")


def training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's error rate on its training set."""
    return _compute_metric(spark, data_dir, "train", "error")
