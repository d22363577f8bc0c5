"""Evaluation metrics for any table with a true band ``label`` and a ``prediction``.

All metrics are derived from confusion counts, so the scored rows are aggregated once regardless
of the number of models and metrics. ``by`` always names the columns that identify a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from airgrade.functions.numbers import round_float_noise, is_finite, ratio_or_zero
from airgrade.layout import BANDS, SITES, VERY_HIGH

REPORTED_METRICS = {
    "holdout": ("accuracy", "precision", "recall", "f1"),
    "train": ("accuracy", "error"),
}
ALERT_THRESHOLDS_PCT = tuple(range(5, 100, 5))


def has_valid_bands() -> Column:
    """Check whether both ``label`` and ``prediction`` are known bands."""
    return col("label").isin(*BANDS) & col("prediction").isin(*BANDS)


def is_correct() -> Column:
    """Check whether the prediction matches the label."""
    return col("label") == col("prediction")


def deduplicate_valid_predictions(
    log_df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Deduplicate valid log rows, shuffling only the ID, label, prediction and ``columns``."""
    valid_df = log_df.filter(has_valid_bands())
    return valid_df.select("log_id", "label", "prediction", *columns).distinct()


def confusion_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each observed combination of label and prediction."""
    return scored_df.groupBy(*by, "label", "prediction").agg(count("*").alias("n"))


def _sum_counts_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("n"))), lit(0))


def _aggregate_to_fixed_rows(
    counts: DataFrame, by: Sequence[str], structs: Sequence[Column]
) -> DataFrame:
    """Aggregate each model to a fixed list of rows, avoiding a join to fill empty cells."""
    return (
        counts.groupBy(*by)
        .agg(array(*structs).alias("rows"))
        .select(*by, inline("rows"))
    )


def confusion_pivot(
    counts: DataFrame, by: Sequence[str], bands: Sequence[int] = BANDS
) -> DataFrame:
    """Build a dense confusion matrix: one row per ``label``, one ``pred_N`` column per band."""

    def build_matrix_row(label: int) -> Column:
        cells = [
            _sum_counts_where(
                (col("label") == label) & (col("prediction") == band)
            ).alias(f"pred_{band}")
            for band in bands
        ]
        return struct(lit(label).alias("label"), *cells)

    return _aggregate_to_fixed_rows(
        counts, by, [build_matrix_row(label) for label in bands]
    )


def band_metrics(
    counts: DataFrame, by: Sequence[str], bands: Sequence[int] = BANDS
) -> DataFrame:
    """Compute per-band precision, recall and F1 from confusion counts; 0 where undefined."""

    def sum_band_counts(band: int) -> Column:
        is_actual = col("label") == band
        is_predicted = col("prediction") == band
        return struct(
            lit(band).alias("band"),
            _sum_counts_where(is_actual).alias("support"),
            _sum_counts_where(is_predicted).alias("predicted"),
            _sum_counts_where(is_actual & is_predicted).alias("correct"),
        )

    support = col("support")
    predicted = col("predicted")
    correct = col("correct")
    return _aggregate_to_fixed_rows(
        counts, by, [sum_band_counts(band) for band in bands]
    ).withColumns(
        {
            "band_precision": ratio_or_zero(correct, predicted),
            "band_recall": ratio_or_zero(correct, support),
            "band_f1": ratio_or_zero(2 * correct, support + predicted),
        }
    )


def model_metrics(
    counts: DataFrame, by: Sequence[str], bands: Sequence[int] = BANDS
) -> DataFrame:
    """Compute ``n``, ``accuracy``, ``error``, ``precision``, ``recall`` and ``f1`` per model.

    Takes confusion counts. The last three metrics are support-weighted averages over the bands,
    so recall equals accuracy and ``f1`` is not the harmonic mean of precision and recall.
    """
    n = F.sum("support")
    accuracy = try_divide(F.sum("correct"), n)
    return (
        band_metrics(counts, by, bands)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            accuracy.alias("accuracy"),
            (1 - accuracy).alias("error"),
            try_divide(F.sum(col("support") * col("band_precision")), n).alias(
                "precision"
            ),
            accuracy.alias("recall"),
            try_divide(F.sum(col("support") * col("band_f1")), n).alias("f1"),
        )
    )


def metrics_report(
    counts: DataFrame, by: Sequence[str], bands: Sequence[int] = BANDS
) -> DataFrame:
    """Return one ``metric`` and ``value`` per row from confusion counts with a ``split`` column."""
    metric_names = sorted(
        {name for metrics in REPORTED_METRICS.values() for name in metrics}
    )
    is_reported = lit(False)
    for split, metrics in REPORTED_METRICS.items():
        is_reported |= (col("split") == split) & col("metric").isin(*metrics)
    keys = [*by, "split"]
    metrics = model_metrics(counts, keys, bands)
    return metrics.unpivot(keys, metric_names, "metric", "value").filter(is_reported)


def pivot_report_by_site(
    report: DataFrame, by: Sequence[str] = (), decimals: int = 2
) -> DataFrame:
    """Pivot a report by site into ``value_a`` and ``value_b``, rounding half to even."""
    value = bround(round_float_noise(col("value")), decimals)
    values = [F.max(when(col("site") == s, value)).alias(f"value_{s}") for s in SITES]
    return (
        report.filter(col("site").isin(*SITES))
        .groupBy(*by, "split", "metric")
        .agg(*values)
    )


def very_high_probability() -> Column:
    """Return the Very High band's probability, or null if ``probability`` is malformed."""
    probability = get("probability", VERY_HIGH)
    return when(
        (size("probability") == len(BANDS)) & is_finite(probability), probability
    )


def alert_curve(
    scored_df: DataFrame,
    by: Sequence[str],
    thresholds_pct: Sequence[int] = ALERT_THRESHOLDS_PCT,
) -> DataFrame:
    """Count hits, false alarms and misses when alerting on ``chance`` at or above each threshold.

    Rows are pre-aggregated by the highest threshold they reach, so only those counts are exploded
    across the thresholds.
    """
    thresholds_met = [when(col("chance") >= pct / 100, pct) for pct in thresholds_pct]
    counts = scored_df.groupBy(
        *by,
        greatest(lit(-1), *thresholds_met).alias("reached_pct"),
        (col("label") == VERY_HIGH).alias("is_event"),
    ).agg(count("*").alias("n"))
    is_alert = col("reached_pct") >= col("threshold_pct")
    is_event = col("is_event")
    hits = col("hits")
    return (
        counts.withColumn("threshold_pct", explode(lit(list(thresholds_pct))))
        .groupBy(*by, "threshold_pct")
        .agg(
            _sum_counts_where(is_alert & is_event).alias("hits"),
            _sum_counts_where(is_alert & ~is_event).alias("false_alarms"),
            _sum_counts_where(~is_alert & is_event).alias("misses"),
        )
        .withColumn("alert_precision", try_divide(hits, hits + col("false_alarms")))
        .withColumn("alert_recall", try_divide(hits, hits + col("misses")))
    )


def compare_runs_pairwise(log_df: DataFrame) -> DataFrame:
    """Count correct and incorrect predictions on shared hours, per site letter and pair of runs.

    To avoid a self-join of the log, each hour is reduced to a pattern of one outcome per run and
    identical patterns are counted. Only the distinct patterns are exploded into run pairs.
    """
    hour_key = ["pair_id", "site", "obs_date", "obs_time"]
    outcomes = log_df.filter(has_valid_bands()).select(
        *hour_key, "run_id", "log_id", is_correct().alias("right")
    )
    pattern_counts = (
        outcomes.groupBy(*hour_key, "run_id")
        .agg(max_by("right", "log_id").alias("right"))
        .groupBy(*hour_key)
        .agg(sort_array(collect_list(struct("run_id", "right"))).alias("pattern"))
        .filter(size("pattern") > 1)
        .groupBy("site", "pattern")
        .agg(count("*").alias("n"))
    )
    later_runs = F.slice("pattern", col("place") + 2, size("pattern"))
    first_correct = col("first.right")
    second_correct = col("second.right")
    return (
        pattern_counts.select("*", posexplode("pattern").alias("place", "first"))
        .withColumn("second", explode(later_runs))
        .groupBy(
            col("first.run_id").alias("first_run_id"),
            col("second.run_id").alias("second_run_id"),
            "site",
        )
        .agg(
            F.sum("n").alias("n"),
            _sum_counts_where(first_correct & second_correct).alias("both_right"),
            _sum_counts_where(first_correct & ~second_correct).alias(
                "only_first_right"
            ),
            _sum_counts_where(~first_correct & second_correct).alias(
                "only_second_right"
            ),
            _sum_counts_where(~first_correct & ~second_correct).alias("both_wrong"),
        )
    )
