"""End-to-end pipeline from raw exports to tuned random forests and their evaluation report."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from airgrade.concurrency import run_in_parallel
from airgrade.functions.draws import split_name
from airgrade.layout import (
    AVERAGES,
    BAND_EDGES,
    FEATURES,
    FIELDS,
    MEASURES,
    ExportLayout,
)
from airgrade.models.features import LABELS
from airgrade.models.tuning import (
    DEPTHS,
    TREE_COUNTS,
    param_grid,
    tune_site_forests,
    with_folds,
)
from airgrade.operators import evaluation
from airgrade.operators.cleaning import outcome_counts
from airgrade.operators.sampling import fit_fractions, holdout_except, stratified_sample
from airgrade.operators.sites import unpivot_sites, site_columns
from airgrade.plans.exports import store_validated_lines, store_labelled_table
from airgrade.sources.landing import export_lines, read_export_lines
from airgrade.sources.lines import balanced_partition_settings
from airgrade.sources.store import publish, read_published
from airgrade.sources.workspace import ScratchFolder, new_shared_path

LINE_ID = ("file_id", "line_no")
# Row equality depends on the pair and the ten fields; the other columns are derived from them.
_ROW_VALUES = ("pair_id", *FIELDS, "day", "month", "year", *LABELS)
_PREDICTIONS = tuple(site_columns(["prediction"]))


@dataclass(frozen=True)
class Settings(ExportLayout):
    """Pipeline configuration, including the export layout.

    With ``distinct_holdout``, the holdout is deduplicated and excludes rows that match a training
    row, so duplicate files cannot inflate the metrics. Otherwise it contains all non-training rows.
    """

    edges: Sequence[float] = BAND_EDGES
    features: Sequence[str] = FEATURES
    tree_counts: Sequence[int] = TREE_COUNTS
    depths: Sequence[int] = DEPTHS
    split_mode: str = "share"
    distinct_holdout: bool = True

    def __post_init__(self) -> None:
        if set(self.features) & set(AVERAGES):
            raise ValueError(
                "An 8-hour value defines the label, so it cannot be a feature."
            )
        if not self.features or sorted(self.features) != sorted(
            set(self.features) & set(FEATURES)
        ):
            raise ValueError(f"Choose distinct features from {', '.join(FEATURES)}.")
        bounds = [-math.inf, *self.edges, math.inf]
        if not self.edges or not all(low < high for low, high in pairwise(bounds)):
            raise ValueError("Band edges must be finite and rising.")

    @property
    def bands(self) -> range:
        """Band indices, from 0 to ``len(edges)`` inclusive."""
        return range(len(self.edges) + 1)


# For exports of any length from loggers that use -999 or a bare 0 as a missing-value marker.
FIVE_BAND_SETTINGS = Settings(
    last_line=None,
    markers=("#DIV/0!", "-999", "0"),
    edges=(0.15, 0.3, 0.5, 0.8),
    features=("obs_time", "co_a", "co_b"),
    tree_counts=(40, 80),
    depths=(6, 8),
    split_mode="flat",
    distinct_holdout=False,
)


class Report(NamedTuple):
    """Report tables for one run, each written to the output directory under its field name."""

    line_counts: DataFrame
    candidates: DataFrame
    band_counts: DataFrame
    confusion_counts: DataFrame
    confusion_grids: DataFrame
    metrics: DataFrame
    holdout_comparison: DataFrame
    training_comparison: DataFrame


def _build_confusion_matrices(
    holdout_counts: DataFrame, band_counts: DataFrame, bands: Sequence[int]
) -> DataFrame:
    """Build dense confusion matrices with each true band's total and holdout row counts."""
    all_site_counts = holdout_counts.unionByName(
        band_counts.select("site"), allowMissingColumns=True
    )
    label_counts = band_counts.select("site", col("band").alias("label"), "n")
    pred_cols = [col(f"pred_{band}") for band in bands]
    return (
        evaluation.confusion_pivot(all_site_counts, ["site"], bands)
        .join(label_counts, ["site", "label"], "left")
        .select(
            "site",
            "label",
            coalesce("n", lit(0)).alias("band_rows"),
            sum(pred_cols).alias("holdout_rows"),
            *pred_cols,
        )
    )


def _confusion_counts(scored: DataFrame, settings: Settings) -> DataFrame:
    is_train = col("split") == "train"
    value_cols = ["pair_id", *FIELDS, *LABELS, *_PREDICTIONS]
    if settings.distinct_holdout:
        holdout = holdout_except(scored, is_train, value_cols).withColumn(
            "split", lit("holdout")
        )
        scored = (
            scored.filter(is_train).select(*value_cols, "split").unionByName(holdout)
        )
    per_site = unpivot_sites(
        scored, ["split"], ["band", "prediction"]
    ).withColumnRenamed("band", "label")
    return evaluation.confusion_counts(per_site, ["site", "split"])


def _build_metric_tables(
    counts: DataFrame, band_counts: DataFrame, bands: Sequence[int]
) -> dict[str, DataFrame]:
    """Build the report tables derived from the training and holdout confusion counts."""
    is_holdout = col("split") == "holdout"
    holdout_counts = counts.filter(is_holdout).drop("split")
    metrics = evaluation.metrics_report(counts, ["site"], bands)
    comparison = evaluation.pivot_report_by_site(metrics)
    return {
        "confusion_counts": holdout_counts,
        "confusion_grids": _build_confusion_matrices(
            holdout_counts, band_counts, bands
        ),
        "metrics": metrics,
        "holdout_comparison": comparison.filter(is_holdout),
        "training_comparison": comparison.filter(~is_holdout),
    }


def _classify(lines: DataFrame, out_dir: str, settings: Settings) -> Report:
    spark = lines.sparkSession
    validated = store_validated_lines(lines, out_dir, settings)
    labelled, means = store_labelled_table(
        validated, out_dir, settings.edges, settings.features
    )
    examples = labelled.dropna(subset=list(MEASURES))
    fractions = fit_fractions(examples, mode=settings.split_mode)
    sampled = stratified_sample(examples, fractions, LINE_ID)
    train = sampled.filter("is_train").select(*LINE_ID, *settings.features, *LABELS)
    candidates = param_grid(settings.tree_counts, settings.depths)
    forests, scores = tune_site_forests(
        with_folds(train, LINE_ID), means, candidates, settings.features, settings.edges
    )
    forests.save(spark, f"{out_dir}/models")

    split = split_name(col("is_train")).alias("split")
    predictions = forests.predict(sampled.select(*LINE_ID, *_ROW_VALUES, split))
    scored = publish(
        predictions.drop(*site_columns(["probability"])), f"{out_dir}/scored"
    )
    band_totals = (
        unpivot_sites(scored, [], ["band"])
        .groupBy("site", "band")
        .agg(count("*").alias("n"))
    )
    band_counts = publish(band_totals, f"{out_dir}/band_counts")
    with ScratchFolder(spark, "report") as scratch:
        counts = scratch.keep(_confusion_counts(scored, settings))
        tables = _build_metric_tables(counts, band_counts, settings.bands)
        tables |= {"line_counts": outcome_counts(validated), "candidates": scores}
        published = run_in_parallel(
            spark, lambda name: publish(tables[name], f"{out_dir}/{name}"), tables
        )
    return Report(band_counts=band_counts, **published)


def classify_lines(
    lines: DataFrame, out_dir: str, settings: Settings = Settings()
) -> Report:
    """Clean and label export lines, then tune and evaluate a random forest per site letter.

    Both models are trained on the same stratified sample. Writes the report to ``out_dir``, along
    with ``lines`` (including quarantined and out-of-range lines), ``labelled``, ``models`` and
    ``scored``.
    """
    with balanced_partition_settings(lines):
        return _classify(lines, out_dir, settings)


def classify_exports(
    spark: SparkSession, landing_dir: str, out_dir: str, settings: Settings = Settings()
) -> Report:
    """Run the pipeline on a CSV export or a directory of exports and write to ``out_dir``."""
    return classify_lines(read_export_lines(spark, landing_dir), out_dir, settings)


def exports_to_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline and return each site's holdout and training metrics."""
    out_dir = out_dir or new_shared_path(spark, "classify")
    return classify_lines(
        export_lines(spark, data_dir, out_dir, landing_dir), out_dir
    ).metrics


def exports_to_confusion_grids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline and return each site's holdout confusion matrix."""
    out_dir = out_dir or new_shared_path(spark, "classify")
    lines = export_lines(spark, data_dir, out_dir, landing_dir)
    return classify_lines(lines, out_dir).confusion_grids


def classify_exports_with_settings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    settings: Settings = FIVE_BAND_SETTINGS,
) -> DataFrame:
    """Run the pipeline with custom settings and return per-site predictions for accepted lines."""
    out_dir = out_dir or new_shared_path(spark, "classify")
    classify_lines(
        export_lines(spark, data_dir, out_dir, landing_dir), out_dir, settings
    )
    scored = read_published(spark, f"{out_dir}/scored")
    return unpivot_sites(
        scored, [*LINE_ID, "split"], ["co", "co_8h", "band", "prediction"]
    ).select(
        *LINE_ID,
        "site",
        "co",
        "co_8h",
        col("band").alias("label"),
        "split",
        "prediction",
    )
