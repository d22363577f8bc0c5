"""Jobs that process raw CSV exports, from ingestion to the labelled training table.

Input comes from the text files in ``landing_dir`` or, if it is unset, the ``export_files`` table.
Exports in that table are extracted to ``out_dir`` once; reruns with the same directory add only
new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from airgrade.functions.bands import band_name
from airgrade.layout import BAND_EDGES, FEATURES, FIELDS, ExportLayout
from airgrade.models.features import assemble_features
from airgrade.operators.cleaning import (
    OUTCOME_PARTITION_COLUMNS,
    accepted,
    validate_export_lines,
    validate_all_export_lines,
    quarantined,
)
from airgrade.operators.imputation import Means, fit_means
from airgrade.operators.labelling import band_counts, fill_and_label
from airgrade.operators.parsing import export_fields
from airgrade.operators.profiling import infer_types
from airgrade.sources.landing import export_lines
from airgrade.sources.lines import balanced_partition_settings, explode_lines
from airgrade.sources.store import publish
from airgrade.sources.tables import read_table, ensure_min_partitions
from airgrade.sources.workspace import new_shared_path


def store_validated_lines(
    lines: DataFrame, out_dir: str, layout: ExportLayout = ExportLayout()
) -> DataFrame:
    """Parse exports once into ``lines``, marked accepted, quarantined or outside the data range."""
    with balanced_partition_settings(lines):
        return publish(
            validate_all_export_lines(lines, layout),
            f"{out_dir}/lines",
            OUTCOME_PARTITION_COLUMNS,
        )


def store_labelled_table(
    validated: DataFrame,
    out_dir: str,
    edges: Sequence[float] = BAND_EDGES,
    features: Sequence[str] = FEATURES,
) -> tuple[DataFrame, Means]:
    """Write the accepted lines to ``labelled`` and return the table and its imputation means."""
    valid_rows = accepted(validated).drop("network_id")
    means = fit_means(valid_rows)
    labelled = assemble_features(
        fill_and_label(valid_rows, means, edges), features, on_gap="keep"
    )
    return publish(labelled, f"{out_dir}/labelled"), means


def _read_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_fields(
        explode_lines(
            ensure_min_partitions(read_table(spark, data_dir, "export_files"))
        )
    )


def number_export_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Return every export line with its zero-based line number within its file."""
    out_dir = out_dir or new_shared_path(spark, "export-lines")
    return export_lines(spark, data_dir, out_dir, landing_dir).select(
        "file_id", "line_no", "line"
    )


def split_export_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the data lines in ``export_files`` into ten string fields, without casting.

    Lines with the wrong field count are written to the ``complete=false`` partition of the
    ``fields`` table, along with that count and their raw text.
    """
    out_dir = out_dir or new_shared_path(spark, "export-fields")
    fields = _read_export_fields(spark, data_dir)
    malformed_line = when(~col("complete"), col("line")).alias("line")
    report = fields.select(
        "file_id", "line_no", *FIELDS, "n_fields", malformed_line, "complete"
    )
    published = publish(report, f"{out_dir}/fields", ["complete"])
    return published.filter("complete").select("file_id", "line_no", *FIELDS)


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field types per export to show where invalid values make numeric fields strings."""
    fields = _read_export_fields(spark, data_dir)
    return infer_types(fields.filter("complete"), FIELDS, by=["file_id"])


def ingest_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load exports into a clean, typed table with one row per valid line, without imputation."""
    out_dir = out_dir or new_shared_path(spark, "ingest")
    lines = export_lines(spark, data_dir, out_dir, landing_dir)
    return accepted(store_validated_lines(lines, out_dir))


def quarantine_export_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Write invalid data lines to ``quarantine`` with file ID, line number and rejection reason."""
    out_dir = out_dir or new_shared_path(spark, "quarantine")
    lines = export_lines(spark, data_dir, out_dir, landing_dir)
    rejected = quarantined(validate_export_lines(lines))
    report = rejected.select("file_id", "line_no", "reason", col("raw").alias("line"))
    with balanced_partition_settings(lines):
        return publish(report, f"{out_dir}/quarantine")


def exports_to_band_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Count hours by site (``a`` or ``b``) and risk band in a single pass over the exports."""
    out_dir = out_dir or new_shared_path(spark, "band-counts")
    lines = export_lines(spark, data_dir, out_dir, landing_dir)
    counts = band_counts(accepted(validate_export_lines(lines)))
    result = counts.select(
        "site", "band", band_name(col("band")).alias("band_name"), "n"
    )
    with balanced_partition_settings(lines):
        return publish(result, f"{out_dir}/band_counts")


def exports_to_labelled_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Build a cleaned, mean-imputed training table with band labels and strata from exports.

    The persisted ``labelled`` table also includes each row's feature vector.
    """
    out_dir = out_dir or new_shared_path(spark, "labelled")
    validated = store_validated_lines(
        export_lines(spark, data_dir, out_dir, landing_dir), out_dir
    )
    labelled, _ = store_labelled_table(validated, out_dir)
    return labelled.drop("features")
