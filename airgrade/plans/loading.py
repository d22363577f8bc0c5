"""Jobs that ingest new data and update tables incrementally. All are safe to stop and rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from airgrade.layout import FIELDS, FLAGS, MEASURES
from airgrade.operators.cleaning import (
    OUTCOME_PARTITION_COLUMNS,
    accepted,
    validate_staged_rows,
    clean_fields,
    date_parts,
)
from airgrade.operators.peaks import (
    PEAKS_SCHEMA,
    daily_peaks,
    hour_versions,
    stored_hour_versions,
)
from airgrade.operators.profiling import find_non_numeric_tokens
from airgrade.operators.versions import (
    archive_versions,
    merge_versions,
    staged_versions,
)
from airgrade.plans.ledger import ExportLoader
from airgrade.sources.backfill import arrival_slices
from airgrade.sources.store import DailyTable, publish
from airgrade.sources.tables import read_table, ensure_min_partitions
from airgrade.sources.workspace import new_shared_path


def refresh_daily_peaks(table: DailyTable, batch: DataFrame) -> None:
    """Idempotently recompute peaks for the days affected by a batch of new archive rows."""
    existing_versions = stored_hour_versions(table.read_touched(batch, PEAKS_SCHEMA))
    table.replace_days(daily_peaks(hour_versions(batch).unionByName(existing_versions)))


def ingest_exports_resumable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Load each export exactly once, in arrival order, and return the file ledger.

    The backlog is committed in ``runs`` batches, so an interruption loses at most one batch of work.
    """
    loader = ExportLoader(
        spark, f"{out_dir or new_shared_path(spark, 'export-loads')}/loads"
    )
    for files in arrival_slices(
        read_table(spark, data_dir, "export_files"), "received_at", runs
    ):
        loader.load(files)
    return loader.ledger().drop("pair_id", "digest")


def clean_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged strings into typed values and date parts, without filtering or imputation."""
    staged = read_table(spark, data_dir, "staged_rows").select("staged_id", *FIELDS)
    return date_parts(clean_fields(staged))


def junk_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile invalid tokens in staged numeric fields: count, distinct pairs and first arrival."""
    staged = read_table(spark, data_dir, "staged_rows")
    invalid_tokens = find_non_numeric_tokens(
        staged, [*MEASURES, *FLAGS], keep=["pair_id", "received_at"]
    )
    return invalid_tokens.groupBy("field", "token").agg(
        count("*").alias("n"),
        count_distinct("pair_id").alias("n_pairs"),
        F.min("received_at").alias("first_received_at"),
    )


def merge_staged_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert cleaned staged rows into ``current``, which holds each hour's latest version.

    The table is initialized from the archive on the first run. Staged rows without a date or hour
    are written to the quarantined partition of ``staged``.
    """
    out_dir = out_dir or new_shared_path(spark, "merge")
    current = DailyTable(spark, f"{out_dir}/current")
    if not current.exists():
        archive = read_table(spark, data_dir, "hourly_readings")
        current.upsert(archive_versions(archive), merge_versions)
    validated = validate_staged_rows(
        ensure_min_partitions(read_table(spark, data_dir, "staged_rows"))
    )
    changes = staged_versions(
        accepted(publish(validated, f"{out_dir}/staged", OUTCOME_PARTITION_COLUMNS))
    )
    current.upsert(changes, merge_versions)
    return current.read(changes.schema)


def daily_peak_bands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally update each site's daily peak 8-hour value and its risk band.

    The archive is processed in ``loads`` batches, oldest first. Batch boundaries do not affect the
    result.
    """
    table = DailyTable(
        spark, f"{out_dir or new_shared_path(spark, 'daily-peaks')}/daily_peaks"
    )
    archive = read_table(spark, data_dir, "hourly_readings")
    for batch in arrival_slices(archive, "loaded_at", loads):
        refresh_daily_peaks(table, batch)
    return table.read(PEAKS_SCHEMA).drop("hours")
