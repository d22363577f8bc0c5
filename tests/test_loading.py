"""Tests that incremental, repeated and interrupted loads produce the same tables."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from airgrade.operators.cleaning import accepted, quarantined
from airgrade.plans import exports, exports_sql, history, ledger, loading, loading_sql
from airgrade.plans.ledger import ExportLoader
from airgrade.plans.shared_sql import EXPORT_LINES
from airgrade.sources.store import DailyTable, read_published
from airgrade.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_query,
    get_reference_sql,
    stopped_before_commit,
    write_table,
)


def assert_holds_all_lines(
    validated_df, data_dir, files_sql="SELECT file_id FROM export_files"
):
    valid_sql = f"FROM ({exports_sql.INGEST_EXPORTS}) WHERE file_id IN ({files_sql})"
    invalid_sql = (
        f"FROM ({exports_sql.QUARANTINE_EXPORT_LINES}) WHERE file_id IN ({files_sql})"
    )
    assert_matches_sql(accepted(validated_df), data_dir, valid_sql)
    quarantine_df = quarantined(validated_df).select(
        "file_id", "line_no", "reason", "raw"
    )
    assert_rows(quarantine_df, run_query(data_dir, invalid_sql))


def test_ingestion_is_idempotent_for_valid_and_quarantined_lines(
    spark, odd_dir, out_dir
):
    for _ in range(2):
        exports.ingest_exports(spark, odd_dir, out_dir)
    assert_holds_all_lines(read_published(spark, f"{out_dir}/lines"), odd_dir)


def test_lines_without_ten_fields_are_reported(spark, odd_dir, out_dir):
    exports.split_export_fields(spark, odd_dir, out_dir)
    malformed_df = read_published(spark, f"{out_dir}/fields").filter("complete = false")
    assert_matches_sql(
        malformed_df.select("file_id", "line_no", "n_fields", "line"),
        odd_dir,
        f"""WITH {EXPORT_LINES}
        SELECT file_id, line_no, n_fields, line FROM fields WHERE n_fields <> 10""",
    )


def test_interrupted_export_load_resumes_and_rerun_is_noop(spark, odd_dir, out_dir):
    with stopped_before_commit("loads", after=1):
        loading.ingest_exports_resumable(spark, odd_dir, out_dir, runs=4)
    ledger_df = loading.ingest_exports_resumable(spark, odd_dir, out_dir, runs=2)

    expected_sql = loading_sql.INGEST_EXPORTS_RESUMABLE
    assert_matches_sql(ledger_df, odd_dir, expected_sql)
    loaded_sql = f"SELECT file_id FROM ({expected_sql}) WHERE status = 'loaded'"
    assert_holds_all_lines(
        ExportLoader(spark, f"{out_dir}/loads").lines(), odd_dir, loaded_sql
    )

    paths_before = set(Path(out_dir).rglob("*"))
    loading.ingest_exports_resumable(spark, odd_dir, out_dir, runs=1)
    assert set(Path(out_dir).rglob("*")) == paths_before


def test_incremental_load_hashes_only_late_arriving_export(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = str(tmp_path)
    hashed_ids = []
    original_describe = ledger.describe
    write_table(data_dir, "export_files", odd_tables.export_files())
    loading.ingest_exports_resumable(spark, data_dir, out_dir, runs=1)

    def describe_spy(files_df):
        hashed_ids.extend(row.file_id for row in files_df.collect())
        return original_describe(files_df)

    monkeypatch.setattr(ledger, "describe", describe_spy)
    write_table(
        data_dir, "export_files", [(20, 1, 1, "old.csv", datetime(2001, 1, 1), "line")]
    )
    ledger_df = loading.ingest_exports_resumable(spark, data_dir, out_dir, runs=1)
    assert hashed_ids == [20]
    assert_matches_sql(ledger_df, data_dir, loading_sql.INGEST_EXPORTS_RESUMABLE)


def test_history_is_idempotent_and_quarantines_invalid_rows_per_source(
    spark, odd_dir, out_dir
):
    for _ in range(2):
        history_df = history.consolidate_site_history(spark, odd_dir, out_dir)
    assert_matches_sql(
        history_df, odd_dir, get_reference_sql(history.consolidate_site_history)
    )
    invalid_sql = f"""
        SELECT 'export', file_id, line_no FROM ({exports_sql.QUARANTINE_EXPORT_LINES})
        UNION SELECT 'archive', row_id, NULL FROM hourly_readings
        WHERE obs_date IS NULL OR coalesce(obs_time, -1) NOT BETWEEN 0 AND 23
        UNION SELECT 'staged', staged_id, NULL FROM ({loading_sql.CLEAN_STAGED_ROWS})
        WHERE obs_date IS NULL OR obs_time IS NULL
        UNION SELECT 'live', message_id, NULL FROM live_readings
        WHERE observed_at IS NULL OR site NOT IN ('a', 'b')"""
    quarantine_df = read_published(spark, f"{out_dir}/quarantine")
    assert_rows(quarantine_df.drop("reason"), run_query(odd_dir, invalid_sql))


def test_merge_is_resumable_and_idempotent(spark, odd_dir, out_dir):
    with stopped_before_commit("current", after=1):
        loading.merge_staged_rows(spark, odd_dir, out_dir)
    for _ in range(2):
        merged_df = loading.merge_staged_rows(spark, odd_dir, out_dir)
        assert_matches_sql(merged_df, odd_dir, loading_sql.MERGE_STAGED_ROWS)

    invalid_sql = f"""
        SELECT staged_id, raw.obs_date, raw.obs_time
        FROM staged_rows raw JOIN ({loading_sql.CLEAN_STAGED_ROWS}) clean USING (staged_id)
        WHERE clean.obs_date IS NULL OR clean.obs_time IS NULL"""
    quarantine_df = quarantined(read_published(spark, f"{out_dir}/staged"))
    raw_df = quarantine_df.select("staged_id", "raw.obs_date", "raw.obs_time")
    assert_matches_sql(raw_df, odd_dir, invalid_sql)


@pytest.mark.parametrize("loads", [1, 5])
def test_daily_peaks_are_independent_of_load_count(spark, odd_dir, loads):
    peaks_df = loading.daily_peak_bands(spark, odd_dir, loads=loads)
    assert_matches_sql(peaks_df, odd_dir, loading_sql.DAILY_PEAK_BANDS)


def test_revision_lowers_peak_and_stale_load_does_not_restore_it(spark, out_dir):
    def create_load_df(*readings):
        rows = [
            (
                row_id,
                1,
                1,
                date(2024, 1, 1),
                hour,
                None,
                value,
                *[None] * 6,
                datetime(2024, 1, 2),
            )
            for row_id, hour, value in readings
        ]
        return spark.createDataFrame(rows, SCHEMAS["hourly_readings"])

    table = DailyTable(spark, out_dir)
    initial_df = create_load_df((1, 8, 0.9), (2, 9, 0.5))
    revision_df = create_load_df((3, 8, 0.1))
    for load_df in (initial_df, revision_df, initial_df):
        loading.refresh_daily_peaks(table, load_df)
    assert_rows(
        table.read().select("site", "n_hours", "peak", "peak_hour", "band_name"),
        [("a", 2, 0.5, 9, "High"), ("b", 0, None, None, None)],
    )
