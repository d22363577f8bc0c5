"""Tests for streaming queries across micro-batches, mid-batch failures and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airgrade.operators.cleaning import accepted, quarantined
from airgrade.plans import exports_sql
from airgrade.sources import filesystem
from airgrade.sources.landing import restore_exports
from airgrade.sources.lines import stream_text_chunks
from airgrade.sources.store import read_all_batches
from airgrade.sources.tables import read_table, stream_table
from airgrade.streaming import alerts, intake, monitors, readings
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_query,
    get_reference_sql,
    stopped_before_commit,
    write_table,
)

NOON = datetime(2024, 5, 2, 12)
HOUR = timedelta(hours=1)


def test_export_intake_matches_reference_for_large_and_small_files(
    spark, odd_dir, tmp_path, out_dir
):
    landing_dir = restore_exports(
        read_table(spark, odd_dir, "export_files"), f"{tmp_path}/landing"
    )
    chunks_df = stream_text_chunks(
        spark, landing_dir, files_per_batch=7, whole_file_bytes=1000
    )
    intake.start_export_intake(chunks_df, out_dir).awaitTermination()

    lines_df = read_all_batches(spark, f"{out_dir}/lines")
    valid_df = accepted(lines_df).drop("band_a", "band_b", "stratum")
    assert_matches_sql(valid_df, odd_dir, exports_sql.INGEST_EXPORTS)
    assert_rows(
        quarantined(lines_df).select("file_id", "line_no", "reason", "raw"),
        run_query(odd_dir, exports_sql.QUARANTINE_EXPORT_LINES),
    )


def test_messages_with_null_event_time_are_quarantined(spark, odd_dir, out_dir):
    readings.stream_upsert_readings(spark, odd_dir, out_dir)
    expected_sql = "FROM live_readings WHERE observed_at IS NULL"
    assert_matches_sql(
        read_all_batches(spark, f"{out_dir}/quarantine"), odd_dir, expected_sql
    )


def test_earlier_nulls_are_reimputed_with_running_mean(spark, tmp_path, out_dir):
    def process_reading(value):
        write_table(
            tmp_path,
            "hourly_readings",
            [(1, 1, 1, *[None] * 3, value, *[None] * 6, NOON)],
        )
        return monitors.stream_band_counts(spark, str(tmp_path), out_dir).drop(
            "network_id", "site"
        )

    assert_rows(process_reading(None), [])
    assert_rows(process_reading(0.1), [(0, 2, 1)])
    assert_rows(process_reading(0.9), [(0, 1, 0), (2, 1, 1), (3, 1, 0)])


def test_query_with_trigger_interval_keeps_processing_new_data(
    spark, tmp_path, out_dir
):
    data_dir = str(tmp_path)
    messages = odd_tables.live_readings()
    stream_df = stream_table(spark, data_dir, "live_readings")
    query = readings.start_reading_upserts(
        stream_df, out_dir, interval="100 milliseconds"
    )
    try:
        for batch in (messages[0::2], messages[1::2]):
            write_table(data_dir, "live_readings", batch)
            query.processAllAvailable()
    finally:
        query.stop()
    stored_df = readings.get_readings_table(spark, out_dir).read().drop("obs_date")
    assert_matches_sql(
        stored_df, data_dir, get_reference_sql(readings.stream_upsert_readings)
    )


def test_small_batch_io_does_not_grow_with_batch_history(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = str(tmp_path)
    calls = []
    locate = filesystem.locate
    monkeypatch.setattr(
        filesystem, "locate", lambda *args: calls.append(args) or locate(*args)
    )
    stream_df = stream_table(spark, data_dir, "live_readings")

    def process_batch(ids):
        """Process one batch and return the number of rows written and filesystem calls made."""
        existing_files = set(Path(out_dir).rglob("*.parquet"))
        calls.clear()
        write_table(
            data_dir,
            "live_readings",
            [(n, 1, n, "a", NOON, 1, 1, "", NOON) for n in ids],
        )
        readings.start_site_pairing(stream_df, out_dir).awaitTermination()
        new_files = set(Path(out_dir).rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(path).num_rows for path in new_files), len(calls)

    process_batch(range(5000))
    [(rows_written, _)] = {process_batch([n, n + 1]) for n in range(20)}
    assert (
        rows_written == 2
        and readings.get_pairs_table(spark, out_dir).read().count() == 5000
    )


@pytest.mark.parametrize("table", ["alerts", "open_alerts"])
def test_alerts_are_written_exactly_once_across_restart(spark, odd_dir, out_dir, table):
    with stopped_before_commit(table, after=1):
        alerts.stream_exceedance_alerts(spark, odd_dir, out_dir, deliveries=3)
    resumed_df = alerts.stream_exceedance_alerts(spark, odd_dir, out_dir, deliveries=3)
    assert_matches_sql(
        resumed_df, odd_dir, get_reference_sql(alerts.stream_exceedance_alerts)
    )
