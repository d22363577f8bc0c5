"""Tests for shuffle behaviour of the daily peak aggregation, using synthetic revisions."""

from __future__ import annotations

from datetime import date, datetime

from airgrade.operators.peaks import daily_peaks, hour_versions
from airgrade.sources.tables import read_table
from airgrade.sources.workspace import materialize
from tests.support import assert_rows, write_table


def test_only_latest_versions_are_unpivoted_by_site_and_shuffled_once(
    spark, tmp_path, capsys
):
    day = date(2024, 1, 1)
    loaded_at = datetime(2024, 1, 2)
    revisions = [
        (n, 1, 1, day, 8, *[0.3, 1 / n, 1, ""] * 2, loaded_at) for n in range(1, 11)
    ]
    write_table(tmp_path, "hourly_readings", revisions)
    versions_df = materialize(
        hour_versions(read_table(spark, str(tmp_path), "hourly_readings"))
    )
    assert versions_df.count() == 2

    peaks_df = daily_peaks(versions_df)
    peaks_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows(
        peaks_df.select("site", "n_hours", "peak"), [("a", 1, 0.1), ("b", 1, 0.1)]
    )
