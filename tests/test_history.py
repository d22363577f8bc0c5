"""Tests for selecting each site's latest version from synthetic wide-format rows and messages."""

from __future__ import annotations

from datetime import date, datetime

from airgrade.plans import history
from airgrade.sources.store import create_literal_df
from tests.support import assert_rows

HOUR = "pair_id bigint, obs_date date, obs_time int"
ROWS_SCHEMA = f"""
    row_id bigint, loaded_at timestamp_ntz, {HOUR},
    co_a double, co_8h_a double, flag_a int, co_b double, co_8h_b double, flag_b int"""
MESSAGES_SCHEMA = f"""
    message_id bigint, arrived_at timestamp_ntz, {HOUR},
    site string, co double, co_8h double, flag int"""


def test_archive_row_stays_wide_and_message_overrides_only_its_site(spark):
    timestamp = datetime(2024, 1, 2)
    day = date(2024, 1, 1)
    readings_df = create_literal_df(
        spark, [(9, timestamp, 1, day, 8, 0.1, 0.2, 1, 0.3, 0.4, 1)], ROWS_SCHEMA
    )
    messages = [
        (hour - 7, timestamp, 1, day, hour, "b", None, None, None) for hour in (8, 9)
    ]
    archive_df = history._with_origin(readings_df, "archive")
    live_df = history._with_origin(
        create_literal_df(spark, messages, MESSAGES_SCHEMA), "live"
    )

    assert history._to_versions(archive_df).count() == 1
    assert_rows(
        history._get_latest_versions([archive_df, live_df]).drop("pair_id", "hour"),
        [
            ("a", 1, "archive", 0.1, 1, 0.2),
            ("b", 2, "live", None, 0, None),
            ("b", 1, "live", None, 0, None),
        ],
    )
