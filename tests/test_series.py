"""Tests that windows and consecutive runs are independent of time series block boundaries."""

from __future__ import annotations

import pytest

from airgrade.operators import series
from airgrade.plans import model_reports, timelines
from tests.support import assert_matches_sql, assert_rows, get_reference_sql

BLOCKWISE_JOBS = [
    timelines.rolling_8h_average,
    timelines.history_features,
    timelines.exceedance_labels,
    timelines.audit_supplied_8h,
    timelines.outage_spells,
    timelines.exceedance_episodes,
    timelines.stuck_sensor_spells,
    timelines.band_transitions,
    model_reports.baseline_accuracy,
]


@pytest.mark.parametrize("block_hours", [1, 7])
@pytest.mark.parametrize("job", BLOCKWISE_JOBS)
def test_results_are_independent_of_block_size(
    spark, odd_dir, monkeypatch, job, block_hours
):
    monkeypatch.setattr(series, "BLOCK_HOURS", block_hours)
    assert_matches_sql(job(spark, odd_dir), odd_dir, get_reference_sql(job))


def test_missing_hours_do_not_extend_rolling_window(spark):
    readings = [(0, 0.2), (1, 0.2), (7, 0.2), (8, 0.5), (9, None), (30, 0.9)]
    hourly_df = spark.createDataFrame(
        [(1, "a", *reading) for reading in readings],
        "pair_id long, site string, hour long, co double",
    )
    assert_rows(
        series.rolling_average(hourly_df, min_count=2).select(
            "hour", "n_hours", "co_8h"
        ),
        [
            (0, 1, None),
            (1, 2, 0.2),
            (7, 3, 0.2),
            (8, 3, 0.3),
            (9, 2, 0.35),
            (30, 1, None),
        ],
    )
