"""Tests for data quality screening and drift detection on small series with known results."""

from __future__ import annotations

from airgrade.operators.drift import compare_distributions
from airgrade.plans import audits
from airgrade.sources.store import read_published, create_literal_df
from tests.odd_tables import BLOCK_EDGE, HOUR, LOADED
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_reference_sql,
    write_table,
)


def test_screening_detects_anomalies_across_block_boundaries(spark, tmp_path, out_dir):
    co_values = [
        0.1,
        0.2,
        0.9,
        0.2,
        0.8,
        0.2,
        -0.1,
        None,
        *[0.3] * 11,
        *[0.4] * 12,
        *[0.1, 0.2] * 4,
    ]
    rows = [
        (
            100 * shift + n,
            1,
            shift,
            hour.date(),
            hour.hour,
            co,
            0.5,
            1,
            "",
            co,
            None,
            0,
            "",
            LOADED,
        )
        for shift in range(len(co_values))
        for n, co in enumerate(co_values)
        for hour in [BLOCK_EDGE + (n - shift) * HOUR]
    ]
    write_table(tmp_path, "hourly_readings", rows)
    screened_df = audits.screen_and_reband(spark, str(tmp_path), out_dir)
    assert_matches_sql(
        screened_df, str(tmp_path), get_reference_sql(audits.screen_and_reband)
    )

    quarantine_df = read_published(spark, f"{out_dir}/quarantine").filter(
        "site = 'a' AND pair_id = 25"
    )
    assert_rows(
        quarantine_df.groupBy("status", "co").count(),
        [("spike", 0.9, 1), ("negative", -0.1, 1), ("stuck", 0.4, 12)],
    )
    changes_df = screened_df.groupBy("supplied_band", "band").count()
    assert_rows(read_published(spark, f"{out_dir}/band_changes"), changes_df.collect())


def test_drift_is_max_distance_between_cdfs(spark):
    def create_sample_df(**groups):
        rows = [(name, value) for name, values in groups.items() for value in values]
        return create_literal_df(spark, rows, "name string, value double")

    old_df = create_sample_df(
        same=[1, 2], near=[0.10001, 0.10003], far=[-1e308, None], gaps=[None]
    )
    new_df = create_sample_df(same=[1, 1, 2, 2], near=[0.10002, 0.10004], far=[1e308])
    assert_rows(
        compare_distributions({"old": old_df, "new": new_df}, ["name"]),
        [
            ("same", 2, 4, 0.0, 0.0, 0.0),
            ("near", 2, 2, 0.0, 0.0, 0.5),
            ("far", 1, 1, 0.5, 0.0, 1.0),
            ("gaps", 0, 0, 1.0, None, None),
        ],
    )
