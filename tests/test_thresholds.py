"""Tests for approximate quantile and count accuracy, and both band edge refinement paths."""

from __future__ import annotations

import pytest

from airgrade.layout import AVERAGES
from airgrade.operators.thresholds import finite_values, fit_kmeans_edges
from airgrade.plans import bands, bands_sql
from airgrade.sources.tables import read_table
from tests.support import assert_matches_sql, run_query

SITE_VALUES_SQL = """
    (SELECT *, unnest(['a', 'b']) AS site, unnest([co_a, co_b]) AS co,
            unnest([co_8h_a, co_8h_b]) AS co_8h FROM hourly_readings)"""


@pytest.fixture(params=["odd_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, probability, error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (probability + error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - error) * len(values) - 1
    )


def test_approx_band_edges_are_quartiles_with_exact_counts(spark, data_dir):
    per_site_sql = f"""
        SELECT coalesce(site, 'both'), list(co_8h) FROM {SITE_VALUES_SQL} WHERE isfinite(co_8h)
        GROUP BY ROLLUP (site) HAVING count(*) > 0"""
    values_by_site = dict(run_query(data_dir, per_site_sql))
    rows = bands.approx_band_edges(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (s, p) for s in sorted(values_by_site) for p in (25, 50, 75)
    ]
    for site, pct, n, edge, n_at_or_below in rows:
        assert n == len(values_by_site[site])
        assert n_at_or_below == sum(value <= edge for value in values_by_site[site])
        assert_near_quantile(edge, values_by_site[site], pct / 100, error=0.001)


def test_approx_reading_percentiles_are_within_tolerance(spark, data_dir):
    per_month_sql = f"""
        SELECT network_id, date_trunc('month', obs_date)::DATE, list(co) FROM {SITE_VALUES_SQL}
        WHERE isfinite(co) AND obs_date IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    rows = sorted(bands.approx_reading_percentiles(spark, data_dir).collect())
    for row, (network_id, month, values) in zip(
        rows, run_query(data_dir, per_month_sql), strict=True
    ):
        assert (*row[:3], row.max_co) == (network_id, month, len(values), max(values))
        for pct in (50, 95, 99):
            assert_near_quantile(row[f"p{pct}"], values, pct / 100, error=0.002)


def test_approx_exceedance_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts_sql = f"""
        SELECT network_id, count(*), count(DISTINCT (pair_id, site)),
               count(DISTINCT (pair_id, site, obs_date)),
               count(DISTINCT (pair_id, site, obs_date, obs_time))
        FROM {SITE_VALUES_SQL}
        WHERE isfinite(co_8h) AND co_8h > 0.6 AND obs_date IS NOT NULL AND obs_time BETWEEN 0 AND 23
        GROUP BY ALL ORDER BY ALL"""
    rows = sorted(bands.approx_exceedance_reach(spark, data_dir).collect())
    for row, expected in zip(rows, run_query(data_dir, exact_counts_sql), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.03)


@pytest.mark.parametrize("max_values_in_task", [0, 100])
def test_kmeans_edges_match_reference_for_large_and_small_networks(
    spark, odd_dir, max_values_in_task
):
    values_df = finite_values(
        read_table(spark, odd_dir, "hourly_readings"), AVERAGES, "network_id"
    )
    edges_df = fit_kmeans_edges(
        values_df, "network_id", max_values_in_task=max_values_in_task
    )
    assert_matches_sql(edges_df, odd_dir, bands_sql.REFINE_BAND_EDGES)
