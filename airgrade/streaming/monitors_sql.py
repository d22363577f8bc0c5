"""DuckDB reference queries for the jobs in :mod:`airgrade.streaming.monitors`."""

from airgrade.plans.shared_sql import DEDUPLICATED_LOG, FILLED_BANDS, weighted_metrics

STREAM_BAND_COUNTS = f"""
WITH {FILLED_BANDS}
SELECT network_id, site, band, count(*) AS n, count(*) FILTER (is_gap) AS n_filled
FROM filled_bands GROUP BY network_id, site, band
"""

STREAM_MODEL_METRICS = f"""
WITH {DEDUPLICATED_LOG}, holdout AS (SELECT * FROM log WHERE split = 'holdout')
SELECT run_id, site, obs_date, n, accuracy, f1
FROM ({weighted_metrics("holdout", "run_id, site, obs_date")})
"""
