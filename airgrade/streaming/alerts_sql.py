"""DuckDB reference query for the job in :mod:`airgrade.streaming.alerts`."""

from airgrade.streaming.averages_sql import STREAM_8H_BANDS

STREAM_EXCEEDANCE_ALERTS = f"""
SELECT pair_id, site, hour_at, if(co_8h > 0.6, 'raised', 'cleared') AS alert, co_8h
FROM ({STREAM_8H_BANDS})
WHERE co_8h IS NOT NULL
QUALIFY (co_8h > 0.6)
    <> lag(co_8h > 0.6, 1, false) OVER (PARTITION BY pair_id, site ORDER BY hour_at)
"""
