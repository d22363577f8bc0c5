"""DuckDB reference query for the job in :mod:`airgrade.streaming.intake`."""

from airgrade.plans.exports_sql import INGEST_EXPORTS
from airgrade.plans.shared_sql import band

STREAM_EXPORT_FILES = f"""
SELECT file_id, line_no, pair_id, obs_date, obs_time,
       {band("co_8h_a")} AS band_a, {band("co_8h_b")} AS band_b
FROM ({INGEST_EXPORTS})
"""
