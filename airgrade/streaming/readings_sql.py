"""DuckDB reference queries for the jobs in :mod:`airgrade.streaming.readings`."""

from airgrade.plans.shared_sql import latest_messages, note

STREAM_UPSERT_READINGS = f"""
SELECT pair_id, site, hour_at, message_id, co, coalesce(flag, 0) AS flag, {note("note")} AS note,
       arrived_at
FROM ({latest_messages()})
"""

STREAM_PAIR_SITES = f"""
WITH a AS ({latest_messages("site = 'a'")}), b AS ({latest_messages("site = 'b'")})
SELECT pair_id, hour_at::DATE AS obs_date, hour(hour_at)::INTEGER AS obs_time,
       a.co AS co_a, a.flag AS flag_a, b.co AS co_b, b.flag AS flag_b,
       if(a.site IS NULL OR b.site IS NULL, 1, 2) AS n_sites
FROM a FULL JOIN b USING (pair_id, hour_at)
"""
