"""DuckDB SQL equivalent of the job in :mod:`airgrade.plans.history`."""

from airgrade.plans.exports_sql import INGEST_EXPORTS
from airgrade.plans.shared_sql import (
    READING_FIELDS,
    band,
    select_cleaned,
    finite_or_null,
)

CONSOLIDATE_SITE_HISTORY = f"""
WITH side_by_side AS (
    SELECT 1 AS rank, received_at AS sent, file_id AS id, line_no, pair_id, {READING_FIELDS}
    FROM ({INGEST_EXPORTS}) JOIN export_files USING (file_id, pair_id)
    UNION ALL SELECT 2, loaded_at, row_id, 0, pair_id, {READING_FIELDS} FROM hourly_readings
    UNION ALL SELECT 3, received_at, staged_id, 0, pair_id, {READING_FIELDS}
    FROM ({select_cleaned("staged_rows")})
), versions AS (
    SELECT rank, sent, id, line_no, pair_id, unnest(['a', 'b']) AS site,
           obs_date + to_hours(obs_time) AS hour_at, unnest([co_a, co_b]) AS co,
           unnest([co_8h_a, co_8h_b]) AS given, unnest([flag_a, flag_b]) AS flag
    FROM side_by_side WHERE obs_date IS NOT NULL AND obs_time BETWEEN 0 AND 23
    UNION ALL
    SELECT DISTINCT ON (message_id) 4, arrived_at, message_id, 0, pair_id, site,
           date_trunc('hour', observed_at), co, NULL, flag
    FROM live_readings WHERE observed_at IS NOT NULL AND site IN ('a', 'b')
), winners AS (
    SELECT * REPLACE ({finite_or_null("co")} AS co, {finite_or_null("given")} AS given),
           count(*) OVER (PARTITION BY pair_id, site, hour_at) AS n_versions
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY pair_id, site, hour_at
                               ORDER BY sent DESC, rank DESC, id DESC, line_no DESC) = 1
)
SELECT *, {band("co_8h")} AS band
FROM (
    SELECT pair_id, site, hour_at, n_versions,
           ['export', 'archive', 'staged', 'live'][rank] AS source,
           co, coalesce(flag, 0) AS flag, given IS NOT NULL AS supplied,
           coalesce(given, round(avg(co) OVER (
               PARTITION BY pair_id, site ORDER BY hour_at
               RANGE BETWEEN INTERVAL 7 HOURS PRECEDING AND CURRENT ROW), 9)) AS co_8h
    FROM winners)
"""
