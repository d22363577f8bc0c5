"""DuckDB SQL equivalents of the jobs in :mod:`airgrade.plans.loading`."""

from airgrade.plans.shared_sql import (
    EXPORT_LINES,
    SITE_HOURS,
    READING_FIELDS,
    band,
    band_name,
    select_cleaned,
    parse_number,
)

INGEST_EXPORTS_RESUMABLE = f"""
WITH {EXPORT_LINES}, files AS (
    SELECT file_id, content IS NOT NULL AND 1 < row_number() OVER (
        PARTITION BY pair_id, content ORDER BY received_at, file_id) AS is_repeat
    FROM export_files
), totals AS (
    SELECT file_id, count(*) AS n_lines FROM lines GROUP BY ALL
), outcomes AS (
    SELECT file_id, count(*) - count(reason) AS n_good, count(reason) AS n_bad
    FROM checked JOIN files USING (file_id) WHERE NOT is_repeat GROUP BY ALL
)
SELECT file_id, CASE WHEN is_repeat THEN 'repeat' ELSE 'loaded' END AS status,
       coalesce(n_lines, 0) AS lines_total, coalesce(n_good, 0) AS rows_loaded,
       coalesce(n_bad, 0) AS lines_rejected
FROM files LEFT JOIN totals USING (file_id) LEFT JOIN outcomes USING (file_id)
"""

CLEAN_STAGED_ROWS = f"""
SELECT staged_id, {READING_FIELDS}, day(obs_date)::INTEGER AS day,
       month(obs_date)::INTEGER AS month, year(obs_date)::INTEGER AS year
FROM ({select_cleaned("staged_rows")})
"""

JUNK_TOKEN_CENSUS = f"""
SELECT field, trim(text, ' ') AS token, count(*) AS n, count(DISTINCT pair_id) AS n_pairs,
       min(received_at) AS first_received_at
FROM staged_rows UNPIVOT (text FOR field IN (co_a, co_8h_a, flag_a, co_b, co_8h_b, flag_b))
WHERE token <> '' AND {parse_number("text")} IS NULL
GROUP BY field, token
"""

MERGE_STAGED_ROWS = f"""
WITH {SITE_HOURS}, candidates AS (
    SELECT * FROM ({select_cleaned("staged_rows")})
    WHERE obs_date IS NOT NULL AND obs_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pair_id, obs_date, obs_time ORDER BY received_at DESC, staged_id DESC) = 1
), winners AS (
    SELECT candidates.*, CASE WHEN loaded_at IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM candidates LEFT JOIN hours USING (pair_id, obs_date, obs_time)
    WHERE loaded_at IS NULL OR received_at >= loaded_at
)
SELECT pair_id, {READING_FIELDS}, action, staged_id AS source_id, received_at AS version_at
FROM winners
UNION ALL
SELECT pair_id, {READING_FIELDS}, 'kept', row_id, loaded_at
FROM hours ANTI JOIN winners USING (pair_id, obs_date, obs_time)
"""

DAILY_PEAK_BANDS = f"""
WITH {SITE_HOURS}, days AS (
    SELECT pair_id, site, obs_date, count(co_8h)::INTEGER AS n_hours, max(co_8h) AS peak,
           first(obs_time ORDER BY co_8h DESC, obs_time) FILTER (co_8h IS NOT NULL) AS peak_hour
    FROM site_hours GROUP BY ALL
)
SELECT *, {band("peak")} AS band, {band_name("band")} AS band_name FROM days
"""
