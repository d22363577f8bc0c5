"""DuckDB reference queries for the jobs in :mod:`airgrade.plans.audits`."""

from airgrade.plans.shared_sql import (
    SITE_HOURS,
    band,
    select_cleaned,
    export_lines,
    finite_or_null,
)
from airgrade.plans.timelines_sql import STUCK_SENSOR_SPELLS

AUDIT_EXPORT_RANGE = f"""
WITH {export_lines("true")}, placed AS (
    SELECT file_id, line_no, pair_id, line_no BETWEEN 15 AND 3646 AS inside,
           CASE WHEN reason IS NULL THEN obs_date + to_hours(obs_time) END AS hour_at
    FROM checked
), judged AS (
    SELECT *, CASE WHEN NOT inside THEN hour_at END AS cut_at,
           bool_or(inside) OVER (PARTITION BY pair_id, hour_at) AS is_loaded
    FROM placed
)
SELECT file_id, count(*) FILTER (line_no < 15) AS n_before, count(*) FILTER (inside) AS n_inside,
       count(*) FILTER (line_no > 3646) AS n_after, count(cut_at) AS n_cut_off,
       min(cut_at) AS first_cut_at, max(cut_at) AS last_cut_at,
       count(DISTINCT cut_at) FILTER (NOT is_loaded) AS n_lost_hours
FROM export_files LEFT JOIN judged USING (file_id)
GROUP BY file_id
"""

SCREEN_AND_REBAND = f"""
WITH {SITE_HOURS}, screened AS (
    SELECT h.pair_id, h.site, h.hour_at, h.co, {band("h.co_8h")} AS supplied_band,
           CASE WHEN h.co IS NULL THEN 'missing'
                WHEN h.flag IS DISTINCT FROM 1 THEN 'unapproved'
                WHEN h.co < 0 THEN 'negative'
                WHEN spell.co IS NOT NULL THEN 'stuck'
                WHEN h.co > 0.6 AND h.co > 4 * earlier.co AND h.co > 4 * later.co THEN 'spike'
                ELSE 'valid' END AS status
    FROM site_hours h
    LEFT JOIN ({STUCK_SENSOR_SPELLS}) spell ON spell.pair_id = h.pair_id AND spell.site = h.site
        AND h.hour_at BETWEEN spell.start_at AND spell.end_at
    LEFT JOIN site_hours earlier ON earlier.pair_id = h.pair_id AND earlier.site = h.site
        AND earlier.hour_at = h.hour_at - INTERVAL 1 HOUR
    LEFT JOIN site_hours later ON later.pair_id = h.pair_id AND later.site = h.site
        AND later.hour_at = h.hour_at + INTERVAL 1 HOUR
), rebuilt AS (
    SELECT *, (count(*) FILTER (status = 'valid') OVER eight)::INTEGER AS n_valid,
           round(avg(co) FILTER (status = 'valid') OVER eight, 9) AS mean
    FROM screened
    WINDOW eight AS (PARTITION BY pair_id, site ORDER BY hour_at
                     RANGE BETWEEN INTERVAL 7 HOURS PRECEDING AND CURRENT ROW)
)
SELECT pair_id, site, hour_at, status, n_valid, if(n_valid >= 6, mean, NULL) AS co_8h,
       {band("co_8h")} AS band, supplied_band
FROM rebuilt
"""

_MEASURES = "co_a, co_8h_a, co_b, co_8h_b"

INPUT_DRIFT_REPORT = f"""
WITH cells AS (
    SELECT network_id, measure, archived, {finite_or_null("value")} AS x
    FROM (SELECT network_id, true AS archived, {_MEASURES} FROM hourly_readings
          UNION ALL SELECT network_id, false, {_MEASURES} FROM ({select_cleaned("staged_rows")}))
    UNPIVOT INCLUDE NULLS (value FOR measure IN ({_MEASURES}))
), shares AS (
    SELECT *,
           count(x) FILTER (archived) OVER so_far
               / nullif(count(x) FILTER (archived) OVER whole, 0)
           - count(x) FILTER (NOT archived) OVER so_far
               / nullif(count(x) FILTER (NOT archived) OVER whole, 0) AS difference
    FROM cells
    WINDOW whole AS (PARTITION BY network_id, measure),
           so_far AS (PARTITION BY network_id, measure ORDER BY x)
)
SELECT network_id, measure,
       count(x) FILTER (archived) AS n_archive, count(x) FILTER (NOT archived) AS n_staged,
       avg((x IS NULL)::INTEGER) FILTER (archived) AS archive_gap_share,
       avg((x IS NULL)::INTEGER) FILTER (NOT archived) AS staged_gap_share,
       round(max(abs(difference)), 9) AS distance
FROM shares GROUP BY network_id, measure
"""
