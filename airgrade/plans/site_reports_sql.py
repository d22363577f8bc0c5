"""DuckDB reference queries for the jobs in :mod:`airgrade.plans.site_reports`."""

from airgrade.plans.shared_sql import HOUR_SPINE, SITE_HOURS, band

SITE_MONTH_COMPLETENESS = f"""
WITH {SITE_HOURS}, {HOUR_SPINE}
SELECT pair_id, site, date_trunc('month', hour_at)::DATE AS month_start,
       count(*)::INTEGER AS hours_expected, count(obs_date)::INTEGER AS hours_delivered,
       count(co)::INTEGER AS hours_measured,
       (count(co) FILTER (flag = 1))::INTEGER AS hours_approved, count(co) / count(*) AS capture
FROM every_hour GROUP BY pair_id, site, month_start
"""

PAIR_AGREEMENT = f"""
WITH {SITE_HOURS}, readings AS (
    SELECT pair_id, count(*) AS n,
           CASE WHEN count(DISTINCT co_a) > 1 AND count(DISTINCT co_b) > 1
                THEN round(corr(co_a, co_b), 9) END AS correlation
    FROM hours WHERE isfinite(co_a) AND isfinite(co_b) GROUP BY pair_id
), bands AS (
    SELECT pair_id, count(same) AS n_banded, avg(same::INTEGER) AS same_band_share
    FROM (SELECT pair_id, {band("co_8h_a")} = {band("co_8h_b")} AS same FROM hours)
    GROUP BY pair_id
)
SELECT pair_id, coalesce(n, 0) AS n_readings, correlation, n_banded, same_band_share
FROM bands LEFT JOIN readings USING (pair_id)
"""

HOUR_OF_DAY_PROFILE = f"""
WITH {SITE_HOURS}
SELECT coalesce(nullif(lower(trim(if(site = 'a', setting_a, setting_b), ' ')), ''), 'unknown')
           AS setting,
       obs_time, count(co) AS n_readings, avg(co) AS mean_co, count(co_8h) AS n_banded,
       avg((co_8h > 0.6)::INTEGER) AS very_high_share
FROM site_hours LEFT JOIN site_pairs USING (pair_id)
GROUP BY setting, obs_time
"""

WORST_SITES_PER_NETWORK = f"""
WITH {SITE_HOURS}, sites AS (
    SELECT pair_id, site, count(*) FILTER (co_8h > 0.6) AS very_high_hours,
           count(co_8h) AS banded_hours
    FROM site_hours GROUP BY pair_id, site
)
SELECT network_id,
       row_number() OVER (
           PARTITION BY network_id ORDER BY very_high_hours DESC, pair_id, site)::INTEGER AS place,
       network_name, pair_id, site, if(site = 'a', name_a, name_b) AS site_name,
       very_high_hours, banded_hours
FROM sites JOIN site_pairs USING (pair_id) LEFT JOIN networks USING (network_id)
WHERE very_high_hours > 0
QUALIFY place <= 3
"""
