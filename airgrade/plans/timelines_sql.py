"""DuckDB SQL reference queries for the jobs in :mod:`airgrade.plans.timelines`."""

from airgrade.plans.shared_sql import (
    HOUR_SPINE,
    SITE_HOURS,
    band,
    latest_messages,
    note,
    trailing_averages,
)

# Gaps-and-islands key: constant across a site's consecutive hours, changes after each gap.
_RUN_GROUP_KEY = "hour_at - to_hours(row_number() OVER (PARTITION BY pair_id, site ORDER BY hour_at))"

ROLLING_8H_AVERAGE = trailing_averages(latest_messages())

HISTORY_FEATURES = f"""
WITH {SITE_HOURS}, matches AS (
    SELECT this.pair_id, this.site, this.hour_at, this.co, past.co AS past_co,
           date_diff('hour', past.hour_at, this.hour_at) AS age
    FROM site_hours this LEFT JOIN site_hours past
      ON past.pair_id = this.pair_id AND past.site = this.site
     AND past.hour_at < this.hour_at AND past.hour_at >= this.hour_at - INTERVAL 24 HOURS
)
SELECT pair_id, site, hour_at, co,
       max(past_co) FILTER (age = 1) AS co_lag_1, max(past_co) FILTER (age = 2) AS co_lag_2,
       max(past_co) FILTER (age = 3) AS co_lag_3, max(past_co) FILTER (age = 24) AS co_lag_24,
       count(past_co)::INTEGER AS n_prev_24, round(avg(past_co), 9) AS mean_prev_24
FROM matches GROUP BY pair_id, site, hour_at, co
"""

EXCEEDANCE_LABELS = f"""
WITH {SITE_HOURS}, matches AS (
    SELECT this.pair_id, this.site, this.hour_at, later.co_8h,
           date_diff('hour', this.hour_at, later.hour_at)::INTEGER AS distance
    FROM site_hours this LEFT JOIN site_hours later
      ON later.pair_id = this.pair_id AND later.site = this.site
     AND later.hour_at > this.hour_at AND later.hour_at <= this.hour_at + INTERVAL 8 HOURS
)
SELECT pair_id, site, hour_at, count(co_8h)::INTEGER AS n_ahead, max(co_8h) AS max_ahead,
       CASE WHEN max(co_8h) > 0.6 THEN 1 WHEN count(co_8h) = 8 THEN 0 END AS will_exceed,
       min(distance) FILTER (co_8h > 0.6) AS hours_to_exceed
FROM matches GROUP BY pair_id, site, hour_at
"""

AUDIT_SUPPLIED_8H = f"""
WITH {SITE_HOURS}, compared AS (
    SELECT pair_id, site, hour_at, site_hours.co_8h AS supplied, means.co_8h AS computed, n_hours
    FROM site_hours
    JOIN ({trailing_averages("FROM site_hours")}) means USING (pair_id, site, hour_at)
)
SELECT *, CASE WHEN supplied IS NULL AND computed IS NOT NULL THEN 'missing'
               WHEN computed IS NULL AND supplied IS NOT NULL THEN 'unsupported'
               WHEN round(abs(supplied - computed), 9) > 0.01 THEN 'differs' END AS finding
FROM compared WHERE finding IS NOT NULL
"""

OUTAGE_SPELLS = f"""
WITH {SITE_HOURS}, {HOUR_SPINE}, out_hours AS (
    SELECT *, {note("note")} AS remark, {_RUN_GROUP_KEY} AS run
    FROM every_hour WHERE co IS NULL
)
SELECT pair_id, site, min(hour_at) AS start_at, max(hour_at) AS end_at,
       count(*)::INTEGER AS n_hours, (count(*) - count(obs_date))::INTEGER AS n_absent,
       arg_min(remark, hour_at) FILTER (remark <> '') AS first_note
FROM out_hours GROUP BY pair_id, site, run
"""

EXCEEDANCE_EPISODES = f"""
WITH {SITE_HOURS}, high_hours AS (
    SELECT *, {_RUN_GROUP_KEY} AS run
    FROM site_hours WHERE co_8h > 0.6
)
SELECT pair_id, site, min(hour_at) AS start_at, max(hour_at) AS end_at,
       count(*)::INTEGER AS n_hours, max(co_8h) AS peak,
       first(hour_at ORDER BY co_8h DESC, hour_at) AS peak_at
FROM high_hours GROUP BY pair_id, site, run
"""

STUCK_SENSOR_SPELLS = f"""
WITH {SITE_HOURS}, measured AS (
    SELECT *, hour_at - to_hours(
        row_number() OVER (PARTITION BY pair_id, site, co ORDER BY hour_at)) AS run
    FROM site_hours WHERE co IS NOT NULL
)
SELECT pair_id, site, min(hour_at) AS start_at, max(hour_at) AS end_at,
       count(*)::INTEGER AS n_hours, co
FROM measured GROUP BY pair_id, site, co, run HAVING count(*) >= 12
"""

BAND_TRANSITIONS = f"""
WITH {SITE_HOURS}, banded AS (
    SELECT pair_id, site, hour_at, {band("co_8h")} AS band FROM site_hours WHERE co_8h IS NOT NULL
), counts AS (
    SELECT lead_hours, this.band AS from_band, later.band AS to_band, count(*) AS n
    FROM (SELECT *, unnest([1, 8, 24]) AS lead_hours FROM banded) this JOIN banded later
      ON later.pair_id = this.pair_id AND later.site = this.site
     AND later.hour_at = this.hour_at + to_hours(lead_hours)
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY lead_hours, from_band) AS share FROM counts
"""
