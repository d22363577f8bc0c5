"""DuckDB reference queries for the exactly reproducible jobs in :mod:`airgrade.plans.splits`."""

from airgrade.plans.shared_sql import (
    IS_TRAINING_ROW,
    READING_FIELDS,
    band,
    fill_with_mean,
)

STRATUM_FRACTIONS = f"""
WITH counts AS (
    SELECT {band("a")} || '_' || {band("b")} AS stratum, count(*) AS n
    FROM (SELECT {fill_with_mean("co_8h_a")} AS a, {fill_with_mean("co_8h_b")} AS b FROM hourly_readings)
    WHERE stratum IS NOT NULL
    GROUP BY ALL
)
SELECT *, n * fraction AS expected_train
FROM (SELECT stratum, n, 0.8::DOUBLE * n / sum(n) OVER () AS fraction FROM counts)
"""

HOLDOUT_EXCEPT = f"""
SELECT pair_id, {READING_FIELDS} FROM hourly_readings
EXCEPT
SELECT pair_id, {READING_FIELDS} FROM hourly_readings WHERE {IS_TRAINING_ROW}
"""

SPLIT_BY_TIME = """
WITH timed AS (
    SELECT row_id,
           obs_date + to_hours(CASE WHEN obs_time BETWEEN 0 AND 23 THEN obs_time END) AS hour_at
    FROM hourly_readings
), cutoff AS (
    SELECT min(hour_at) AS moment
    FROM (SELECT hour_at FROM timed WHERE hour_at IS NOT NULL
          QUALIFY 5 * count(*) OVER (ORDER BY hour_at) >= 4 * count(*) OVER ())
)
SELECT row_id, hour_at,
       CASE WHEN hour_at IS NULL THEN 'unusable'
            WHEN hour_at <= (SELECT moment FROM cutoff) THEN 'train'
            WHEN hour_at <= (SELECT moment + INTERVAL 7 HOURS FROM cutoff) THEN 'buffer'
            ELSE 'holdout' END AS split
FROM timed
"""
