"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`airgrade.plans.bands`."""

from airgrade.plans.shared_sql import FILLED_BANDS, band, band_name

_VALUES = """
site_values AS (
    SELECT network_id, 'a' AS site, co_8h_a AS value FROM hourly_readings WHERE isfinite(co_8h_a)
    UNION ALL
    SELECT network_id, 'b', co_8h_b FROM hourly_readings WHERE isfinite(co_8h_b)
)"""

LABEL_RISK_BANDS = f"""
SELECT row_id, {band("co_8h_a")} AS band_a, {band_name("band_a")} AS band_name_a,
       {band("co_8h_b")} AS band_b, {band_name("band_b")} AS band_name_b,
       band_a || '_' || band_b AS stratum
FROM hourly_readings
"""

CLASS_DISTRIBUTION = f"""
WITH {FILLED_BANDS}
SELECT site, band, {band_name("band")} AS band_name, count(*) AS n,
       count(*) FILTER (is_gap) AS n_filled,
       count(*) / (SELECT count(*) FROM hourly_readings) AS share
FROM filled_bands GROUP BY site, band
"""

BAND_REVISIONS = f"""
WITH histories AS (
    SELECT site, list({band("value")} ORDER BY loaded_at, row_id) AS bands
    FROM (SELECT *, unnest(['a', 'b']) AS site, unnest([co_8h_a, co_8h_b]) AS value
          FROM hourly_readings WHERE obs_date IS NOT NULL AND obs_time BETWEEN 0 AND 23)
    GROUP BY pair_id, obs_date, obs_time, site
)
SELECT site, bands[1] AS first_band, bands[-1] AS last_band, count(*) AS n
FROM histories WHERE len(bands) > 1 GROUP BY ALL
"""

BANDS_BY_NETWORK_EDGES = f"""
WITH {_VALUES}, own_edges AS (
    SELECT DISTINCT * FROM (SELECT network_id, unnest(band_edges) AS edge FROM networks)
    WHERE isfinite(edge)
), edges AS (
    SELECT * FROM own_edges
    UNION
    SELECT network_id, unnest([0.2, 0.4, 0.6]::DOUBLE[])
    FROM site_values ANTI JOIN own_edges USING (network_id)
), banded AS (
    SELECT network_id, site, value, n, (count(*) FILTER (edge < value))::INTEGER AS band,
           max(edge) FILTER (edge < value) AS lower_edge,
           min(edge) FILTER (edge >= value) AS upper_edge
    FROM (SELECT *, count(*) AS n FROM site_values GROUP BY ALL) JOIN edges USING (network_id)
    GROUP BY network_id, site, value, n
)
SELECT network_id, site, band, lower_edge, upper_edge, sum(n)::BIGINT AS n FROM banded GROUP BY ALL
"""

REFINE_BAND_EDGES = f"""
WITH RECURSIVE {_VALUES}, steps AS (
    SELECT DISTINCT network_id, 0 AS step, [0.1, 0.3, 0.5, 0.7]::DOUBLE[] AS centres,
           []::DOUBLE[] AS edges, []::BIGINT[] AS sizes
    FROM site_values
    UNION ALL
    SELECT network_id, step + 1,
           [coalesce(avg(value) FILTER (band = 0), centres[1]),
            coalesce(avg(value) FILTER (band = 1), centres[2]),
            coalesce(avg(value) FILTER (band = 2), centres[3]),
            coalesce(avg(value) FILTER (band = 3), centres[4])],
           midpoints,
           [count(*) FILTER (band = 0), count(*) FILTER (band = 1),
            count(*) FILTER (band = 2), count(*) FILTER (band = 3)]
    FROM (
        SELECT *, len(list_filter(midpoints, lambda edge: edge < value)) AS band
        FROM (
            SELECT *, list_transform(
                [1, 2, 3], lambda i: round(round((centres[i] + centres[i + 1]) * 5e11) / 1e3) / 1e9
            ) AS midpoints
            FROM steps WHERE step < 20
        ) JOIN site_values USING (network_id))
    GROUP BY network_id, step, centres, midpoints
)
SELECT network_id, unnest([0, 1, 2, 3]) AS band, unnest(edges) AS upper_edge,
       unnest(sizes) AS n, unnest(centres) AS centre
FROM steps WHERE step = 20
"""
