"""DuckDB SQL equivalents of the jobs in :mod:`airgrade.plans.exports`."""

from airgrade.plans.shared_sql import (
    DECIMAL_PATTERN,
    EXPORT_LINES,
    READING_FIELDS,
    band,
    band_name,
    fill_with_mean,
)

NUMBER_EXPORT_LINES = f"WITH {EXPORT_LINES} SELECT file_id, line_no, line FROM lines"

SPLIT_EXPORT_FIELDS = f"""
WITH {EXPORT_LINES}
SELECT file_id, line_no, {READING_FIELDS} FROM fields WHERE n_fields = 10
"""

INFER_EXPORT_TYPES = f"""
WITH cells AS (
    SELECT file_id, field, nullif(trim(text, ' '), '') AS text
    FROM ({SPLIT_EXPORT_FIELDS}) UNPIVOT INCLUDE NULLS (text FOR field IN ({READING_FIELDS}))
), fits AS (
    SELECT file_id, field, count(text) AS n_values,
           bool_and(regexp_full_match(text, '[+-]?[0-9]+')) AS all_whole,
           count(TRY_CAST(text AS INTEGER)) AS n_int, count(TRY_CAST(text AS BIGINT)) AS n_bigint,
           bool_and(regexp_full_match(text, '{DECIMAL_PATTERN}|NaN|Infinity')) AS all_numbers
    FROM cells GROUP BY ALL
)
SELECT file_id, field,
       CASE WHEN all_whole AND n_int = n_values THEN 'int'
            WHEN all_whole AND n_bigint = n_values THEN 'bigint'
            WHEN all_numbers THEN 'double' ELSE 'string' END AS inferred_type,
       n_values
FROM fits
"""

INGEST_EXPORTS = f"""
WITH {EXPORT_LINES}
SELECT file_id, line_no, network_id, pair_id, {READING_FIELDS} FROM checked WHERE reason IS NULL
"""

QUARANTINE_EXPORT_LINES = f"""
WITH {EXPORT_LINES}
SELECT file_id, line_no, reason, line FROM checked WHERE reason IS NOT NULL
"""

EXPORTS_TO_LABELLED_TABLE = f"""
WITH complete AS (
    SELECT file_id, line_no, pair_id, obs_date, obs_time,
           {fill_with_mean("co_a")} AS co_a, {fill_with_mean("co_8h_a")} AS co_8h_a,
           coalesce(flag_a, 0) AS flag_a, note_a,
           {fill_with_mean("co_b")} AS co_b, {fill_with_mean("co_8h_b")} AS co_8h_b,
           coalesce(flag_b, 0) AS flag_b, note_b
    FROM ({INGEST_EXPORTS})
)
SELECT *, day(obs_date)::INTEGER AS day, month(obs_date)::INTEGER AS month,
       year(obs_date)::INTEGER AS year, {band("co_8h_a")} AS band_a, {band("co_8h_b")} AS band_b,
       band_a || '_' || band_b AS stratum
FROM complete
"""

EXPORTS_TO_BAND_COUNTS = f"""
WITH labelled AS ({EXPORTS_TO_LABELLED_TABLE})
SELECT site, band, {band_name("band")} AS band_name, count(*) AS n
FROM (SELECT 'a' AS site, band_a AS band FROM labelled UNION ALL SELECT 'b', band_b FROM labelled)
WHERE band IS NOT NULL
GROUP BY site, band
"""
