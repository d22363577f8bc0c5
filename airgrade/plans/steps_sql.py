"""DuckDB reference queries for the jobs in :mod:`airgrade.plans.steps`."""

from airgrade.plans.shared_sql import (
    DEDUPLICATED_LOG,
    EXPORT_LINES,
    band,
    note,
    parse_number,
    weighted_metrics,
)

_MEASURES = "co_a, co_8h_a, co_b, co_8h_b"
_DATE_TOKEN = "regexp_extract(text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')"


def _conversion_query(fields: str, result_expr: str) -> str:
    return f"""
    SELECT field, text, {result_expr} AS result, count(*) AS n
    FROM staged_rows UNPIVOT INCLUDE NULLS (text FOR field IN ({fields}))
    GROUP BY field, text"""


def _metric_query(split: str, metric_expr: str) -> str:
    return f"""
    WITH {DEDUPLICATED_LOG}, scored AS (SELECT * FROM log WHERE split = '{split}')
    SELECT run_id, site, n, {metric_expr} AS value FROM ({weighted_metrics("scored", "run_id, site")})"""


SCAN_LINES = f"WITH {EXPORT_LINES} SELECT file_id, network_id, pair_id, line FROM lines"
SLICE_LINES = f"WITH {EXPORT_LINES} SELECT file_id, line_no, line FROM fields"
PARSE_CSV_LINES = f"""
WITH {EXPORT_LINES} SELECT file_id, n_fields::INTEGER AS n_fields, count(*) AS n
FROM fields GROUP BY ALL
"""

EXTRACT_DATE_TOKEN = _conversion_query("obs_date", _DATE_TOKEN)
PARSE_DATE = _conversion_query(
    "obs_date", f"try_strptime({_DATE_TOKEN}, '%d/%m/%Y')::DATE"
)
DATE_PARTS = f"""
SELECT *, day(result)::INTEGER AS day, month(result)::INTEGER AS month,
       year(result)::INTEGER AS year
FROM ({PARSE_DATE})
"""
SCRUB_TEXT = _conversion_query(
    "note_a, note_b", f"CASE WHEN text IS NOT NULL THEN {note('text')} END"
)
NULL_TO_EMPTY = _conversion_query("note_a, note_b", note("text"))
SENTINEL_TO_NULL = _conversion_query(_MEASURES, "nullif(text, '#DIV/0!')")
TO_MEASURE = _conversion_query(_MEASURES, parse_number("text"))
TO_CODE = _conversion_query(
    "flag_a, flag_b", f"TRY_CAST(trunc({parse_number('text')}) AS INTEGER)"
)

FILL_CONSTANT = """
SELECT row_id, coalesce(flag_a, 0) AS flag_a, coalesce(flag_b, 0) AS flag_b FROM hourly_readings
"""
STRATUM_COUNTS = f"""
SELECT {band("co_8h_a")} || '_' || {band("co_8h_b")} AS stratum, count(*) AS n
FROM hourly_readings GROUP BY ALL
"""
DROP_NULL_STRATA = f"SELECT * FROM ({STRATUM_COUNTS}) WHERE stratum IS NOT NULL"

ACCURACY = _metric_query("holdout", "accuracy")
WEIGHTED_PRECISION = _metric_query("holdout", "weighted_precision")
WEIGHTED_RECALL = _metric_query("holdout", "accuracy")
WEIGHTED_F1 = _metric_query("holdout", "f1")
TRAINING_ACCURACY = _metric_query("train", "accuracy")
TRAINING_ERROR = _metric_query("train", "1 - accuracy")
