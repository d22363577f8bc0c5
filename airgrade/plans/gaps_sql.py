"""DuckDB SQL equivalents of the jobs in :mod:`airgrade.plans.gaps`."""

from airgrade.plans.shared_sql import IS_TRAINING_ROW, fill_with_mean, finite_or_null

_MEASURES = ("co_a", "co_8h_a", "co_b", "co_8h_b")
_MISSING_COUNT = " + ".join(
    f"({finite_or_null(name)} IS NULL)::INTEGER" for name in _MEASURES
)


def _imputed_measures(window_clause: str) -> str:
    return ", ".join(
        f"{fill_with_mean(name, window_clause)} AS {name}" for name in _MEASURES
    )


def _regression_step(step: int) -> str:
    """Build a CTE that refits one site on the previous step and re-imputes its missing values."""
    site, partner = ("a", "b") if step % 2 else ("b", "a")
    y, x = f"co_{site}", f"co_{partner}"
    observed_window = f"FILTER (NOT gap_{site}) OVER (PARTITION BY pair_id)"
    return f"""
    step_{step} AS (
        SELECT * REPLACE (CASE WHEN NOT gap_{site} THEN {y} ELSE avg({y}) {observed_window} +
            CASE WHEN var_pop({x}) {observed_window} >= 1e-12
                 THEN regr_slope({y}, {x}) {observed_window} * ({x} - avg({x}) {observed_window}) ELSE 0 END
            END AS {y})
        FROM step_{step - 1})"""


COLUMN_MEANS = f"""
WITH cells AS (
    SELECT network_id, measure, {finite_or_null("value")} AS value
    FROM hourly_readings UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(_MEASURES)}))
), overall AS (
    SELECT measure, avg(value) AS overall_mean FROM cells GROUP BY ALL
)
SELECT network_id, measure, count(value) AS n_values, count(*) - count(value) AS n_gaps,
       avg(value) AS network_mean, overall_mean
FROM cells JOIN overall USING (measure)
GROUP BY ALL
"""

IMPUTE_COLUMN_MEANS = f"""
SELECT row_id, co_a, co_8h_a, coalesce(flag_a, 0) AS flag_a,
       co_b, co_8h_b, coalesce(flag_b, 0) AS flag_b, n_gaps
FROM (SELECT row_id, flag_a, flag_b, {_MISSING_COUNT} AS n_gaps, {_imputed_measures("OVER ()")}
      FROM hourly_readings)
"""

IMPUTE_SITE_MEANS = f"""
SELECT row_id, pair_id, {_imputed_measures("OVER (PARTITION BY pair_id)")}, {_MISSING_COUNT} AS n_gaps
FROM hourly_readings
"""

IMPUTE_TRAINING_MEANS = f"""
SELECT row_id, CASE WHEN is_train THEN 'train' ELSE 'holdout' END AS split,
       {_imputed_measures("FILTER (is_train) OVER ()")}
FROM (SELECT *, {IS_TRAINING_ROW} AS is_train FROM hourly_readings)
"""

IMPUTE_FROM_PARTNER_SITE = f"""
WITH step_0 AS (
    SELECT row_id, pair_id, {finite_or_null("co_a")} IS NULL AS gap_a, {finite_or_null("co_b")} IS NULL AS gap_b,
           {fill_with_mean("co_a", "OVER (PARTITION BY pair_id)")} AS co_a,
           {fill_with_mean("co_b", "OVER (PARTITION BY pair_id)")} AS co_b
    FROM hourly_readings
), {",".join(_regression_step(step) for step in range(1, 11))}
SELECT row_id, co_a, co_b, gap_a, gap_b FROM step_10
"""
