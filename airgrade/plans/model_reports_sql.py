"""DuckDB reference queries for the jobs in :mod:`airgrade.plans.model_reports`."""

from airgrade.plans.shared_sql import (
    DEDUPLICATED_LOG,
    SITE_HOURS,
    band,
    weighted_metrics,
)

_METRICS = (
    f"{DEDUPLICATED_LOG}, metrics AS ({weighted_metrics('log', 'run_id, site, split')})"
)

CONFUSION_COUNTS = f"""
WITH {DEDUPLICATED_LOG}
SELECT run_id, site, label, prediction, count(*) AS n FROM log WHERE split = 'holdout' GROUP BY ALL
"""

CONFUSION_GRID = f"""
WITH {DEDUPLICATED_LOG}
SELECT run_id, site, band AS label,
       count(*) FILTER (truth = band AND prediction = 0) AS pred_0,
       count(*) FILTER (truth = band AND prediction = 1) AS pred_1,
       count(*) FILTER (truth = band AND prediction = 2) AS pred_2,
       count(*) FILTER (truth = band AND prediction = 3) AS pred_3
FROM (SELECT run_id, site, label AS truth, prediction, unnest([0, 1, 2, 3]) AS band
      FROM log WHERE split = 'holdout')
GROUP BY run_id, site, band
"""

METRICS_REPORT = f"""
WITH {_METRICS}
SELECT run_id, site, split, unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
       unnest([accuracy, weighted_precision, accuracy, f1]) AS value
FROM metrics WHERE split = 'holdout'
UNION ALL
SELECT run_id, site, split, unnest(['accuracy', 'error']), unnest([accuracy, 1 - accuracy])
FROM metrics WHERE split = 'train'
"""

METRICS_SIDE_BY_SIDE = f"""
SELECT run_id, split, metric,
       max(shown) FILTER (site = 'a') AS value_a, max(shown) FILTER (site = 'b') AS value_b
FROM (SELECT *, round_even(round(value * 1e9) / 1e7, 0) / 100 AS shown FROM ({METRICS_REPORT}))
WHERE site IN ('a', 'b')
GROUP BY run_id, split, metric
"""

PER_BAND_METRICS = f"""
WITH {DEDUPLICATED_LOG}, margins AS (
    SELECT run_id, site, split, band, count(*) FILTER (label = band) AS support,
           count(*) FILTER (prediction = band) AS predicted,
           count(*) FILTER (label = band AND prediction = band) AS correct
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS band FROM log)
    GROUP BY run_id, site, split, band
)
SELECT *, correct / greatest(predicted, 1) AS band_precision,
       correct / greatest(support, 1) AS band_recall,
       2 * correct / greatest(support + predicted, 1) AS band_f1
FROM margins
"""

RANK_MODEL_RUNS = f"""
WITH {_METRICS}
SELECT run_id, site, num_trees, max_depth, train.accuracy AS train_accuracy,
       holdout.accuracy AS holdout_accuracy, train.accuracy - holdout.accuracy AS overfit_gap,
       holdout.f1 AS holdout_f1,
       row_number() OVER (
           PARTITION BY site ORDER BY round(holdout.f1, 9) DESC, run_id)::INTEGER AS place
FROM (FROM metrics WHERE split = 'holdout') holdout
LEFT JOIN (FROM metrics WHERE split = 'train') train USING (run_id, site)
LEFT JOIN model_runs USING (run_id)
"""

ACCURACY_BY_NETWORK_MONTH = f"""
WITH {DEDUPLICATED_LOG}, placed AS (
    SELECT *, avg((label = prediction)::INTEGER) OVER (PARTITION BY run_id) AS run_accuracy
    FROM log JOIN site_pairs USING (pair_id) WHERE split = 'holdout'
)
SELECT run_id, network_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n,
       avg((prediction = label)::INTEGER) AS accuracy,
       avg((prediction < label)::INTEGER) AS understated, any_value(run_accuracy) AS run_accuracy
FROM placed GROUP BY run_id, network_id, month_start
"""

COMPARE_MODEL_RUNS = f"""
WITH {DEDUPLICATED_LOG}, verdicts AS (
    SELECT *, label = prediction AS is_right FROM log WHERE split = 'holdout'
    QUALIFY log_id = max(log_id) OVER (PARTITION BY run_id, pair_id, site, obs_date, obs_time)
)
SELECT one.run_id AS first_run_id, other.run_id AS second_run_id, site, count(*) AS n,
       count(*) FILTER (one.is_right AND other.is_right) AS both_right,
       count(*) FILTER (one.is_right AND NOT other.is_right) AS only_first_right,
       count(*) FILTER (NOT one.is_right AND other.is_right) AS only_second_right,
       count(*) FILTER (NOT one.is_right AND NOT other.is_right) AS both_wrong
FROM verdicts one JOIN verdicts other USING (pair_id, site, obs_date, obs_time)
WHERE one.run_id < other.run_id
GROUP BY one.run_id, other.run_id, site
"""

ALERT_THRESHOLD_CURVE = f"""
WITH {DEDUPLICATED_LOG}, trials AS (
    SELECT run_id, site, label, probability[4] AS chance,
           unnest(range(5, 100, 5))::INTEGER AS threshold_pct
    FROM log WHERE split = 'holdout' AND len(probability) = 4 AND isfinite(probability[4])
), counts AS (
    SELECT run_id, site, threshold_pct,
           count(*) FILTER (chance >= threshold_pct / 100 AND label = 3) AS hits,
           count(*) FILTER (chance >= threshold_pct / 100 AND label <> 3) AS false_alarms,
           count(*) FILTER (chance < threshold_pct / 100 AND label = 3) AS misses
    FROM trials GROUP BY run_id, site, threshold_pct
)
SELECT *, hits / nullif(hits + false_alarms, 0) AS alert_precision,
       hits / nullif(hits + misses, 0) AS alert_recall
FROM counts
"""

CONFIDENCE_CALIBRATION = f"""
WITH {DEDUPLICATED_LOG}
SELECT run_id, site, (least(floor(confidence * 10), 9) * 10)::INTEGER AS from_pct, count(*) AS n,
       avg(confidence) AS mean_confidence, avg((label = prediction)::INTEGER) AS accuracy
FROM (SELECT *, probability[prediction + 1] AS confidence FROM log WHERE split = 'holdout')
WHERE isfinite(confidence) AND confidence BETWEEN 0 AND 1
GROUP BY ALL
"""

BASELINE_ACCURACY = f"""
WITH {SITE_HOURS}, labelled AS (
    SELECT *, {band("co_8h")} AS label FROM site_hours WHERE co_8h IS NOT NULL
), guesses AS (
    SELECT site, 'commonest_band' AS baseline, label, mode(label) OVER (PARTITION BY site) AS guess
    FROM labelled
    UNION ALL
    SELECT site, 'own_reading', label, {band("co")} FROM labelled
    UNION ALL
    SELECT this.site, 'previous_hour', this.label, past.label
    FROM labelled this JOIN labelled past
      ON past.pair_id = this.pair_id AND past.site = this.site
     AND past.hour_at = this.hour_at - INTERVAL 1 HOUR
    UNION ALL
    SELECT site, unnest(['commonest_band', 'own_reading', 'previous_hour']), NULL, NULL
    FROM (SELECT unnest(['a', 'b']) AS site)
)
SELECT site, baseline, count(guess) AS n, count(*) FILTER (guess = label) AS correct,
       correct / nullif(n, 0) AS accuracy
FROM guesses GROUP BY site, baseline
"""
