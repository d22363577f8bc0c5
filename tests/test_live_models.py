"""Tests for streaming scoring and retraining."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

from airgrade.models.forests import Forest, ForestSize
from airgrade.models.site_forests import SiteForests
from airgrade.operators.cleaning import accepted, validate_staged_rows, quarantined
from airgrade.plans.loading_sql import CLEAN_STAGED_ROWS
from airgrade.plans.shared_sql import band
from airgrade.sources.store import get_latest_version, read_all_batches
from airgrade.sources.tables import read_table, stream_table
from airgrade.streaming import retraining, scoring
from tests import odd_tables
from tests.support import (
    assert_beats_majority_baseline,
    assert_matches_sql,
    assert_rows,
    group_rows,
    stopped_before_commit,
    write_table,
)

MEAN_IMPUTATION_SQL = (
    "coalesce({0}, (SELECT avg({0}) FROM hourly_readings WHERE isfinite({0})))"
)
STAGED_SITES_SQL = f"""
    SELECT staged_id, unnest(['a', 'b']) AS site,
           unnest([{MEAN_IMPUTATION_SQL.format("co_a")}, {MEAN_IMPUTATION_SQL.format("co_b")}]) AS co,
           unnest([{band("co_8h_a")}, {band("co_8h_b")}]) AS label
    FROM ({CLEAN_STAGED_ROWS}) WHERE obs_date IS NOT NULL AND obs_time IS NOT NULL"""


def test_streaming_predictions_beat_majority_baseline(spark, small_dir):
    assert_beats_majority_baseline(
        scoring.stream_score_readings(spark, small_dir).dropna()
    )


def test_streaming_predictions_match_batch_after_restart(spark, tmp_path, out_dir):
    data_dir = str(tmp_path)
    staged_rows = odd_tables.staged_rows()
    write_table(data_dir, "hourly_readings", odd_tables.hourly_readings())
    write_table(data_dir, "staged_rows", staged_rows[1::2])
    with stopped_before_commit("predictions"):
        scoring.stream_score_readings(spark, data_dir, out_dir)
    write_table(data_dir, "staged_rows", staged_rows[0::2])
    streamed_df = scoring.stream_score_readings(spark, data_dir, out_dir)

    validated_df = validate_staged_rows(read_table(spark, data_dir, "staged_rows"))
    forests = SiteForests.load(spark, f"{out_dir}/models")
    assert_matches_sql(streamed_df.drop("prediction"), data_dir, STAGED_SITES_SQL)
    assert_rows(
        streamed_df, scoring.classify_staged(forests, accepted(validated_df)).collect()
    )
    stored_df = read_all_batches(spark, f"{out_dir}/staged")
    assert_rows(quarantined(stored_df), quarantined(validated_df).collect())


def test_challenger_is_promoted_only_for_sites_where_it_improves_f1(
    spark, tmp_path, out_dir
):
    data_dir = str(tmp_path)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(100)]
    low = [0.1, 0.1, 1, None]
    archive = [
        (n, 1, 9, day, 8, *low, *low, datetime(2024, 5, 1))
        for n, day in enumerate(days)
    ]
    write_table(data_dir, "hourly_readings", archive)

    def write_staged_rows(pair_id, n_days):
        """Stage rows where site a drifts to a level not in the archive and site b is unchanged."""
        fields = [
            "8",
            "0.9",
            "0.9",
            "1",
            None,
            "0.1",
            "0.1",
            "1",
            None,
            datetime(2024, 6, 1),
        ]
        rows = [
            (100 * pair_id + n, 1, pair_id, f"{day:%d/%m/%Y}", *fields)
            for n, day in enumerate(days[:n_days])
        ]
        write_table(data_dir, "staged_rows", rows)

    def run_scorer():
        scorer = retraining.RetrainingScorer(data_dir, out_dir, ForestSize(30, 3))
        scorer.start(stream_table(spark, data_dir, "staged_rows")).awaitTermination()

    write_staged_rows(0, n_days=100)
    with stopped_before_commit("decisions"):
        run_scorer()
    run_scorer()
    decisions_df = retraining.read_decisions(spark, out_dir)
    assert_rows(
        decisions_df.select(
            "site", "serving_model", "serving_f1", "challenger_f1", "swapped"
        ),
        [("a", -1, 0.0, 1.0, True), ("b", -1, 1.0, 1.0, False)],
    )

    # A batch with too few new labels to retrain must not read the history, so corrupt it.
    for history_dir in (f"{out_dir}/hours", f"{data_dir}/hourly_readings.parquet"):
        for path in Path(history_dir).rglob("*.parquet"):
            path.write_bytes(b"unreadable")
    write_staged_rows(1, n_days=3)
    run_scorer()
    predictions_df = read_all_batches(spark, f"{out_dir}/predictions")
    assert_rows(
        predictions_df.groupBy("site", "model", "label", "prediction").count(),
        [("a", -1, 3, 0, 100), ("a", 0, 3, 3, 3), ("b", -1, 0, 0, 103)],
    )


def test_incremental_replay_scores_each_row_once_before_training_on_it(
    spark, tmp_path, out_dir
):
    data_dir = str(tmp_path)
    staged_rows = odd_tables.staged_rows()
    write_table(data_dir, "hourly_readings", [])
    write_table(data_dir, "staged_rows", staged_rows[0::2])
    retraining.stream_retrain_and_swap(spark, data_dir, out_dir, deliveries=1)
    write_table(data_dir, "staged_rows", staged_rows[1::2])
    with stopped_before_commit("standings"):
        retraining.stream_retrain_and_swap(spark, data_dir, out_dir, deliveries=1)
    decisions = retraining.stream_retrain_and_swap(
        spark, data_dir, out_dir, deliveries=1
    ).collect()

    first_batch, second_batch = group_rows(
        sorted(decisions), lambda row: row.batch_id
    ).values()
    assert all(row.swapped for row in first_batch)
    for row in second_batch:
        assert row.swapped == (
            row.n_validation > 0 and row.challenger_f1 > row.serving_f1
        )
    scored_df = read_all_batches(spark, f"{out_dir}/predictions")
    labels_sql = f"SELECT staged_id, site, label FROM ({STAGED_SITES_SQL})"
    assert_matches_sql(
        scored_df.select("staged_id", "site", "label"), data_dir, labels_sql
    )
    models_df = scored_df.selectExpr(
        "pmod(staged_id, 2)", "model", "prediction IS NULL"
    ).distinct()
    assert_rows(models_df, [(0, -1, True), (1, 0, False)])
