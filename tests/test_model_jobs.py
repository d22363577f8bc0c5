"""Tests for training jobs: exact checks on rows, labels and splits, plus holdout accuracy."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr

from airgrade.layout import FEATURES, MEASURES
from airgrade.models.forests import ForestSize
from airgrade.models.pair_forests import compute_pair_statistics, score_each_pair
from airgrade.models.site_forests import SiteForests
from airgrade.operators.cleaning import quarantined
from airgrade.plans import (
    classification,
    experiments,
    exports_sql,
    training,
)
from airgrade.plans.shared_sql import (
    SITE_HOURS,
    READING_FIELDS,
    band,
    export_lines,
    fill_with_mean,
)
from airgrade.plans.training_sql import ASSEMBLE_FEATURES, SITE_LABELS
from airgrade.sources.store import get_latest_version, read_published
from airgrade.sources.tables import read_table
from airgrade.sources.workspace import ScratchFolder
from tests import odd_tables
from tests.support import (
    assert_beats_majority_baseline,
    assert_matches_sql,
    assert_rows,
    group_rows,
    run_query,
    write_table,
)


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    """Return each data directory. Accuracy is only checked on small_dir, as odd_dir is noise."""
    return request.getfixturevalue(request.param)


def holdout(scored_df):
    return scored_df.filter("split = 'holdout'")


def test_end_to_end_job_reports_consistent_metrics(spark, small_dir, out_dir):
    metrics = classification.exports_to_metrics(spark, small_dir, out_dir).collect()
    scores = {(row.site, row.split, row.metric): row.value for row in metrics}
    table_names = classification.Report._fields
    tables = {name: read_published(spark, f"{out_dir}/{name}") for name in table_names}

    assert len(scores) == 12 and tables["candidates"].count() == 8
    band_counts_sql = (
        f"SELECT site, band, n FROM ({exports_sql.EXPORTS_TO_BAND_COUNTS})"
    )
    assert_matches_sql(tables["band_counts"], small_dir, band_counts_sql)
    for site, matrix in group_rows(
        tables["confusion_grids"].collect(), lambda row: row.site
    ).items():
        tp = {row.label: row[f"pred_{row.label}"] for row in matrix}
        support = {row.label: row.holdout_rows for row in matrix}
        predicted = {
            label: sum(row[f"pred_{label}"] for row in matrix) for label in range(4)
        }
        total = sum(support.values())
        f1 = (
            sum(2 * n * tp[k] / (n + predicted[k]) for k, n in support.items() if n)
            / total
        )
        precision = (
            sum(n * tp[k] / predicted[k] for k, n in support.items() if predicted[k])
            / total
        )

        assert all(row.holdout_rows <= row.band_rows for row in matrix)
        assert sum(tp.values()) > max(support.values())
        assert scores[site, "holdout", "accuracy"] == pytest.approx(
            sum(tp.values()) / total
        )
        assert scores[site, "holdout", "recall"] == scores[site, "holdout", "accuracy"]
        assert scores[site, "holdout", "precision"] == pytest.approx(precision)
        assert scores[site, "holdout", "f1"] == pytest.approx(f1)
        assert scores[site, "train", "error"] == pytest.approx(
            1 - scores[site, "train", "accuracy"]
        )
    for row in (
        tables["holdout_comparison"].union(tables["training_comparison"]).collect()
    ):
        assert row.value_b == pytest.approx(
            scores["b", row.split, row.metric], abs=0.005
        )


def test_holdout_is_deduplicated(spark, odd_dir, out_dir):
    confusion_df = classification.exports_to_confusion_grids(spark, odd_dir, out_dir)
    assert_rows(
        confusion_df.select("site", "label"),
        [(site, n) for site in "ab" for n in range(4)],
    )
    assert confusion_df.filter(
        "holdout_rows <> pred_0 + pred_1 + pred_2 + pred_3"
    ).isEmpty()
    [(n_rows, n_distinct)] = run_query(
        odd_dir,
        f"""SELECT count(*), count(DISTINCT (pair_id, {READING_FIELDS}))
        FROM ({exports_sql.EXPORTS_TO_LABELLED_TABLE})""",
    )
    totals = confusion_df.groupBy("site").sum("band_rows", "holdout_rows").collect()
    assert totals[0][1:] == totals[1][1:]
    assert totals[0][1] == n_rows and 0 < totals[0][2] < n_distinct < n_rows / 10


def test_end_to_end_job_applies_custom_settings(spark, small_dir, out_dir):
    scored_df = classification.classify_exports_with_settings(spark, small_dir, out_dir)
    cleaned_exprs = {
        name: f"if(trim(fields.{name}, ' ') IN ('-999', '0'), NULL, checked.{name})"
        for name in MEASURES
    }
    expected_sql = f"""
        WITH {export_lines("line_no >= 15")}, complete AS (
            SELECT file_id, line_no, {", ".join(f"{fill_with_mean(v)} AS {n}" for n, v in cleaned_exprs.items())}
            FROM checked JOIN fields USING (file_id, line_no) WHERE reason IS NULL)
        SELECT *, len([edge FOR edge IN [0.15, 0.3, 0.5, 0.8] IF edge < co_8h]) AS label
        FROM (SELECT file_id, line_no, unnest(['a', 'b']) AS site, unnest([co_a, co_b]) AS co,
                     unnest([co_8h_a, co_8h_b]) AS co_8h FROM complete)"""
    assert_matches_sql(scored_df.drop("split", "prediction"), small_dir, expected_sql)
    assert holdout(scored_df).count() == pytest.approx(scored_df.count() / 5, rel=0.15)
    assert_beats_majority_baseline(holdout(scored_df))

    counts_df = holdout(scored_df).groupBy("site", "label", "prediction").count()
    assert_rows(
        read_published(spark, f"{out_dir}/confusion_counts"), counts_df.collect()
    )
    assert (
        read_published(spark, f"{out_dir}/confusion_grids").select("pred_4").count()
        == 10
    )


@pytest.mark.parametrize(
    ("wrong", "complaint"),
    [
        ({"features": ["co_a", "co_8h_b"]}, "8-hour"),
        ({"features": ["note_a"]}, "features from"),
        ({"edges": [0.4, 0.2]}, "rising"),
    ],
)
def test_invalid_settings_are_rejected(wrong, complaint):
    with pytest.raises(ValueError, match=complaint):
        classification.Settings(**wrong)


def test_rows_with_missing_features_are_quarantined(spark, odd_dir, out_dir):
    training.assemble_features(spark, odd_dir, out_dir)
    quarantine_df = quarantined(read_published(spark, f"{out_dir}/features")).select(
        "row_id"
    )
    expected_sql = f"SELECT row_id FROM hourly_readings ANTI JOIN ({ASSEMBLE_FEATURES}) USING (row_id)"
    assert_matches_sql(quarantine_df, odd_dir, expected_sql)


def test_tuned_forests_are_saved_and_score_the_archive(spark, small_dir, out_dir):
    scores = training.tune_and_save_forests(spark, small_dir, out_dir).collect()
    saved_models = SiteForests.load(spark, f"{out_dir}/models")
    for site, rows in group_rows(scores, lambda row: row.site).items():
        [best] = [row for row in rows if row.chosen]
        forest = saved_models.forests[site]
        assert len(rows) == 4 and best.cv_f1 == max(row.cv_f1 for row in rows) > 0.5
        assert (forest.getNumTrees, forest.getMaxDepth()) == (
            best.num_trees,
            best.max_depth,
        )

    scored_df = training.score_with_saved_forests(
        spark, small_dir, models_dir=f"{out_dir}/models"
    )
    assert_beats_majority_baseline(holdout(scored_df))


def test_every_dated_row_is_scored_for_both_sites(spark, odd_dir):
    scored_df = training.score_with_saved_forests(spark, odd_dir)
    labels_sql = f"SELECT row_id, site, label FROM ({SITE_LABELS})"
    assert_matches_sql(scored_df.select("row_id", "site", "label"), odd_dir, labels_sql)
    assert (
        scored_df.select("row_id", "split").distinct().count() == scored_df.count() / 2
    )
    assert scored_df.filter("confidence NOT BETWEEN 0.25 AND 1").isEmpty()


def test_own_site_reading_has_highest_feature_importance(spark, small_dir):
    rows = training.forest_feature_importances(spark, small_dir).collect()
    for site in "ab":
        importance = {row.feature: row.importance for row in rows if row.site == site}
        assert tuple(importance) == FEATURES and sum(
            importance.values()
        ) == pytest.approx(1)
        assert max(importance, key=importance.get) == f"co_{site}"


def test_forests_are_trained_per_pair(spark, data_dir, small_dir, out_dir):
    scored_df = training.forests_per_pair(spark, data_dir, out_dir)
    window = "OVER (PARTITION BY pair_id)"
    labels_sql = f"""
        SELECT row_id, unnest(['a', 'b']) AS site, pair_id,
               unnest([{band("a")}, {band("b")}]) AS label
        FROM (SELECT *, {fill_with_mean("co_8h_a", window)} AS a, {fill_with_mean("co_8h_b", window)} AS b,
                     {fill_with_mean("co_a", window)} + {fill_with_mean("co_b", window)} AS readings
              FROM hourly_readings WHERE obs_date IS NOT NULL AND obs_time BETWEEN 0 AND 23)
        WHERE a + b + readings IS NOT NULL"""
    assert_matches_sql(scored_df.drop("split", "prediction"), data_dir, labels_sql)
    skipped_sql = (
        f"SELECT pair_id FROM hourly_readings EXCEPT SELECT pair_id FROM ({labels_sql})"
    )
    skipped_df = read_published(spark, f"{out_dir}/skipped_pairs").select("pair_id")
    assert_matches_sql(skipped_df, data_dir, skipped_sql)

    for rows in group_rows(
        scored_df.collect(), lambda row: (row.pair_id, row.site)
    ).values():
        train_labels = [row.label for row in rows if row.split == "train"]
        assert len(train_labels) == math.ceil(4 * len(rows) / 5)
        assert {row.prediction for row in rows} <= set(train_labels)
    if data_dir == small_dir:
        assert_beats_majority_baseline(holdout(scored_df))


def test_distributed_pair_training_matches_single_task_predictions(spark, odd_dir):
    archive_df = read_table(spark, odd_dir, "hourly_readings")
    with ScratchFolder(spark, "test") as scratch:
        single_task_df, distributed_df = (
            score_each_pair(
                archive_df,
                compute_pair_statistics(archive_df),
                scratch,
                ForestSize(5, 3),
                limit,
            )
            for limit in (10_000, 50)
        )
        assert_rows(distributed_df, single_task_df.collect())


def test_pooled_forest_distinguishes_forty_setting_categories(spark, tmp_path, out_dir):
    settings = {pair_id: f"setting {pair_id % 40:02}" for pair_id in range(400)}
    co_levels = {name: 0.1 + 0.8 * (int(name[-1]) % 2) for name in settings.values()}
    day = date(2024, 1, 1)
    loaded_at = datetime(2024, 1, 2)
    archive = [
        (n, 1, n, day, 8, *[0.3, co_levels[name], 1, ""] * 2, loaded_at)
        for n, name in settings.items()
    ]
    write_table(tmp_path, "hourly_readings", archive)
    write_table(
        tmp_path, "site_pairs", [(n, 1, "", s, "", s) for n, s in settings.items()]
    )
    scored_df = training.pooled_site_forest(spark, str(tmp_path), out_dir)
    assert scored_df.filter("label = prediction").count() == 800

    model = PipelineModel.load(get_latest_version(spark, f"{out_dir}/model"))
    input_rows = [(8, 0.3, 1, 1, 1, 2024, name) for name in co_levels]
    columns = [*training.POOLED_NUMERIC_FEATURES, "setting"]
    rows = model.transform(spark.createDataFrame(input_rows, columns)).collect()
    assert (
        len({row.setting_index for row in rows}) == 40 < model.stages[-1].getMaxBins()
    )


@pytest.mark.parametrize(
    "job", [experiments.forest_with_history, experiments.compare_model_families]
)
def test_labelled_site_is_scored_when_other_site_has_no_labels(spark, tmp_path, job):
    archive = [
        (*row[:10], None, *row[11:]) for row in odd_tables.hourly_readings()[:60]
    ]
    write_table(tmp_path, "hourly_readings", archive)
    scored = job(spark, str(tmp_path)).collect()
    assert {row.site for row in scored} == {"a"} and not any(
        None in tuple(row) for row in scored
    )


def test_model_families_share_one_split_and_beat_baseline(spark, small_dir, out_dir):
    scored_df = experiments.compare_model_families(spark, small_dir, out_dir)
    labels_sql = f"""
        FROM (SELECT row_id, unnest(['a', 'b']) AS site,
                     unnest([{band("co_8h_a")}, {band("co_8h_b")}]) AS label
              FROM hourly_readings SEMI JOIN ({ASSEMBLE_FEATURES}) USING (row_id))
        WHERE label IS NOT NULL"""
    assert_matches_sql(
        scored_df.select("row_id", "site", "label"), small_dir, labels_sql
    )
    split_leakage_sql = """
        SELECT 1 FROM scored JOIN hourly_readings USING (row_id)
        GROUP BY pair_id, obs_date, obs_time HAVING count(DISTINCT split) > 1"""
    assert run_query(small_dir, split_leakage_sql, scored=scored_df) == []

    metrics_df = read_published(spark, f"{out_dir}/metrics")
    for family in ("forest", "tree", "linear"):
        holdout_df = holdout(scored_df).withColumnRenamed(
            f"{family}_prediction", "prediction"
        )
        assert_beats_majority_baseline(holdout_df)
        accuracy = (
            holdout_df.groupBy("site")
            .agg(expr("avg(int(label = prediction))"))
            .collect()
        )
        assert_rows(
            metrics_df.filter(col("model") == family)["site", "holdout_accuracy"],
            accuracy,
        )


def test_pooled_forest_is_evaluated_on_unseen_pairs(
    spark, data_dir, small_dir, out_dir
):
    scored_df = training.pooled_site_forest(spark, data_dir, out_dir)
    labels_sql = f"""
        WITH {SITE_HOURS} SELECT row_id, site, pair_id, {band("co_8h")} AS label
        FROM site_hours WHERE co + co_8h IS NOT NULL"""
    assert_matches_sql(scored_df.drop("split", "prediction"), data_dir, labels_sql)

    splits = scored_df.select("pair_id", "split").distinct().collect()
    assert len(splits) == len(dict(splits))
    assert [row.split for row in splits].count("holdout") == math.ceil(len(splits) / 5)
    model = PipelineModel.load(get_latest_version(spark, f"{out_dir}/model"))
    unseen_setting_df = spark.createDataFrame(
        [(8, 0.3, 1, 1, 1, 2024, "harbour")],
        [*training.POOLED_NUMERIC_FEATURES, "setting"],
    )
    assert model.transform(unseen_setting_df).first().prediction in range(4)
    if data_dir == small_dir:
        assert_beats_majority_baseline(holdout(scored_df))


def test_history_features_improve_holdout_accuracy(spark, data_dir, small_dir):
    scored_df = experiments.forest_with_history(spark, data_dir)
    labels_sql = f"""
        WITH {SITE_HOURS}
        SELECT row_id, site, {band("co_8h")} AS label FROM site_hours WHERE co_8h IS NOT NULL"""
    assert_matches_sql(
        scored_df.select("row_id", "site", "label"), data_dir, labels_sql
    )
    if data_dir == small_dir:
        n_base_correct = holdout(scored_df).filter("label = base_prediction").count()
        assert (
            holdout(scored_df).filter("label = history_prediction").count()
            > n_base_correct
        )


def test_share_weighted_sampling_reduces_recall(spark, small_dir):
    result_df = experiments.compare_split_modes(spark, small_dir)
    by_mode = group_rows(sorted(result_df.collect()), lambda row: row.split_mode)
    sizes = run_query(
        small_dir, f"SELECT site, label, count(*) FROM ({SITE_LABELS}) GROUP BY ALL"
    )
    for flat, share, size in zip(
        by_mode["flat"], by_mode["share"], sorted(sizes), strict=True
    ):
        assert (
            (flat.site, flat.band, flat.n_rows)
            == (share.site, share.band, share.n_rows)
            == size
        )
        assert share.n_train <= flat.n_train == flat.n_rows - flat.n_holdout
        assert share.n_holdout == flat.n_holdout
    recall = {
        mode: sum(row.band_recall for row in rows) for mode, rows in by_mode.items()
    }
    assert recall["flat"] > recall["share"]


def test_more_training_data_reduces_generalization_gap(spark, small_dir):
    points = sorted(experiments.learning_curve(spark, small_dir).collect())
    curves = group_rows(points, lambda row: row.site)
    [(n_rows,)] = run_query(small_dir, f"SELECT count(*) FROM ({ASSEMBLE_FEATURES})")
    for site in "ab":
        assert [row.train_pct for row in curves[site]] == [5, 10, 20, 40, 80]
        for row in curves[site]:
            expected = n_rows, n_rows * row.train_pct / 100, n_rows / 5
            assert row[2:5] == pytest.approx(expected, abs=2 * math.sqrt(n_rows))
        gaps = [row.train_accuracy - row.holdout_accuracy for row in curves[site]]
        assert gaps[-1] < gaps[0] and curves[site][-1].holdout_accuracy > 0.55


def test_feature_elimination_stops_when_f1_decreases(spark, data_dir, small_dir):
    rows = sorted(experiments.eliminate_features(spark, data_dir).collect())
    for site in "ab":
        steps = [row for row in rows if row.site == site]
        scores = [step.cv_f1 for step in steps]
        [best_step] = [step for step in steps if step.chosen]
        assert [step.n_features for step in steps] == list(range(8, 8 - len(steps), -1))
        assert scores[:-1] == sorted(scores[:-1]) and best_step.cv_f1 == max(scores)
        assert scores[-1] < scores[-2] or steps[-1].n_features == 1
        if data_dir == small_dir:
            assert f"co_{site}" in best_step.features.split(",")


def test_walk_forward_backtest_trains_on_prior_months(
    spark, data_dir, small_dir, out_dir
):
    scored_df = experiments.walk_forward_backtest(spark, data_dir, out_dir)
    expected_sql = f"""
        SELECT row_id, site, date_trunc('month', obs_date)::DATE AS month_start,
               rank() OVER (PARTITION BY site ORDER BY month_start) - 1 AS n_train, label
        FROM ({SITE_LABELS}) QUALIFY n_train > 0"""
    assert_matches_sql(scored_df.drop("prediction"), data_dir, expected_sql)
    accuracy_sql = "SELECT site, month_start, avg((label = prediction)::INT) FROM scored GROUP BY ALL"
    metrics_df = read_published(spark, f"{out_dir}/metrics").select(
        "site", "month_start", "accuracy"
    )
    assert_rows(metrics_df, run_query(data_dir, accuracy_sql, scored=scored_df))
    if data_dir == small_dir:
        assert_beats_majority_baseline(scored_df)
