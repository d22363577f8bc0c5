"""Tests for random forests on small synthetic datasets with known patterns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import avg, col, lit, spark_partition_id

from airgrade.layout import AVERAGES, FEATURES
from airgrade.models import pair_tasks, small_forest, training_set, tuning
from airgrade.models.features import assemble_features
from airgrade.models.forests import (
    ForestSize,
    fit_forest,
    build_forest_estimator,
    to_labelled_vectors,
    predict,
)
from airgrade.models.site_forests import SiteForests
from tests.support import assert_rows, get_risk_band

TINY_FOREST_SIZE = ForestSize(num_trees=10, max_depth=5)
MEANS = {"co_a": 0.7, "co_b": None}


@pytest.fixture(scope="module")
def examples(spark):
    """Return rows labelled from each site's own reading; other features are noise or constant."""
    rng = np.random.default_rng(1)
    rows = [
        (
            n,
            n % 24,
            a,
            n % 2,
            b,
            1,
            1 + n % 28,
            1 + n % 5,
            2024,
            get_risk_band(a),
            get_risk_band(b),
        )
        for n, (a, b) in enumerate(rng.uniform(0, 0.8, (2000, 2)).tolist())
    ]
    return spark.createDataFrame(rows, ["row_id", *FEATURES, "band_a", "band_b"])


def accuracy(df, label_col="label"):
    return df.agg(avg((col(label_col) == col("prediction")).cast("int"))).first()[0]


def test_features_exclude_label_source_columns():
    assert not set(AVERAGES) & set(FEATURES)


def test_null_feature_raises_unless_row_is_skipped(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, None)], "x double, y double")
    assert assemble_features(df, ["x", "y"], on_gap="skip").count() == 1
    with pytest.raises(Exception, match="null"):
        assemble_features(df, ["x", "y"]).collect()


def test_training_rejects_empty_input(examples):
    with pytest.raises(ValueError, match="no rows"):
        fit_forest(examples.limit(0), "band_a")


def test_forest_is_independent_of_input_partitioning(examples):
    first, second = (
        fit_forest(examples.repartition(n), "band_a", TINY_FOREST_SIZE) for n in (1, 7)
    )
    assert first.toDebugString.splitlines()[1:] == second.toDebugString.splitlines()[1:]


def test_duplicate_readings_are_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(training_set, "MAX_ROWS_PER_TASK", 1000)
    duplicates_df = spark.range(4000).withColumns({"co": lit(0.2), "band": lit(0)})
    with training_set.training_set(duplicates_df, ["band"], ["co"]) as train_df:
        partition_sizes = [
            n for _, n in train_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert partition_sizes == pytest.approx([1000] * 4, rel=0.15)


def test_probability_vector_includes_unseen_bands(examples):
    forest = fit_forest(examples.where("band_a = 0"), "band_a", TINY_FOREST_SIZE)
    assert predict(forest, examples).first().probability == [1.0, 0.0, 0.0, 0.0]


def test_save_and_load_preserves_means_and_predictions(spark, examples, out_dir):
    fitted = SiteForests.fit(examples.where("row_id < 1500"), MEANS)
    fitted.save(spark, out_dir)
    loaded = SiteForests.load(spark, out_dir)

    holdout_df = examples.where("row_id >= 1500")
    assert (loaded.means, loaded.features) == (MEANS, FEATURES)
    assert_rows(
        loaded.score(holdout_df, ["row_id"]),
        fitted.score(holdout_df, ["row_id"]).collect(),
    )
    assert accuracy(loaded.score(holdout_df, [])) > 0.9


def test_large_training_set_preserves_rare_flags_and_outliers(spark):
    df = spark.range(1_100_000).selectExpr(
        "id",
        "if(id = 7, 99.5D, id % 1000 / 1000) AS co",
        "if(id < 3, 2, 1) AS flag",
        "0 AS band",
    )
    expected = df.groupBy("co", "flag").count().collect()
    with training_set.training_set(df, ["band"], ["co", "flag"]) as train_df:
        assert_rows(train_df.groupBy("co", "flag").count(), expected)


def test_tuning_breaks_ties_by_fewest_trees_then_lowest_depth(examples):
    assert tuning.CANDIDATES == ((50, 5), (50, 10), (100, 5), (100, 10))
    constant_band_b_df = tuning.with_folds(
        examples.withColumn("band_b", lit(2)), ["row_id"]
    )
    candidates = tuning.param_grid(tree_counts=[9, 8], depths=[5, 1])
    forests, scores_df = tuning.tune_site_forests(constant_band_b_df, MEANS, candidates)

    best = {
        row.site: (row.num_trees, row.max_depth)
        for row in scores_df.where("chosen").collect()
    }
    assert best["b"] == (8, 1) and best["a"][1] == 5
    for site, forest in forests.forests.items():
        assert (forest.getNumTrees, forest.getMaxDepth()) == best[site]


def test_cross_validation_scores_match_mllib(examples):
    sizes = [ForestSize(30, 3), ForestSize(60, 3)]
    folds_df = tuning.with_folds(examples, ["row_id"])
    with training_set.training_set(folds_df, ["band_a", "fold"]) as train_df:
        cv_results = tuning.cross_validate(train_df, "band_a", sizes)
        forest = build_forest_estimator(sizes[0])
        mllib_cv_model = CrossValidator(
            estimator=forest,
            estimatorParamMaps=[{forest.numTrees: size.num_trees} for size in sizes],
            evaluator=MulticlassClassificationEvaluator(metricName="f1"),
            numFolds=2,
            foldCol="fold",
        ).fit(to_labelled_vectors(train_df, "band_a"))
    # The first candidate's trees are identical to MLlib's; the second uses different random draws.
    assert cv_results[sizes[0]].f1 == pytest.approx(
        mllib_cv_model.avgMetrics[0], abs=1e-9
    )
    assert cv_results[sizes[1]].f1 == pytest.approx(
        mllib_cv_model.avgMetrics[1], abs=0.02
    )


def predict_with_small_forest(features, labels, size):
    """Return site a predictions for the rows as a single pair, training on the first 80%."""
    draws = np.sort(np.random.default_rng(3).integers(-(2**63), 2**63, len(features)))
    pair_pdf = pd.DataFrame(features, columns=FEATURES)
    pair_pdf = pair_pdf.assign(
        row_id=pair_pdf.index, pair_id=1, draw=draws, band_a=labels, band_b=0
    )
    shape = small_forest.ForestShape(len(FEATURES), 2, 4, *size, seed=1)
    return pair_tasks.predict_pair(pair_pdf, shape).prediction_a.to_numpy()


def test_small_forest_accuracy_is_close_to_mllib(spark):
    rng = np.random.default_rng(2)
    features = rng.uniform(0, 0.8, (5000, len(FEATURES)))
    noisy_target = (features[:, 1] + features[:, 3]) / 2 + rng.normal(
        0, 0.05, len(features)
    )
    labels = get_risk_band(noisy_target)
    is_train = np.arange(len(features)) < 4000

    predictions = predict_with_small_forest(features, labels, ForestSize(50, 5))
    df = spark.createDataFrame(
        np.column_stack([features, labels, is_train]).tolist(),
        [*FEATURES, "band", "is_train"],
    )
    forest = fit_forest(df.where("is_train = 1"), "band")
    mllib_accuracy = accuracy(predict(forest, df.where("is_train = 0")), "band")
    assert (predictions == labels)[~is_train].mean() == pytest.approx(
        mllib_accuracy, abs=0.04
    )


@pytest.mark.parametrize("n_rows", [1, 2, 5, 40])
def test_small_forest_does_not_leak_holdout_labels(n_rows):
    features = np.arange(n_rows).repeat(8).reshape(-1, 8)
    is_train = np.arange(n_rows) < 0.8 * n_rows
    labels = np.where(is_train, 1 + np.arange(n_rows) % 2, 3)
    assert set(predict_with_small_forest(features, labels, TINY_FOREST_SIZE)) <= set(
        labels[is_train]
    )
