"""Tests for forests trained from cell counts on synthetic data, compared with MLlib models."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier

from airgrade.models import counted_forest, forests, tree_levels
from airgrade.models.forests import (
    Forest,
    ForestSize,
    fit_forest,
    to_labelled_vectors,
    predict,
)
from tests.support import assert_rows, get_risk_band

INPUT_COLUMNS = ("co", "other", "hour", "year")


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(4)
    co, other = rng.uniform(0, 0.8, (2, 6000))
    ids = np.arange(6000)
    level = (2 * co + other) / 3 + rng.normal(0, 0.05, 6000)
    data = {"id": ids, "co": co, "other": other, "hour": ids % 24, "year": 2024}
    return spark.createDataFrame(pd.DataFrame(data | {"band": get_risk_band(level)}))


@pytest.fixture
def counting(monkeypatch):
    monkeypatch.setattr(forests, "MAX_UNCOUNTED_ROWS", 0)
    monkeypatch.setattr(counted_forest, "MIN_CELLS_PER_TASK", 2000)


def predict_probabilities(model, df, features=INPUT_COLUMNS):
    return predict(model, df, features).selectExpr("id", "posexplode(probability)")


def test_counts_every_row_of_large_table(spark, monkeypatch):
    monkeypatch.setattr(DecisionTreeClassifier, "_fit", None)
    df = spark.range(600_000).selectExpr(
        "id % 997 / 997 AS co",
        "int(id % 5000 = 0) AS flag",
        "3 * int(id % 5000 = 0) AS band",
    )
    vectors_df = to_labelled_vectors(df, "band", ["co", "flag"])
    tree = forests.fit_model(DecisionTreeClassifier(seed=1), vectors_df, ["co", "flag"])
    counts_df = predict(tree, df, ["co", "flag"]).groupBy("band", "prediction").count()
    assert_rows(counts_df, [(0, 0, 599_880), (3, 3, 120)])


def test_tree_matches_mllib_without_random_sampling(noisy, counting):
    vectors_df = to_labelled_vectors(noisy, "band", INPUT_COLUMNS)
    estimator = DecisionTreeClassifier(maxDepth=5)
    model = forests.fit_model(estimator, vectors_df, INPUT_COLUMNS)
    mllib_model = estimator.fit(vectors_df)
    assert model.totalNumNodes == mllib_model.numNodes
    assert model.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray()
    )
    assert_rows(
        predict_probabilities(model, noisy),
        predict_probabilities(mllib_model, noisy).collect(),
    )


def test_counted_forest_matches_mllib_accuracy_and_can_be_reloaded(
    noisy, counting, out_dir
):
    train_df = noisy.where("id < 4000")
    holdout_df = noisy.where("id >= 4000")
    size = ForestSize(30, 7)
    model = fit_forest(train_df, "band", size, INPUT_COLUMNS)
    mllib_model = forests.build_forest_estimator(size).fit(
        to_labelled_vectors(train_df, "band", INPUT_COLUMNS)
    )
    n_correct = [
        predict(m, holdout_df, INPUT_COLUMNS).where("band = prediction").count()
        for m in (model, mllib_model)
    ]
    assert n_correct[0] == pytest.approx(n_correct[1], rel=0.02)
    assert model.featureImportances[INPUT_COLUMNS.index("year")] == 0

    model.save(out_dir)
    loaded_model = Forest.load(out_dir)
    assert (
        loaded_model.getNumTrees,
        max(tree.depth for tree in loaded_model.trees),
    ) == size
    assert_rows(
        predict_probabilities(loaded_model, holdout_df),
        predict_probabilities(model, holdout_df).collect(),
    )


def test_counted_forest_is_deterministic(noisy, counting):
    first_model, second_model = (
        fit_forest(noisy, "band", ForestSize(3, 2), INPUT_COLUMNS) for _ in range(2)
    )
    assert first_model.toDebugString == second_model.toDebugString


@pytest.mark.parametrize(("n_kinds", "classes"), [(5, 4), (300, 2)])
def test_single_split_groups_non_adjacent_categories(
    spark, counting, monkeypatch, n_kinds, classes
):
    monkeypatch.setattr(RandomForestClassifier, "_fit", None)
    metadata = {"ml_attr": {"type": "nominal", "vals": list(map(str, range(n_kinds)))}}
    categories_df = spark.range(9000).selectExpr(
        "id", f"double(id % {n_kinds}) AS kind"
    )
    df = categories_df.selectExpr("*", "int(kind % 2) AS band").withMetadata(
        "kind", metadata
    )
    stump = fit_forest(df, "band", ForestSize(2, 1), ["kind"], classes)
    assert predict(stump, df, ["kind"]).where("band = prediction").count() == 9000


def test_bootstrap_samples_rows_not_cells():
    config = tree_levels.ForestConfig(4000, 1, 32, 2, (0,), bootstrap=True, seed=1)
    [block] = tree_levels.bootstrap_blocks(
        np.zeros((2, 2), np.uint8), np.array([1, 900]), 0, config
    )
    assert block.drawn.mean(axis=0) == pytest.approx([1, 900], rel=0.05)
    assert block.drawn.var(axis=0) == pytest.approx([1, 900], rel=0.1)


def test_mask_routing_matches_level_by_level_traversal():
    rng = np.random.default_rng(6)
    cells = rng.integers(0, [32, 32, 32, 2], (3000, 4)).astype(np.uint8)
    cells[cells[:, 0] < 4, -1] = 0
    config = tree_levels.ForestConfig(1, 9, 32, 2, (0, 0, 0), bootstrap=False, seed=1)
    levels = []
    [block] = tree_levels.bootstrap_blocks(cells, np.ones(3000, int), 0, config)
    node_ids = np.zeros(3000, int)
    row_ids = np.arange(3000)
    for _ in range(config.max_depth):
        top_nodes = tree_levels.route_top_levels(
            block.bins, tree_levels.build_top_level_masks([levels], 3, 32)
        )
        counts = tree_levels.compute_level_histograms(
            [block], top_nodes, 0, levels, config
        )
        expected = np.zeros(counts.shape, int)
        active = row_ids[node_ids < counts.shape[1]]
        for histogram, feature in zip(expected, config.candidates(0, levels)):
            np.add.at(
                histogram,
                (
                    node_ids[active],
                    cells[active, -1],
                    cells[active, feature[node_ids[active]]],
                ),
                1,
            )
        assert np.array_equal(counts, expected)
        levels.append(tree_levels.split_level(counts, 0, levels, config))
        feature, child = levels[-1].routes()
        node_ids = child[node_ids * 32 + cells[row_ids, feature[node_ids]]].astype(int)
