"""Tests for batch scoring of random forests on synthetic data, compared with MLlib scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from airgrade.layout import FEATURES
from airgrade.models import forests
from airgrade.models.batch_scoring import load_forest
from airgrade.models.forests import Forest, ForestSize, fit_forest, predict
from airgrade.models.site_forests import SiteForests
from tests.support import get_risk_band

INPUT_COLUMNS = ("co", "hour", "kind", "year")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    ids = np.arange(3000)
    co = rng.integers(0, 64, 3000) / 64
    kind = rng.integers(0, 7, 3000).astype(float)
    band = get_risk_band(0.6 * co + 0.2 * (kind % 2) + rng.normal(0, 0.1, 3000))
    data = {
        "id": ids,
        "co": co,
        "hour": ids % 24,
        "kind": kind,
        "year": 2024,
        "band": band,
    }
    metadata = {"ml_attr": {"type": "nominal", "vals": list("abcdef")}}
    return (
        spark.createDataFrame(pd.DataFrame(data))
        .coalesce(1)
        .withMetadata("kind", metadata)
    )


@pytest.mark.parametrize("depth", [0, 4, 10])
def test_batch_probabilities_match_mllib_exactly(
    spark, rows, out_dir, monkeypatch, depth
):
    # This filter puts odd hours exactly on split thresholds and leaves the seventh category unseen.
    train_df = rows.where("hour % 2 = 0 AND kind < 6")
    model = fit_forest(train_df, "band", ForestSize(7, depth), INPUT_COLUMNS)
    expected = sorted(predict(model, rows, INPUT_COLUMNS).collect())
    model.save(out_dir)
    monkeypatch.setattr(Forest, "_transform", None)
    loaded_model = load_forest(spark, out_dir)
    assert sorted(predict(loaded_model, rows, INPUT_COLUMNS).collect()) == expected
    with pytest.raises(Exception, match="null or NaN"):
        predict(loaded_model, rows.replace(3, None, "hour"), INPUT_COLUMNS).collect()


def test_both_counted_forests_score_in_one_pass_without_sort(spark, monkeypatch):
    monkeypatch.setattr(forests, "MAX_UNCOUNTED_ROWS", 0)
    columns = [f"int(id % 2) AS {name}" for name in (*FEATURES, "band_a", "band_b")]
    train_df = spark.range(200, numPartitions=1).selectExpr(*columns)
    scored_df = SiteForests.fit(train_df, {}, ForestSize(2, 1)).score(train_df, [])
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("ArrowEvalPython"), plan.count("forest_votes(")) == (1, 2)
    assert "Sort" not in plan
    assert scored_df.where("label = prediction").count() == 400


def test_loaded_site_forests_use_batch_scoring(spark, rows, out_dir, monkeypatch):
    forest = fit_forest(rows, "band", ForestSize(2, 2), ["co"])
    model = SiteForests({"a": forest}, {"co_a": 0.5}, ("co",))
    expected = sorted(model.predict(rows).collect())
    model.save(spark, out_dir)
    monkeypatch.setattr(Forest, "_transform", None)
    assert sorted(SiteForests.load(spark, out_dir).predict(rows).collect()) == expected
