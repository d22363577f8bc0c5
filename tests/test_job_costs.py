"""Tests for steps that would dominate runtime or disk usage at scale, using synthetic data."""

from __future__ import annotations

import pytest

from airgrade.models import forests
from airgrade.plans import experiments, training
from airgrade.sources.workspace import SHUFFLE_CLEANUP_SETTING


def test_lag_feature_shuffles_are_cleaned_up_before_training(
    spark, odd_dir, monkeypatch
):
    def raise_with_cleanup_setting(df):
        raise InterruptedError(f"freed: {spark.conf.get(SHUFFLE_CLEANUP_SETTING)}")

    monkeypatch.setattr(experiments, "materialize", raise_with_cleanup_setting)
    with pytest.raises(InterruptedError, match="freed: true"):
        experiments.forest_with_history(spark, odd_dir)


def test_large_pooled_forest_uses_batch_scoring(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(forests, "MAX_UNCOUNTED_ROWS", 0)
    monkeypatch.setattr(forests.Forest, "_transform", None)
    scored_df = training.pooled_site_forest(spark, odd_dir)
    assert (
        scored_df.filter("prediction BETWEEN 0 AND 3").count() == scored_df.count() > 0
    )
