"""Tests for evaluation metrics against hand-computed results and MLlib's evaluator."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from airgrade.operators import evaluation
from tests.support import assert_rows

MLLIB_METRIC_NAMES = {
    "accuracy": "accuracy",
    "precision": "weightedPrecision",
    "recall": "weightedRecall",
    "f1": "f1",
}


@pytest.fixture
def counts(spark):
    """Return confusion counts where band 2 is never predicted and band 3 never occurs."""
    rows = [(0, 0)] * 4 + [(0, 1), (1, 0)] + [(1, 1), (2, 1)] * 2
    return evaluation.confusion_counts(
        spark.createDataFrame(rows, "label int, prediction int"), []
    )


def test_metrics_match_hand_computed_values(counts):
    metrics = evaluation.model_metrics(counts, []).first().asDict()
    assert metrics == pytest.approx(
        {
            "n": 10,
            "accuracy": 0.6,
            "error": 0.4,
            "precision": 0.52,
            "recall": 0.6,
            "f1": 0.55,
        }
    )


def test_confusion_matrix_is_always_square(counts):
    assert_rows(
        evaluation.confusion_pivot(counts, []),
        [(0, 4, 1, 0, 0), (1, 1, 2, 0, 0), (2, 0, 2, 0, 0), (3, 0, 0, 0, 0)],
    )


def test_metrics_match_mllib(spark):
    rng = random.Random(1)
    rows = zip(
        rng.choices([0.0, 1.0, 1.0, 3.0], k=300), rng.choices([0.0, 1.0, 2.0], k=300)
    )
    scored_df = spark.createDataFrame(rows, "label double, prediction double")
    actual = evaluation.model_metrics(
        evaluation.confusion_counts(scored_df, []), []
    ).first()
    for name, mllib_name in MLLIB_METRIC_NAMES.items():
        expected = MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(
            scored_df
        )
        assert actual[name] == pytest.approx(expected, abs=1e-12)


def test_site_comparison_rounds_half_to_even(spark):
    report_df = spark.createDataFrame(
        [
            ("a", "train", "error", 0.125),
            ("b", "train", "error", 1 - 0.865),
            ("a", "x", "f1", 0.5),
        ],
        "site string, split string, metric string, value double",
    )
    assert_rows(
        evaluation.pivot_report_by_site(report_df),
        [("train", "error", 0.12, 0.14), ("x", "f1", 0.5, None)],
    )
