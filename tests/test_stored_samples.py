"""Tests that jobs materialize a large sample once and train on the resulting compact files."""

from __future__ import annotations

import pytest

from airgrade.plans import classification, training
from tests.test_uncached_training import inspect_first_large_fit

JOBS = [
    (classification.exports_to_metrics, "/training-set-"),
    (classification.exports_to_confusion_grids, "/training-set-"),
    (training.tune_and_save_forests, "/training-set-"),
    (training.score_with_saved_forests, "/sample-"),
]


@pytest.mark.parametrize(("job", "folder"), JOBS)
def test_training_reads_materialized_sample(spark, odd_dir, monkeypatch, job, folder):
    is_cached, input_files = inspect_first_large_fit(spark, job, odd_dir, monkeypatch)
    assert not is_cached
    assert input_files and all(folder in path for path in input_files)
