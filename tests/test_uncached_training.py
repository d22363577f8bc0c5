"""Tests that training sets above the size threshold are not cached in executor memory."""

from __future__ import annotations

import pytest

from airgrade.models import forests, training_set
from airgrade.plans import experiments


def inspect_first_large_fit(spark, job, data_dir, monkeypatch):
    """Return (is_cached, input_files) for the training data of the job's first forest fit."""

    def intercept_fit(train_df, *_):
        plan = train_df._jdf.queryExecution().optimizedPlan().toString()
        raise InterruptedError(("InMemoryRelation" in plan, train_df.inputFiles()))

    monkeypatch.setattr(forests, "fit_counted", intercept_fit)
    for module in (forests, training_set):
        monkeypatch.setattr(module, "MAX_UNCOUNTED_ROWS", 0)
    with pytest.raises(InterruptedError) as exc_info:
        job(spark, data_dir)
    return exc_info.value.args[0]


def test_backtest_does_not_materialize_history_per_month(spark, odd_dir, monkeypatch):
    job = experiments.walk_forward_backtest
    is_cached, input_files = inspect_first_large_fit(spark, job, odd_dir, monkeypatch)
    assert not is_cached
    assert input_files and all("hourly_readings" in path for path in input_files)
