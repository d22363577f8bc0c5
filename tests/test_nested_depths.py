"""Tests for cross-validating several tree depths on the large-table path, using synthetic data."""

from __future__ import annotations

from unittest.mock import Mock

from airgrade.layout import FOLDS
from airgrade.models import forests, tuning


def test_shallower_candidates_score_identically_without_separate_fit(
    spark, monkeypatch
):
    fit_spy = Mock(wraps=forests.fit_counted)
    monkeypatch.setattr(forests, "fit_counted", fit_spy)
    monkeypatch.setattr(forests, "MAX_UNCOUNTED_ROWS", 0)
    df = spark.range(2000, numPartitions=1).selectExpr(
        "id % 17 AS x",
        "id % 23 AS y",
        "id % 2 AS fold",
        "int((id % 17 + id % 23) / 10) AS band",
    )
    shallow, deep = tuning.param_grid([3], [1, 3])
    grid_results = tuning.cross_validate(df, "band", [shallow, deep], ["x", "y"])
    assert [call.args[-1].max_depth for call in fit_spy.call_args_list] == [3] * FOLDS

    standalone_result = tuning.cross_validate(df, "band", [shallow], ["x", "y"])[
        shallow
    ]
    assert grid_results[shallow].f1 == standalone_result.f1 < grid_results[deep].f1
    assert (
        grid_results[shallow].importances.tolist()
        == standalone_result.importances.tolist()
    )
