"""Tests on synthetic data that an upsert merges only the existing rows an update could replace."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest

from airgrade.operators.versions import get_latest_records
from airgrade.sources import store
from tests.support import assert_rows

SCHEMA = "pair_id bigint, obs_time int, revision int, obs_date date"
KEY = ["pair_id", "obs_date", "obs_time"]


@pytest.mark.parametrize(("most_groups", "n_merged"), [(3, 6), (2, 7)])
def test_unchanged_pairs_bypass_merge_within_broadcast_limit(
    spark, out_dir, monkeypatch, most_groups, n_merged
):
    def create_df(*rows):
        return store.create_literal_df(
            spark, [(*row, date(2024, 1, 1)) for row in rows], SCHEMA
        )

    monkeypatch.setattr(store, "BROADCAST_KEYS", most_groups)
    table = store.DailyTable(spark, out_dir)
    merge_spy = Mock(wraps=lambda df: get_latest_records(df, KEY, ["revision"]))
    table.upsert(
        create_df((1, 0, 1), (1, 1, 1), (2, 0, 1), (None, 0, 1)),
        merge_spy,
        by=["pair_id"],
    )
    table.upsert(
        create_df((1, 0, 2), (3, 0, 2), (None, 0, 2)), merge_spy, by=["pair_id"]
    )
    assert merge_spy.call_args.args[0].count() == n_merged
    expected_df = create_df((1, 0, 2), (1, 1, 1), (2, 0, 1), (3, 0, 2), (None, 0, 2))
    assert_rows(table.read(SCHEMA), expected_df.collect())
