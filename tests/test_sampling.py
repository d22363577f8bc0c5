"""Tests for random splits and exact quantiles."""

from __future__ import annotations

import math
import random

import pytest

from airgrade.operators import sampling
from airgrade.operators.ranks import exact_quantile
from airgrade.plans import splits, splits_sql
from airgrade.sources.tables import read_table
from tests.support import assert_rows, group_rows, run_query


def test_stratum_fractions_are_share_weighted_or_flat(spark):
    counts_df = spark.createDataFrame(
        [("0_0", 60), ("0_1", 30), ("3_3", 10), (None, 5)], "stratum string, n long"
    )
    assert_rows(
        sampling.stratum_fractions(counts_df),
        [("0_0", 60, 0.48), ("0_1", 30, 0.24), ("3_3", 10, 0.08)],
    )
    assert_rows(
        sampling.stratum_fractions(counts_df, mode="flat").select("fraction"),
        [(0.8,)] * 3,
    )
    with pytest.raises(ValueError, match="split mode"):
        sampling.stratum_fractions(counts_df, mode="even")


def test_stratum_without_fraction_is_never_sampled(spark):
    df = spark.createDataFrame(
        enumerate(["0_0", "1_1", None] * 20), "id long, stratum string"
    )
    sampled_df = sampling.stratified_sample(df, {"0_0": 1.0}, ["id"]).filter("is_train")
    assert_rows(sampled_df.groupBy("stratum").count(), [("0_0", 20)])


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_each_stratum_is_sampled_at_its_fraction(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    strata = group_rows(
        splits.stratified_sample(spark, data_dir).collect(), lambda row: row.stratum
    )
    expected = run_query(data_dir, splits_sql.STRATUM_FRACTIONS)
    assert len(strata) == len(expected)
    for stratum, n, fraction, _ in expected:
        rows = sorted(strata[stratum])
        assert [row.fraction for row in rows] == pytest.approx([fraction] * n)
        for subset in (rows, rows[: n // 2], rows[::2]):
            tolerance = 4 * math.sqrt(len(subset) * fraction * (1 - fraction)) + 2
            assert (
                abs(sum(row.is_train for row in subset) - len(subset) * fraction)
                <= tolerance
            )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_flat_split_samples_80_percent_per_stratum_into_balanced_folds(
    spark, request, folder
):
    rows = splits.flat_split_with_folds(
        spark, request.getfixturevalue(folder)
    ).collect()
    assignments = {(row.split, row.fold) for row in rows}
    assert assignments == {("train", 0), ("train", 1), ("holdout", None)}
    for stratum in group_rows(rows, lambda row: row.stratum).values():
        folds = [row.fold for row in stratum if row.split == "train"]
        assert abs(len(folds) - 0.8 * len(stratum)) <= 2 * math.sqrt(len(stratum)) + 1
        assert abs(folds.count(0) - folds.count(1)) <= 5 * math.sqrt(len(folds)) + 1


@pytest.mark.parametrize(
    "job", [splits.stratified_sample, splits.flat_split_with_folds]
)
def test_sampling_is_deterministic_after_repartitioning(spark, odd_dir, tmp_path, job):
    archive_df = read_table(spark, odd_dir, "hourly_readings")
    archive_df.repartition(5).write.parquet(str(tmp_path / "hourly_readings.parquet"))
    assert_rows(job(spark, str(tmp_path)), job(spark, odd_dir).collect())


def test_holdout_matches_except_distinct(spark):
    values = [1.0, 1.0, 2.0, 2.0, 3.0, None, None, math.nan, math.nan]
    df = spark.createDataFrame(enumerate(values), "id int, value double")
    is_train = df.id.isin(2, 5)
    holdout_df = sampling.holdout_except(df, is_train, ["value"])
    assert_rows(holdout_df, [(1.0,), (3.0,), (math.nan,)])
    assert_rows(
        holdout_df, df.drop("id").subtract(df.filter(is_train).drop("id")).collect()
    )


@pytest.mark.parametrize(
    ("share", "rank"), [(0.001, 1), (0.2, 200), (0.55, 550), (1.0, 1000)]
)
def test_exact_quantile_matches_sorted_rank(spark, share, rank):
    rng = random.Random(1)
    values = [
        rng.randrange(-(2**bits), 2**bits)
        for bits in (3, 20, 40, 63)
        for _ in range(250)
    ]
    values[:2] = -(2**63), 2**63 - 1
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value long")
    assert exact_quantile(df, df.value, share) == sorted(values)[rank - 1]


@pytest.mark.parametrize(("n_ids", "chosen"), [(1, 1), (15, 3), (16, 4)])
def test_exact_sample_rounds_id_count_up(spark, n_ids, chosen):
    df = spark.range(n_ids).union(spark.range(1))
    condition = sampling.exact_sample_condition(df, "id", 0.2, "test")
    assert df.filter(condition).distinct().count() == chosen
