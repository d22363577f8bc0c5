"""Tests for missing value imputation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airgrade.layout import FIELDS
from airgrade.operators.imputation import fit_means, impute_mean
from airgrade.operators.joins import join_group_statistics
from airgrade.operators.labelling import band_counts
from airgrade.operators.partner_imputation import impute_from_partner
from airgrade.plans import exports, gaps
from airgrade.sources.landing import read_export_lines
from airgrade.sources.store import read_published
from tests.support import assert_rows, run_query, setting

# A synthetic CSV export with common data quality issues.
DIRTY_SHEET = "comment\n" * 15 + (
    "01/01/2011,1,0.1,0.2,1,,0.5,0.4,1,\n"
    "01/01/2011,2,0.3,0.6,1,,0.7,0.61,1,\n"
    "01/01/2011,3,,#DIV/0!,,No data,0.3,0.49,1,\n"
    "on 13/02/2011,4,cal,0.7,0, 'cal') ,,#DIV/0!,,Zero Air\n"
    "03/02/2011,5,-0.1,0.0,1.0,,Service,,,Service\n"
)


def test_dirty_export_is_cleaned_imputed_and_labelled(spark, tmp_path, out_dir):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_text(DIRTY_SHEET)
    validated = exports.store_validated_lines(
        read_export_lines(spark, str(csv_path)), out_dir
    )
    labelled_df, means = exports.store_labelled_table(validated, out_dir)

    assert means == pytest.approx(
        {"co_a": 0.1, "co_8h_a": 0.375, "co_b": 0.5, "co_8h_b": 0.5}
    )
    assert_rows(
        labelled_df.select(col("obs_date").cast("string"), *FIELDS[1:], "stratum"),
        [
            ("2011-01-01", 1, 0.1, 0.2, 1, "", 0.5, 0.4, 1, "", "0_1"),
            ("2011-01-01", 2, 0.3, 0.6, 1, "", 0.7, 0.61, 1, "", "2_3"),
            ("2011-01-01", 3, 0.1, 0.375, 0, "No data", 0.3, 0.49, 1, "", "1_2"),
            ("2011-02-13", 4, 0.1, 0.7, 0, "cal", 0.5, 0.5, 0, "Zero Air", "3_2"),
            ("2011-02-03", 5, -0.1, 0.0, 1, "", 0.5, 0.5, 0, "Service", "0_2"),
        ],
    )
    vector = labelled_df.filter("obs_time = 4").first().features
    assert list(vector) == pytest.approx([4, 0.1, 0, 0.5, 0, 13, 2, 2011])


def test_constant_column_on_band_edge_is_imputed_into_same_band(spark):
    values = [(0.2, None)] * 3 + [(math.nan, None)]
    df = spark.createDataFrame(values, "co_8h_a double, co_8h_b double")
    assert fit_means(df, df.columns) == {"co_8h_a": 0.2, "co_8h_b": None}
    assert_rows(band_counts(df), [("a", 0, 4, 1)])


def test_null_key_forms_separate_group(spark):
    values = [(None, 1.0), (None, None), (1, 5.0), (1, math.inf), (2, None)]
    imputed_df = impute_mean(
        spark.createDataFrame(values, "key int, co double"), ["co"], by=["key"]
    )
    assert_rows(imputed_df, [(None, 1.0), (None, 1.0), (1, 5.0), (1, 5.0), (2, None)])


@pytest.mark.parametrize("broadcast_groups", [2, 1000])
def test_statistics_join_covers_all_rows_with_partial_or_full_broadcast(
    spark, broadcast_groups
):
    keys = [0] * 100 + [None] * 3 + [n // 2 for n in range(2, 100)]
    df = spark.createDataFrame(enumerate(keys), "id int, key int")
    stats_df = df.groupBy("key").agg(
        count("*").alias("n_rows"), F.min("id").alias("first")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = join_group_statistics(df, stats_df, ["key"], broadcast_groups)
        assert_rows(
            joined_df, [(n, key, keys.index(key)) for n, key in enumerate(keys)]
        )


def test_partner_imputation_converges_on_exactly_linear_data(spark):
    observed_rows = [(1, 2 * b + 1, b) for b in map(float, range(40))]
    df = spark.createDataFrame(
        [*observed_rows, (1, None, 10.5), (1, 8.0, math.nan)],
        "pair_id long, co_a double, co_b double",
    )
    imputed_df = impute_from_partner(df, iterations=8)
    assert imputed_df.filter("gap_a").first().co_a == pytest.approx(22.0)
    assert imputed_df.filter("gap_b").first().co_b == pytest.approx(3.5)


def test_stored_means_match_training_split(spark, odd_dir, out_dir):
    imputed_df = gaps.impute_training_means(spark, odd_dir, out_dir)
    reference_sql = """
        SELECT avg(co_a), avg(co_8h_a), avg(co_b), avg(co_8h_b) FROM filled WHERE split = 'train'"""
    assert_rows(
        read_published(spark, f"{out_dir}/means"),
        run_query(odd_dir, reference_sql, filled=imputed_df),
    )


def test_more_local_imputation_methods_have_lower_error(spark, medium_dir):
    rows = (
        gaps.compare_fill_methods(spark, medium_dir)
        .orderBy("mean_absolute_error")
        .collect()
    )
    for site in "ab":
        ranked_methods = [row.method for row in rows if row.site == site]
        assert ranked_methods == ["partner_site", "site_mean", "column_mean"]


def test_imputation_comparison_uses_only_finite_readings(spark, odd_dir):
    rows = gaps.compare_fill_methods(spark, odd_dir, held_out_share=0.4).collect()
    assert len(rows) == 6
    assert all(
        0 < row.mean_absolute_error <= row.root_mean_square_error < 10 for row in rows
    )
