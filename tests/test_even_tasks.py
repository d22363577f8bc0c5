"""Check that synthetic exports with skewed file sizes are balanced across tasks."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from airgrade.plans import classification, exports
from airgrade.sources import lines
from airgrade.sources.store import read_published

HOURS_PER_FILE = [2000] * 32 + [1] * 96


@pytest.fixture
def landing(tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "SMALL_SCAN_BYTES", 0, raising=False)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_id, n_hours in enumerate(HOURS_PER_FILE):
        export_path = landing_dir / f"file-{file_id}_network-1_pair-1.csv"
        export_path.write_text(
            "\n" * 15 + "01/02/2024,8,0.3,0.3,1,,0.5,0.5,1,\n" * n_hours
        )
    return str(landing_dir)


def assert_evenly_written(df):
    file_counts_df = df.selectExpr("input_file_name() AS file").groupBy("file").count()
    row_counts = [n for _, n in file_counts_df.collect()]
    n_tasks = min(df.sparkSession.sparkContext.defaultParallelism, 8)
    assert sum(row_counts) == sum(HOURS_PER_FILE)
    assert max(row_counts) <= 2 * sum(row_counts) / n_tasks


def test_labelling_balances_large_exports_across_tasks(
    spark, landing, out_dir, monkeypatch
):
    monkeypatch.setattr(
        classification, "tune_site_forests", Mock(side_effect=InterruptedError)
    )
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with pytest.raises(InterruptedError):
        classification.exports_to_confusion_grids(spark, "", out_dir, landing)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
    assert_evenly_written(read_published(spark, f"{out_dir}/labelled"))


def test_ingestion_balances_large_exports_across_tasks(spark, landing, out_dir):
    assert_evenly_written(exports.ingest_exports(spark, "", out_dir, landing))


def test_exports_listed_in_batches_are_balanced_across_tasks(spark, landing):
    lines_df = lines.read_numbered_lines(
        spark, landing, files_per_listing=len(HOURS_PER_FILE) - 1
    )
    assert_evenly_written(lines_df.filter("line_no >= 15"))
