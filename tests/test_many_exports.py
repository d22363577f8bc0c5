"""Tests for streaming many small synthetic export files from a landing directory."""

from __future__ import annotations

from pyspark import TaskContext

from airgrade.streaming.intake import stream_export_files
from tests.support import setting


def count_launched_tasks(spark):
    probe_rdd = spark.sparkContext.parallelize([0], 1)
    return probe_rdd.map(lambda _: TaskContext.get().taskAttemptId()).first()


def test_small_files_do_not_launch_one_task_per_file(spark, tmp_path, out_dir):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_id in range(200):
        export_path = landing_dir / f"file-{file_id}_network-1_pair-1.csv"
        export_path.write_text("\n" * 15 + "01/02/2024,8,0.3,0.3,1,,0.5,0.5,1,\n")

    baseline = count_launched_tasks(spark)
    with setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000"
    ):
        stored_df = stream_export_files(spark, str(tmp_path), out_dir, str(landing_dir))
    assert (
        count_launched_tasks(spark) - baseline
        < 40 + 12 * spark.sparkContext.defaultParallelism
    )
    assert sorted(row.file_id for row in stored_df.collect()) == list(range(200))
