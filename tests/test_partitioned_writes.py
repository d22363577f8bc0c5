"""Tests that writes with few partitions stream rows to files instead of buffering in memory."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import col

from airgrade.sources.store import publish
from airgrade.sources.workspace import with_settings
from tests.support import assert_rows


def test_output_files_are_opened_before_task_consumes_all_rows(spark, out_dir):
    def append_sentinel_when_files_exist(batches):
        for batch in batches:
            yield batch
        deadline = time.monotonic() + 30
        while time.monotonic() < deadline:
            if len(list(Path(out_dir).rglob("part-*.parquet"))) == 3:
                yield pa.record_batch({"id": [0]}, schema=batch.schema)
                return
            time.sleep(0.1)

    df = spark.range(300_000, numPartitions=1).mapInArrow(
        append_sentinel_when_files_exist, "id bigint"
    )
    stored_df = publish(df.withColumn("kind", col("id") % 3), out_dir, ["kind"])
    assert_rows(
        stored_df.groupBy("kind").count(), [(0, 100_001), (1, 100_000), (2, 100_000)]
    )


def test_config_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    first_context = with_settings(spark, {conf_key: "8"})
    first_context.__enter__()
    with with_settings(spark, {conf_key: "8"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "8"
    assert spark.conf.get(conf_key) == original_value
