"""Tests for Arrow batch sizes and Python worker memory usage, using synthetic texts."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from airgrade.llm.batches import map_partitions, map_text_batches, text_as_utf8
from airgrade.sources.workspace import ARROW_BYTES_SETTING, small_arrow_batches


def long_texts(spark):
    """Return a single-partition DataFrame containing 4 MB of text."""
    ids_df = spark.range(1000, numPartitions=1)
    return ids_df.selectExpr("id AS doc_id", "repeat(md5(string(id)), 125) AS text")


def test_passage_dedup_limits_arrow_batch_size(spark, monkeypatch):
    map_in_arrow = DataFrame.mapInArrow
    original_setting = spark.conf.get(ARROW_BYTES_SETTING)

    def check_batch_size(batch):
        if batch.nbytes > 1 << 20:
            raise MemoryError(f"{batch.nbytes} bytes at once")
        return batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(DataFrame, "mapInArrow", map_with_size_check)
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, long_texts(spark), "")
    assert deduped_df.filter("length(text) = 4000").count() == 1000
    assert spark.conf.get(ARROW_BYTES_SETTING) == original_setting


def test_small_arrow_batches_are_coalesced_to_target_size(spark):
    texts_df = long_texts(spark).select(text_as_utf8())
    with small_arrow_batches(spark):
        batch_sizes = map_text_batches(
            texts_df, lambda rows, _: [[len(rows)]], "n long", 3 << 20
        ).collect()
    assert len(batch_sizes) == 2 and sum(n for (n,) in batch_sizes) == 1000


def test_worker_releases_freed_memory_after_task(spark):
    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            >> 10
        )

    def fragment_heap(batches):
        buffers = [b"x" * 50_000 for _ in range(3000)]
        retained_buffers.extend(buffers[49::50])
        yield [[get_rss_mb()]]

    class InProcessDataFrame:
        def mapInArrow(self, func, schema):
            return list(func(iter([])))

    retained_buffers = []
    [peak_usage] = map_partitions(InProcessDataFrame(), fragment_heap, "mb long")
    assert get_rss_mb() < peak_usage["mb"][0].as_py() - 100
