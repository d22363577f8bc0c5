"""Streaming ingestion of export files, with validation and risk band assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airgrade.operators.cleaning import (
    OUTCOME_PARTITION_COLUMNS,
    accepted,
    validate_export_lines,
)
from airgrade.operators.labelling import with_bands
from airgrade.sources.landing import export_ids, restored_landing
from airgrade.sources.lines import (
    small_file_stream_settings,
    number_chunk_lines,
    stream_text_chunks,
)
from airgrade.sources.store import append_batch_if_absent, read_all_batches
from airgrade.sources.tables import FILES_PER_BATCH
from airgrade.sources.workspace import cached, new_shared_path
from airgrade.streaming.runner import start

_BANDED_LINES_SCHEMA = """
    file_id bigint, line_no bigint, pair_id bigint, obs_date date, obs_time int,
    band_a int, band_b int, outcome string
"""


def start_export_intake(
    chunks: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append banded and quarantined export lines from :func:`stream_text_chunks` to ``lines``."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            validated_df = validate_export_lines(
                number_chunk_lines(batch_df, export_ids)
            )
            append_batch_if_absent(
                with_bands(validated_df),
                f"{out_dir}/lines",
                batch_id,
                OUTCOME_PARTITION_COLUMNS,
            )

    return start(
        chunks.writeStream.foreachBatch(ingest_batch), out_dir, "lines", interval
    )


def stream_export_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Clean and band new exports in the landing directory; return all rows accepted so far."""
    out_dir = out_dir or new_shared_path(spark, "export-stream")
    landing_dir = landing_dir or restored_landing(spark, data_dir, out_dir)
    with small_file_stream_settings(spark):
        chunks = stream_text_chunks(spark, landing_dir, FILES_PER_BATCH)
        start_export_intake(chunks, out_dir).awaitTermination()
    return accepted(read_all_batches(spark, f"{out_dir}/lines", _BANDED_LINES_SCHEMA))
