"""Real-time classification of incoming raw rows with saved random forest models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airgrade.models.features import build_archive_examples
from airgrade.models.site_forests import SiteForests
from airgrade.operators.cleaning import (
    OUTCOME_PARTITION_COLUMNS,
    accepted,
    validate_staged_rows,
)
from airgrade.sources.store import (
    append_batch_if_absent,
    list_committed_versions,
    read_all_batches,
)
from airgrade.sources.tables import read_table, stream_table, ensure_min_partitions
from airgrade.sources.workspace import new_shared_path
from airgrade.streaming.runner import start

_PREDICTIONS_SCHEMA = (
    "staged_id bigint, site string, co double, label int, prediction int"
)


def clean_and_store_batch(
    staged_df: DataFrame, out_dir: str, batch_id: int
) -> DataFrame:
    """Validate a batch, write it to ``staged`` and return the accepted rows.

    The write is idempotent and includes quarantined rows.
    """
    validated_df = validate_staged_rows(ensure_min_partitions(staged_df))
    return accepted(
        append_batch_if_absent(
            validated_df, f"{out_dir}/staged", batch_id, OUTCOME_PARTITION_COLUMNS
        )
    )


def classify_staged(forests: SiteForests, cleaned_df: DataFrame) -> DataFrame:
    """Return the imputed ``co`` reading, ``label`` (if known) and prediction per row and site."""
    return forests.score(forests.prepare(cleaned_df), ["staged_id"], "co")


def start_scoring(
    staged_df: DataFrame, models_dir: str, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Score a stream with the forests saved in ``models_dir`` and append to ``predictions``."""
    forests = SiteForests.load(staged_df.sparkSession, models_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = clean_and_store_batch(batch_df, out_dir, batch_id)
        append_batch_if_absent(
            classify_staged(forests, cleaned_df), f"{out_dir}/predictions", batch_id
        )

    return start(
        staged_df.writeStream.foreachBatch(score_batch),
        out_dir,
        "predictions",
        interval,
    )


def stream_score_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Clean staged rows as they arrive and predict both sites' risk bands.

    Without ``models_dir``, the first run fits forests on the full archive and saves them to
    ``models``. Later runs reuse them, so all predictions in ``out_dir`` come from the same forests.
    """
    out_dir = out_dir or new_shared_path(spark, "live-scoring")
    if models_dir is None:
        models_dir = f"{out_dir}/models"
        if not list_committed_versions(spark, models_dir):
            examples, means = build_archive_examples(
                read_table(spark, data_dir, "hourly_readings")
            )
            SiteForests.fit(examples, means).save(spark, models_dir)
    staged_df = stream_table(spark, data_dir, "staged_rows")
    start_scoring(staged_df, models_dir, out_dir).awaitTermination()
    return read_all_batches(spark, f"{out_dir}/predictions", _PREDICTIONS_SCHEMA)
