"""Tables of current readings, upserted from duplicate, corrected and out-of-order messages.

These tables accept arbitrarily late data, so no watermark could bound a state store. The table
itself holds the state: each batch appends only its own changes, which are merged on read and
periodically compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airgrade.functions.clock import hour_index_of, hour_start
from airgrade.functions.numbers import finite
from airgrade.functions.text import to_note
from airgrade.layout import DEFAULT_FLAG, SITES
from airgrade.operators.sites import site_columns
from airgrade.operators.versions import (
    HOUR_KEY,
    MESSAGE_ORDER,
    SITE_KEY,
    get_latest_records,
)
from airgrade.sources.store import append_batch_if_absent
from airgrade.sources.tables import stream_table
from airgrade.sources.upserts import UpsertLog
from airgrade.sources.workspace import new_shared_path
from airgrade.streaming.runner import start

_MESSAGE_COLUMNS = site_columns(["message"])
_READINGS_SCHEMA = """
    pair_id bigint, site string, hour_at timestamp_ntz, message_id bigint,
    co double, flag int, note string, arrived_at timestamp_ntz, obs_date date
"""
_MESSAGE_TYPE = (
    "struct<arrived_at: timestamp_ntz, message_id: bigint, co: double, flag: int>"
)
_PAIRS_SCHEMA = f"""
    pair_id bigint, obs_date date, obs_time int, message_a {_MESSAGE_TYPE}, message_b {_MESSAGE_TYPE},
    co_a double, flag_a int, co_b double, flag_b int, n_sites int
"""


def _messages_to_readings(messages: DataFrame) -> DataFrame:
    return messages.dropna(subset="observed_at").select(
        *SITE_KEY,
        hour_start(hour_index_of(col("observed_at"))).alias("hour_at"),
        "message_id",
        finite("co").alias("co"),
        coalesce("flag", lit(DEFAULT_FLAG)).alias("flag"),
        to_note(col("note")).alias("note"),
        "arrived_at",
        col("observed_at").cast("date").alias("obs_date"),
    )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return get_latest_records(readings, [*SITE_KEY, "hour_at"], MESSAGE_ORDER)


def get_readings_table(spark: SparkSession, out_dir: str) -> UpsertLog:
    """Return the table maintained by :func:`start_reading_upserts`."""
    return UpsertLog(
        spark, f"{out_dir}/readings", _READINGS_SCHEMA, _get_latest_readings
    )


def start_reading_upserts(
    messages: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest message per site and hour into ``readings``.

    Messages with a null ``observed_at`` are written to ``quarantine``.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_if_absent(
            batch_df.filter(isnull("observed_at")), f"{out_dir}/quarantine", batch_id
        )
        get_readings_table(batch_df.sparkSession, out_dir).append(
            _messages_to_readings(batch_df), batch_id
        )

    return start(
        messages.writeStream.foreachBatch(upsert_batch), out_dir, "readings", interval
    )


def _with_site_columns(pairs: DataFrame) -> DataFrame:
    """Flatten both sites' message structs into the wide-format columns the models expect."""
    site_cols = {
        f"{name}_{s}": col(f"message_{s}")[name]
        for s in SITES
        for name in ("co", "flag")
    }
    n_sites = sum(isnotnull(column).cast("int") for column in _MESSAGE_COLUMNS)
    return pairs.withColumns({**site_cols, "n_sites": n_sites})


def _to_partial_pairs(messages: DataFrame) -> DataFrame:
    """Convert each message to a paired row with nulls for the other site."""
    observed_at = col("observed_at")
    message = struct(*MESSAGE_ORDER, finite("co").alias("co"), "flag")
    partial_pairs = messages.filter(
        observed_at.isNotNull() & col("site").isin(*SITES)
    ).select(
        "pair_id",
        observed_at.cast("date").alias("obs_date"),
        hour(observed_at).alias("obs_time"),
        *[
            when(col("site") == site, message).alias(f"message_{site}")
            for site in SITES
        ],
    )
    return _with_site_columns(partial_pairs)


def _merge_partial_pairs(pairs: DataFrame) -> DataFrame:
    """Keep each site's latest message. ``max`` works because the version fields come first."""
    return _with_site_columns(
        pairs.groupBy(*HOUR_KEY).agg(*[F.max(c).alias(c) for c in _MESSAGE_COLUMNS])
    )


def get_pairs_table(spark: SparkSession, out_dir: str) -> UpsertLog:
    """Return the table maintained by :func:`start_site_pairing`."""
    return UpsertLog(spark, f"{out_dir}/pairs", _PAIRS_SCHEMA, _merge_partial_pairs)


def start_site_pairing(
    messages: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert one wide row per pair and hour into ``pairs``, however late either site reports."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_pairs_table(batch_df.sparkSession, out_dir).append(batch_df, batch_id)

    partial_pairs = _to_partial_pairs(messages)
    return start(
        partial_pairs.writeStream.foreachBatch(upsert_batch), out_dir, "pairs", interval
    )


def stream_upsert_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest reading per site and hour from the live feed."""
    out_dir = out_dir or new_shared_path(spark, "current-readings")
    feed = stream_table(spark, data_dir, "live_readings")
    start_reading_upserts(feed, out_dir).awaitTermination()
    return get_readings_table(spark, out_dir).read().drop("obs_date")


def stream_pair_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the two sites' messages into the wide-format rows the models expect."""
    out_dir = out_dir or new_shared_path(spark, "paired-readings")
    feed = stream_table(spark, data_dir, "live_readings")
    start_site_pairing(feed, out_dir).awaitTermination()
    return get_pairs_table(spark, out_dir).read().drop(*_MESSAGE_COLUMNS)
