"""Deduplication and upserts for hourly records that were delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from airgrade.functions.clock import has_valid_date_and_hour, hour_index, hour_index_of
from airgrade.functions.numbers import finite
from airgrade.layout import FIELDS, MEASURES
from airgrade.operators.sites import unpivot_sites, site_columns

HOUR_KEY = ("pair_id", "obs_date", "obs_time")
SITE_KEY = ("pair_id", "site")
ARCHIVE_ORDER = ("loaded_at", "row_id")
MESSAGE_ORDER = ("arrived_at", "message_id")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``order_by``.

    Partial aggregation discards older versions before the shuffle, so even a key with millions of
    duplicates contributes only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*df.columns)


def get_latest_hours(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the archive's latest ``columns`` per ``pair_id`` and hour index ``hour``.

    Missing or non-finite measures are null.
    """
    values = [
        finite(name).alias(name) if name in MEASURES else name for name in columns
    ]
    versions = readings.filter(has_valid_date_and_hour()).select(
        "pair_id",
        hour_index("obs_date", col("obs_time")).alias("hour"),
        struct(*ARCHIVE_ORDER).alias("version"),
        struct(*values).alias("values"),
    )
    latest = versions.groupBy("pair_id", "hour").agg(
        max_by("values", "version").alias("values")
    )
    return latest.select("pair_id", "hour", "values.*")


def get_latest_site_hours(
    readings: DataFrame, site_fields: Sequence[str], shared: Sequence[str] = ()
) -> DataFrame:
    """Unpivot :func:`get_latest_hours` by site, with ``site_fields`` and the ``shared`` columns."""
    hours = get_latest_hours(
        readings, list(dict.fromkeys([*shared, *site_columns(site_fields)]))
    )
    return unpivot_sites(hours, ["pair_id", "hour", *shared], site_fields)


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the feed's latest ``co`` reading per site and hour index ``hour``.

    Missing or non-finite readings are null.
    """
    readings = messages.dropna(subset="observed_at").select(
        *SITE_KEY,
        hour_index_of(col("observed_at")).alias("hour"),
        finite("co").alias("co"),
        *MESSAGE_ORDER,
    )
    return get_latest_records(readings, [*SITE_KEY, "hour"], MESSAGE_ORDER).drop(
        *MESSAGE_ORDER
    )


def _as_versions(
    df: DataFrame, action: str, id_col: str, timestamp_col: str
) -> DataFrame:
    return df.select(
        "pair_id",
        *FIELDS,
        lit(action).alias("action"),
        col(id_col).alias("source_id"),
        col(timestamp_col).alias("version_at"),
    )


def archive_versions(readings: DataFrame) -> DataFrame:
    """Project archive rows with a valid date and hour to the :func:`merge_versions` schema.

    Values are left exactly as stored.
    """
    return _as_versions(
        readings.filter(has_valid_date_and_hour()), "kept", "row_id", "loaded_at"
    )


def staged_versions(cleaned: DataFrame) -> DataFrame:
    """Project accepted staged rows to the :func:`merge_versions` schema."""
    return _as_versions(cleaned, "inserted", "staged_id", "received_at")


def merge_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version of each hour, preferring staged over archive rows on timestamp ties.

    ``action`` records the upsert outcome: ``kept`` for an unchanged archive row, ``updated`` for a
    replaced one, or ``inserted`` for a new hour. The merge is idempotent: merging the result with
    any of its inputs gives the same result, including ``action``.
    """
    is_staged = col("action") != "kept"
    value_cols = [name for name in versions.columns if name not in HOUR_KEY]
    hours = versions.groupBy(*HOUR_KEY).agg(
        max_by(struct(*value_cols), struct("version_at", is_staged, "source_id")).alias(
            "winner"
        ),
        bool_or(col("action") != "inserted").alias("was_archived"),
    )
    action = when(is_staged & col("was_archived"), "updated").otherwise(col("action"))
    latest = hours.select(*HOUR_KEY, "was_archived", "winner.*")
    return latest.withColumn("action", action).select(*versions.columns)
