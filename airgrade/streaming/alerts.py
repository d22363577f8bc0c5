"""Alerts for when a site's live 8-hour average enters or leaves the Very High band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airgrade.operators.spells import alert_changes
from airgrade.operators.versions import SITE_KEY, get_latest_records
from airgrade.sources.store import (
    append_batch_if_absent,
    publish,
    read_all_batches,
    read_previous_batch,
)
from airgrade.sources.workspace import new_shared_path
from airgrade.streaming import averages

ALERTS_SCHEMA = (
    "pair_id bigint, site string, hour_at timestamp_ntz, alert string, co_8h double"
)


def _get_open_alerts(alerts: DataFrame) -> DataFrame:
    return get_latest_records(alerts, SITE_KEY, ["hour_at"]).filter(
        col("alert") == "raised"
    )


def start_alerts(
    messages: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each site's state transitions to ``alerts`` as soon as their hour closes.

    Each batch writes a snapshot of the open alerts to ``open_alerts``. A batch reads only state
    written by earlier batches, so replaying it after a restart produces the same alerts.
    """
    open_alerts_path = f"{out_dir}/open_alerts"

    def update_alerts(closed_hours: DataFrame, batch_id: int) -> None:
        previous_open = read_previous_batch(
            closed_hours.sparkSession, open_alerts_path, batch_id, ALERTS_SCHEMA
        )
        changes = append_batch_if_absent(
            alert_changes(closed_hours, previous_open), f"{out_dir}/alerts", batch_id
        )
        append_batch_if_absent(
            _get_open_alerts(previous_open.unionByName(changes)),
            open_alerts_path,
            batch_id,
        )

    return averages.start_hour_closing(messages, out_dir, interval, update_alerts)


def stream_exceedance_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Raise an alert when a site's live average enters the Very High band and clear it on exit.

    Alerts for open or reopened hours are written to ``provisional_alerts``.
    """
    out_dir = out_dir or new_shared_path(spark, "alerts")
    for feed in averages.replay_feed(spark, data_dir, out_dir, deliveries):
        start_alerts(feed, out_dir).awaitTermination()
    open_hours = averages.publish_open_hours(spark, out_dir)
    final_alerts = averages.settled(
        read_all_batches(spark, f"{out_dir}/alerts", ALERTS_SCHEMA), open_hours
    )
    provisional_alerts = alert_changes(open_hours, _get_open_alerts(final_alerts))
    return final_alerts.unionByName(
        publish(provisional_alerts, f"{out_dir}/provisional_alerts")
    )
