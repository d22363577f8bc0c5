"""DuckDB reference query for the job in :mod:`airgrade.streaming.averages`."""

from airgrade.plans.shared_sql import latest_messages, trailing_averages

STREAM_8H_BANDS = trailing_averages(
    latest_messages("arrived_at <= observed_at + INTERVAL 6 HOURS")
)
