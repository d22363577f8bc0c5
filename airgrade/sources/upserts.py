"""A merge-on-read table for streaming upserts, with per-batch cost proportional to batch size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airgrade.sources.filesystem import glob
from airgrade.sources.store import (
    DailyTable,
    Schema,
    append_batch_if_absent,
    folder_number,
    read_all_batches,
)

COMPACT_EVERY = 100


@dataclass(frozen=True)
class UpsertLog:
    """A log of deduplicated per-batch changes, merged into a date-partitioned base table on read.

    Every ``compact_every`` batches, the log is compacted into the base table and a new log starts.
    ``merge`` reduces rows to one per key and must be unaffected by row order and duplicates; each
    key must belong to a single non-null ``obs_date``. Every step is then safe to retry on failure.
    """

    spark: SparkSession
    path: str
    schema: Schema
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = COMPACT_EVERY

    def append(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's changes unless they are already committed, and read them back."""
        start_batch_id = self._log_start(default=batch_id)
        if batch_id >= start_batch_id + self.compact_every:
            self._days().upsert(self._recent(), self.merge)
            start_batch_id = batch_id
        return append_batch_if_absent(
            self.merge(changes), self._log(start_batch_id), batch_id
        )

    def read(self) -> DataFrame:
        """Read the current rows. Only date partitions with uncompacted changes are shuffled."""
        changes = self._recent()
        if not self._days().exists():
            return self.merge(changes)
        changed_dates = [
            date for (date,) in changes.select("obs_date").distinct().collect()
        ]
        base_df = self._days().read(self.schema)
        is_changed = col("obs_date").isin(changed_dates)
        merged_df = self.merge(base_df.filter(is_changed).unionByName(changes))
        return base_df.filter(~is_changed).unionByName(merged_df)

    def read_unmerged(self, changes: DataFrame) -> DataFrame:
        """Read a superset of the rows for the dates in ``changes``, including superseded rows."""
        return self._recent().unionByName(
            self._days().read_touched(changes, self.schema)
        )

    def _days(self) -> DailyTable:
        return DailyTable(self.spark, f"{self.path}/days")

    def _log(self, start_batch_id: int | str) -> str:
        return f"{self.path}/changes/since={start_batch_id}"

    def _log_start(self, default: int = 0) -> int:
        return max(
            map(folder_number, glob(self.spark, self._log("*"))), default=default
        )

    def _recent(self) -> DataFrame:
        return read_all_batches(self.spark, self._log(self._log_start()), self.schema)
