"""Versioned Parquet outputs whose writes are safe to retry after a failure.

Overwriting in place loses data if a job fails mid-write, and cannot read the table it replaces.
Instead, each write goes to a new ``version=N`` folder and is committed with a marker file. Readers
never see partial writes, and nothing is overwritten or deleted. Each table supports one writer at a
time; cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, xxhash64
from pyspark.sql.types import ArrayType, StructType

from airgrade.operators.joins import BROADCAST_KEYS
from airgrade.sources.filesystem import glob, touch
from airgrade.sources.workspace import with_settings

COMMIT_MARKER = "_COMMITTED"
# With a single file writer, a task would buffer and sort all its rows to write a few partitions.
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

Schema = StructType | str


def _fields(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def folder_number(folder: str) -> int:
    """Parse the integer from a partition folder name such as ``version=12``."""
    return int(_parse_partition_value(folder))


def list_committed_versions(spark: SparkSession, path: str) -> list[str]:
    """List a table's committed version folders, oldest first."""
    folders = map(posixpath.dirname, glob(spark, f"{path}/version=*/{COMMIT_MARKER}"))
    return sorted(folders, key=folder_number)


def get_latest_version(spark: SparkSession, path: str) -> str:
    """Return the folder of a table's latest committed version."""
    versions = list_committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published at {path}.")
    return versions[-1]


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version folder to write to, and commit it if the block exits without an error."""
    existing_versions = map(folder_number, glob(spark, f"{path}/version=*"))
    folder = f"{path}/version={max(existing_versions, default=0) + 1}"
    yield folder
    touch(spark, f"{folder}/{COMMIT_MARKER}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: Schema
) -> DataFrame:
    """Build a small DataFrame from literals, such as fitted values, without a Python worker."""
    fields = _fields(schema)
    structs = [
        struct(*[lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
        for row in rows
    ]
    struct_array = array(*structs).cast(ArrayType(fields.toNullable()))
    return spark.range(1, numPartitions=1).select(inline(struct_array))


def read_folders(
    spark: SparkSession, path: str, folders: Sequence[str], schema: Schema | None = None
) -> DataFrame:
    """Read the given folders of the table at ``path``. An empty table requires ``schema``."""
    reader = spark.read.option("basePath", path)
    if schema is None:
        return reader.parquet(*folders).drop("batch", "version")
    if not folders:
        return create_literal_df(spark, [], schema)
    return reader.schema(schema).parquet(*folders).select(*_fields(schema).names)


def write_folder(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a new Parquet folder.

    All partitioned writes must use this function so the writer setting is not reset mid-write.
    """
    with with_settings(df.sparkSession, _OPEN_FILES if partition_by else {}):
        df.write.partitionBy(*partition_by).parquet(folder)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Commit a DataFrame as a new version of the table and read it back."""
    spark = df.sparkSession
    with new_version(spark, path) as folder:
        write_folder(df, folder, partition_by)
    return read_folders(spark, path, [folder], df.schema)


def read_published(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read the latest version committed by :func:`publish`."""
    return read_folders(spark, path, list_committed_versions(spark, path)[-1:], schema)


def has_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Return whether :func:`append_batch_if_absent` has committed this batch."""
    return bool(list_committed_versions(spark, f"{path}/batch={batch_id}"))


def read_batch(
    spark: SparkSession, path: str, batch_id: int, schema: Schema
) -> DataFrame:
    """Read one committed batch, or return an empty DataFrame if it does not exist."""
    return read_published(spark, f"{path}/batch={batch_id}", schema)


def read_batches(
    spark: SparkSession, path: str, batch_ids: Iterable[int], schema: Schema
) -> DataFrame:
    """Read the committed batches in ``batch_ids`` without listing any other batches."""
    versions_by_batch = (
        list_committed_versions(spark, f"{path}/batch={batch_id}")
        for batch_id in batch_ids
    )
    return read_folders(
        spark,
        path,
        [folder for versions in versions_by_batch for folder in versions],
        schema,
    )


def read_previous_batch(
    spark: SparkSession, path: str, batch_id: int, schema: Schema
) -> DataFrame:
    """Read the last committed batch before ``batch_id``, searching backwards; empty if none."""
    previous_ids = (
        candidate
        for candidate in reversed(range(batch_id))
        if has_batch(spark, path, candidate)
    )
    return read_batch(spark, path, next(previous_ids, -1), schema)


def read_last_batch(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the latest committed batch of a table in which each batch is a full snapshot."""
    latest_batch_id = max(
        map(folder_number, glob(spark, f"{path}/batch=*")), default=-1
    )
    return read_previous_batch(spark, path, latest_batch_id + 1, schema)


def append_batch_if_absent(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a batch to the table unless it is already committed, and read it back."""
    if has_batch(df.sparkSession, path, batch_id):
        return read_batch(df.sparkSession, path, batch_id, df.schema)
    return publish(df, f"{path}/batch={batch_id}", partition_by)


def read_all_batches(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read all batches committed by :func:`append_batch_if_absent`."""
    return read_folders(
        spark, path, list_committed_versions(spark, f"{path}/batch=*"), schema
    )


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by a non-null ``obs_date``, where writes replace whole partitions.

    Write cost scales with the number of affected partitions, not the length of the history.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(list_committed_versions(self.spark, self.path))

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read the latest version of every date partition."""
        return read_folders(
            self.spark, self.path, list(self._current_folders().values()), schema
        )

    def read_touched(self, changes: DataFrame, schema: Schema) -> DataFrame:
        """Read the current rows for the dates in ``changes``, pruning all other partitions."""
        folder_by_date = self._current_folders()
        folders = []
        if folder_by_date:
            dates = (
                changes.select("obs_date")
                .distinct()
                .select(col("obs_date").cast("string"))
            )
            folders = [
                folder_by_date[date]
                for (date,) in dates.collect()
                if date in folder_by_date
            ]
        return read_folders(self.spark, self.path, folders, schema)

    def replace_days(self, df: DataFrame) -> DataFrame:
        """Replace the date partitions present in ``df`` and read them back."""
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return publish(df.hint("rebalance", "obs_date"), self.path, ["obs_date"])

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``changes`` into the affected date partitions and read those partitions back.

        ``merge`` reduces the union of existing and new rows to one row per key. If it is unaffected
        by row order and duplicates, so is the table, and a failed upsert is safe to retry.

        ``by`` optionally names columns of that key. Existing rows that match no change on date and
        those columns then bypass ``merge``, provided the changed keys are few enough to broadcast.
        """
        existing_df = self.read_touched(changes, changes.schema)
        # Hashing makes the join null-safe, and a collision only sends extra rows through the merge.
        changed_keys = changes.select(
            xxhash64("obs_date", *by).alias("changed_group")
        ).distinct()
        if not by or not self.exists() or changed_keys.count() > BROADCAST_KEYS:
            return self.replace_days(merge(changes.unionByName(existing_df)))
        is_changed = xxhash64("obs_date", *by) == col("changed_group")
        matched_df = existing_df.join(broadcast(changed_keys), is_changed, "left_semi")
        unmatched_df = existing_df.join(
            broadcast(changed_keys), is_changed, "left_anti"
        )
        return self.replace_days(
            merge(changes.unionByName(matched_df)).unionByName(unmatched_df)
        )

    def superseded_folders(self) -> list[str]:
        """List the superseded version and partition folders that a retention job can delete.

        Deleting them keeps the folder count, and therefore the listing cost, proportional to the
        number of dates rather than the number of writes.
        """
        current_partitions = set(self._current_folders().values())
        active_versions = set(map(posixpath.dirname, current_partitions))
        stale_versions = (
            set(list_committed_versions(self.spark, self.path)[:-1]) - active_versions
        )
        stale_partitions = {
            p for p in self._day_folders() if posixpath.dirname(p) in active_versions
        } - current_partitions
        return sorted(stale_versions | stale_partitions)

    def _day_folders(self) -> list[str]:
        """List the date partition folders of all committed versions, oldest version first."""
        versions = set(list_committed_versions(self.spark, self.path))
        partitions = glob(self.spark, f"{self.path}/version=*/obs_date=*")
        committed = [
            folder for folder in partitions if posixpath.dirname(folder) in versions
        ]
        return sorted(
            committed, key=lambda folder: folder_number(posixpath.dirname(folder))
        )

    def _current_folders(self) -> dict[str, str]:
        return {
            _parse_partition_value(folder): folder for folder in self._day_folders()
        }
