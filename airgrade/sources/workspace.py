"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from airgrade.sources.filesystem import locate

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_ARROW_BYTES = "524288b"

# Maps (session, config key) to (reference count, original value).
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_settings_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airgrade-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/airgrade/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage to truncate its lineage and survive executor loss."""
    return _write_and_reload(frame, new_shared_path(frame.sparkSession, "intermediate"))


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class ScratchFolder:
    """Temporary shared directory for intermediate data, deleted when the ``with`` block exits.

    The job's result must not depend on it: finish with ``materialize`` or a persisted table.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_shared_path(spark, purpose)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = locate(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the scratch directory. It is valid until the block exits."""
        return _write_and_reload(frame, self.path())


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. If blocks overlap, the last to exit restores them."""
    with _settings_lock:
        for key, value in settings.items():
            ref_count, original = _active_overrides.get((spark, key)) or (
                0,
                spark.conf.get(key),
            )
            spark.conf.set(key, value)
            _active_overrides[spark, key] = ref_count + 1, original
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                ref_count, original = _active_overrides.pop((spark, key))
                if ref_count > 1:
                    _active_overrides[spark, key] = ref_count - 1, original
                else:
                    spark.conf.set(key, original)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection."""
    return with_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the size of Arrow batches sent to Python, since each has several off-heap copies."""
    return with_settings(spark, {ARROW_BYTES_SETTING: SMALL_ARROW_BYTES})


def build_with_small_arrow_batches(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Build a DataFrame under :func:`small_arrow_batches`.

    The result is materialized unless the caller already has that setting in effect.
    """
    if spark.conf.get(ARROW_BYTES_SETTING) == SMALL_ARROW_BYTES:
        return build()
    with small_arrow_batches(spark), eager_shuffle_cleanup(spark):
        return materialize(build())


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the block exits. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
