"""Read and write export text files in the landing folder.

Exports carry no source metadata, so it is parsed from the name: ``file-17_network-7_pair-3.csv``.
Files with other names are still read; their id is a hash of the path and network and pair are null.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    nullif,
    pmod,
    regexp_extract,
    substring_index,
    xxhash64,
)

from airgrade.operators.joins import new_rows
from airgrade.sources.filesystem import make_folder
from airgrade.sources.lines import read_numbered_lines
from airgrade.sources.store import (
    list_committed_versions,
    folder_number,
    new_version,
    read_folders,
)
from airgrade.sources.tables import read_table

FILES_PER_FOLDER = 10_000

_NAME_FORMAT = "file-%d_network-%d_pair-%d.csv"
_NAME_PATTERN = r"\Afile-(-?\d+)_network-(-?\d+)_pair-(-?\d+)\."


def export_ids(path: Column) -> list[Column]:
    """Extract ``file_id``, ``network_id`` and ``pair_id`` from an export's path."""
    file_name = substring_index(path, "/", -1)
    file_id, network_id, pair_id = (
        nullif(regexp_extract(file_name, _NAME_PATTERN, group), lit("")).try_cast(
            "long"
        )
        for group in (1, 2, 3)
    )
    return [
        coalesce(file_id, xxhash64(path)).alias("file_id"),
        network_id.alias("network_id"),
        pair_id.alias("pair_id"),
    ]


def read_export_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all exports in a folder as numbered lines, each with its file's ids."""
    return read_numbered_lines(spark, landing_dir, export_ids)


def _write_exports(files: DataFrame, path: str) -> None:
    """Write a new version containing the exports as text files and a table of their ids."""
    spark = files.sparkSession
    n_folders = max(math.ceil(files.count() / FILES_PER_FOLDER), 1)
    exports = files.select(
        "file_id",
        pmod(xxhash64("file_id"), lit(n_folders)).alias("folder"),
        format_string(_NAME_FORMAT, "file_id", "network_id", "pair_id").alias("name"),
        col("content").cast("binary"),
    )
    with new_version(spark, path) as version:
        # PyArrow uses the s3 scheme where Hadoop uses s3a.
        uri = make_folder(spark, f"{version}/part=files").replace("s3a://", "s3://")
        for folder_index in range(n_folders):
            make_folder(spark, f"{version}/part=files/{folder_index}")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = FileSystem.from_uri(uri)
            # Object store writes are atomic; elsewhere a task retry could leave a partial file.
            needs_temp_file = filesystem.type_name in ("local", "hdfs")
            for batch in batches:
                for _, folder, name, content in zip(
                    *batch.drop_null().to_pydict().values()
                ):
                    target = f"{root}/{folder}/{name}"
                    write_path = (
                        f"{root}/{folder}/.{uuid.uuid4().hex}"
                        if needs_temp_file
                        else target
                    )
                    with filesystem.open_output_stream(write_path) as stream:
                        stream.write(content)
                    if needs_temp_file:
                        filesystem.move(write_path, target)
                yield batch.select(["file_id"])

        exports.mapInArrow(write_partition, "file_id bigint").write.parquet(
            f"{version}/part=ids"
        )


def restore_exports(files: DataFrame, path: str) -> str:
    """Write rows of ``export_files`` back to text files, byte for byte, from the executors.

    Spark's text writer would append a newline and choose its own file names. Exports already
    restored to ``path`` are skipped. Returns a glob pattern matching the export folders of all
    committed versions.
    """
    spark = files.sparkSession
    if versions := list_committed_versions(spark, path):
        existing_ids = read_folders(
            spark, path, [f"{v}/part=ids" for v in versions], "file_id bigint"
        )
        with new_rows(files, existing_ids, "file_id") as new_files:
            if new_files is not None:
                _write_exports(new_files, path)
    else:
        _write_exports(files, path)
    version_numbers = ",".join(
        str(folder_number(version)) for version in list_committed_versions(spark, path)
    )
    return f"{path}/version={{{version_numbers}}}/part=files"


def restored_landing(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Restore ``export_files`` as text files in ``out_dir`` and return their glob pattern.

    This lets archived exports go through the same ingestion path as new deliveries.
    """
    return restore_exports(
        read_table(spark, data_dir, "export_files"), f"{out_dir}/landing"
    )


def export_lines(
    spark: SparkSession, data_dir: str, out_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read numbered export lines from ``landing_dir`` if given, otherwise from ``export_files``."""
    return read_export_lines(
        spark, landing_dir or restored_landing(spark, data_dir, out_dir)
    )
