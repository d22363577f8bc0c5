"""Read text files as numbered lines, for any number of files of any size.

A small file is read whole and split into lines within one task. Large or compressed files are read
by input split and numbered from cumulative line counts. Spark holds file listings in driver memory,
so a large folder tree is read in groups of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from airgrade.functions.text import text_lines
from airgrade.sources.filesystem import FileGroup, escape_glob, list_file_groups
from airgrade.sources.workspace import new_shared_path, with_settings

WHOLE_FILE_BYTES = 8 * 1024 * 1024
FILES_PER_LISTING = 100_000
# Scans partition small files by file count, which would produce tiny tasks and output files.
BYTES_PER_TASK = 32 * 1024 * 1024
# Scans up to this estimated size finish quickly regardless of how their files are partitioned.
SMALL_SCAN_BYTES = 64 * 1024 * 1024

# Stored readings are compact, so even a split this small holds several hundred thousand rows.
_BY_SIZE = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "4k",
}

# File extensions that Hadoop recognises as compressed text.
_COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"
_FILE = "_metadata.file_path"

# Maps a file path to the columns that identify the file in the output.
FileColumns = Callable[[Column], Sequence[Column]]


def path_column(path: Column) -> list[Column]:
    """Identify a file by its path."""
    return [path.alias("file")]


def _read_in_groups(
    spark: SparkSession,
    path: str,
    read: Callable[[FileGroup], DataFrame],
    max_files: int,
) -> DataFrame:
    """Apply ``read`` to each file group and combine the results.

    Multiple groups are staged to Parquet one at a time so that their file listings can be freed.
    """
    groups = list_file_groups(spark, path, max_files)
    lines = read(next(groups))
    second_group = next(groups, None)
    if second_group is None:
        return lines
    staging_dir = new_shared_path(spark, "lines")
    for group_df in chain([lines], map(read, chain([second_group], groups))):
        with balanced_partition_settings(group_df):
            group_df.write.mode("append").parquet(staging_dir)
    return spark.read.schema(lines.schema).parquet(staging_dir)


def scan_lines(
    spark: SparkSession, path: str, identify: FileColumns = path_column
) -> DataFrame:
    """Read ``path`` recursively into one row per line, with the file's id columns and ``line``."""

    def read_group(group: FileGroup) -> DataFrame:
        text_df = spark.read.text(group.patterns, recursiveFileLookup=True)
        return text_df.select(*identify(col(_FILE)), col("value").alias("line"))

    return _read_in_groups(spark, path, read_group, FILES_PER_LISTING)


def explode_lines(files: DataFrame, content: str = "content") -> DataFrame:
    """Explode a column of file contents into a zero-based ``line_no`` and ``line``."""
    other_cols = [name for name in files.columns if name != content]
    lines = files.select(
        *other_cols, posexplode(text_lines(col(content))).alias("line_no", "line")
    )
    return lines.withColumn("line_no", col("line_no").cast("long"))


def _is_small_file(whole_file_bytes: int) -> Column:
    """Match small, uncompressed files on metadata alone, so other files are never opened."""
    is_uncompressed = ~col("_metadata.file_name").rlike(_COMPRESSED)
    return (col("_metadata.file_size") <= whole_file_bytes) & is_uncompressed


def _to_text_chunks(df: DataFrame, value_col: str, whole: bool) -> DataFrame:
    """Project a scan to chunks: one row per small file (``is_whole``) or per large-file line."""
    return df.select(
        col(_FILE).alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        lit(whole).alias("is_whole"),
        col(value_col).cast("string").alias("value"),
    )


def _number_small_file_lines(chunks: DataFrame, identify: FileColumns) -> DataFrame:
    return explode_lines(chunks.select(*identify(col("file")), "value"), "value")


def _number_large_file_lines(chunks: DataFrame, identify: FileColumns) -> DataFrame:
    """Number the lines of large files without shuffling a whole file into one partition.

    A task reads its split in order, so a monotonically increasing id gives the position within the
    split. The window that computes each split's starting line runs only over per-split line counts.
    """
    split_keys = ["file", "split_start"]
    indexed_df = chunks.withColumn("position", monotonically_increasing_id())
    split_stats = indexed_df.groupBy(*split_keys).agg(
        count("*").alias("n"), F.min("position").alias("origin")
    )
    lines_before = F.sum("n").over(
        Window.partitionBy("file").orderBy("split_start")
    ) - col("n")
    offsets = split_stats.select(
        *split_keys, (lines_before - col("origin")).alias("shift")
    )
    return indexed_df.join(offsets, split_keys).select(
        *identify(col("file")),
        (col("position") + col("shift")).alias("line_no"),
        col("value").alias("line"),
    )


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    identify: FileColumns = path_column,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    files_per_listing: int = FILES_PER_LISTING,
) -> DataFrame:
    """Read ``path`` recursively into one row per line, numbered within each file by ``line_no``."""
    is_small = _is_small_file(whole_file_bytes)
    min_partitions = 4 * spark.sparkContext.defaultParallelism

    def read_group(group: FileGroup) -> DataFrame:
        files = spark.read.load(group.patterns, "binaryFile", recursiveFileLookup=True)
        n_partitions = max(math.ceil(group.size / BYTES_PER_TASK), min_partitions)
        small_file_chunks = _to_text_chunks(
            files.filter(is_small), "content", whole=True
        ).coalesce(n_partitions)
        lines = _number_small_file_lines(small_file_chunks, identify)
        large_file_paths = [
            escape_glob(row.path)
            for row in files.filter(~is_small).select("path").collect()
        ]
        if not large_file_paths:
            return lines
        large_file_chunks = _to_text_chunks(
            spark.read.text(large_file_paths), "value", whole=False
        )
        return lines.unionByName(_number_large_file_lines(large_file_chunks, identify))

    return _read_in_groups(spark, path, read_group, files_per_listing)


def balanced_partition_settings(lines: DataFrame) -> AbstractContextManager[None]:
    """Temporarily balance partitions by size for a large ``lines`` scan and its derived tables.

    By default Spark sorts small files by size and partitions them by file count, so the first task
    gets all the largest ones, and its oversized output file skews every downstream step.
    """
    estimated_bytes = lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return with_settings(
        lines.sparkSession, _BY_SIZE if estimated_bytes > SMALL_SCAN_BYTES else {}
    )


def small_file_stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for streaming many small files.

    By default Spark uses one listing task per file in a batch and reads 32 files per task, and each
    task's result sent to the driver is far larger than a file's listing entry.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.maxPartitionBytes": str(BYTES_PER_TASK),
        "spark.sql.files.openCostInBytes": "64k",
    }
    return with_settings(spark, settings)


def stream_text_chunks(
    spark: SparkSession,
    path: str,
    files_per_batch: int,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Stream files as text chunks for :func:`number_chunk_lines`. No file spans micro-batches."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    is_small = _is_small_file(whole_file_bytes)

    def read_chunks(whole: bool) -> DataFrame:
        text_df = reader.text(path, wholetext=whole, recursiveFileLookup=True)
        return _to_text_chunks(
            text_df.filter(is_small if whole else ~is_small), "value", whole
        )

    return read_chunks(whole=True).unionByName(read_chunks(whole=False))


def number_chunk_lines(
    chunks: DataFrame, identify: FileColumns = path_column
) -> DataFrame:
    """Return file id columns, ``line_no`` and ``line`` for a :func:`stream_text_chunks` batch."""
    small_file_lines = _number_small_file_lines(chunks.filter("is_whole"), identify)
    return small_file_lines.unionByName(
        _number_large_file_lines(chunks.filter(~col("is_whole")), identify)
    )
