"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileGroup(NamedTuple):
    """Glob patterns for a group of files and folders, and their total size in bytes."""

    patterns: list[str]
    size: int


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    filesystem, hadoop_path = locate(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _split_by_file_count(
    filesystem, status, max_files: int
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(path, file count, bytes)``, recursing into folders that exceed ``max_files``."""
    hadoop_path = status.getPath()
    summary = filesystem.getContentSummary(hadoop_path)
    if summary.getFileCount() <= max_files:
        yield hadoop_path.toString(), summary.getFileCount(), summary.getLength()
        return
    children = filesystem.listStatusIterator(hadoop_path)
    while children.hasNext():
        child = children.next()
        if not child.getPath().getName().startswith((".", "_")):
            yield from _split_by_file_count(filesystem, child, max_files)


def list_file_groups(
    spark: SparkSession, pattern: str, max_files: int
) -> Iterator[FileGroup]:
    """Yield all matches of a glob pattern in one or more groups of at most ``max_files`` files."""
    filesystem, hadoop_path = locate(spark, pattern)
    matches = filesystem.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"Nothing matches {pattern}.")
    paths, n_files, size = [], 0, 0
    for status in matches:
        for path, part_files, part_size in _split_by_file_count(
            filesystem, status, max_files
        ):
            if n_files + part_files > max_files:
                yield FileGroup(paths, size)
                paths, n_files, size = [], 0, 0
            paths.append(escape_glob(path))
            n_files = n_files + part_files
            size = size + part_size
    yield FileGroup(paths, size)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    filesystem, hadoop_path = locate(spark, path)
    filesystem.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    filesystem, hadoop_path = locate(spark, path)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()
