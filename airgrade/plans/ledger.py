"""Incremental export ingestion, with a file ledger for exactly-once processing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    sha2,
    size,
    struct,
    when,
)

from airgrade.functions.text import text_lines
from airgrade.operators.cleaning import OUTCOME_PARTITION_COLUMNS, validate_export_lines
from airgrade.operators.joins import new_rows
from airgrade.sources.lines import explode_lines
from airgrade.sources.store import (
    list_committed_versions,
    new_version,
    read_folders,
    write_folder,
)
from airgrade.sources.tables import ensure_min_partitions
from airgrade.sources.workspace import cached

LEDGER_SCHEMA = """
    file_id bigint, pair_id bigint, digest string, status string,
    lines_total bigint, rows_loaded bigint, lines_rejected bigint
"""


@dataclass(frozen=True)
class ExportLoader:
    """Loads each export exactly once.

    A run's lines and ledger entries are committed atomically as one version, so an interrupted run
    never exposes partial results.
    """

    spark: SparkSession
    path: str

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row per processed file."""
        return self._read("ledger", LEDGER_SCHEMA)

    def lines(self) -> DataFrame:
        """Return the validated lines of all loaded files, both accepted and quarantined."""
        return self._read("lines").drop("part")

    def load(self, files: DataFrame) -> None:
        """Ingest the ``export_files`` rows that are not yet in the ledger."""
        ledger = self.ledger()
        with new_rows(files, ledger, "file_id") as pending:
            if pending is not None:
                self._take_in(pending, ledger)

    def _take_in(self, pending: DataFrame, ledger: DataFrame) -> None:
        with cached(describe(pending)) as digests, cached(
            _build_ledger_entries(digests, ledger)
        ) as entries:
            # Populate the cache so Spark knows its size and can avoid shuffling file contents.
            entries.count()
            ids_to_load = entries.filter(col("status") == "loaded").select("file_id")
            new_files = ensure_min_partitions(pending).join(
                ids_to_load, "file_id", "semi"
            )
            validated = validate_export_lines(explode_lines(new_files))
            with new_version(self.spark, self.path) as version_dir:
                write_folder(
                    validated, f"{version_dir}/part=lines", OUTCOME_PARTITION_COLUMNS
                )
                stored = self.spark.read.schema(validated.schema).parquet(
                    f"{version_dir}/part=lines"
                )
                _with_line_counts(entries, stored).write.parquet(
                    f"{version_dir}/part=ledger"
                )

    def _read(self, part: str, schema: str | None = None) -> DataFrame:
        paths = [
            f"{version_dir}/part={part}"
            for version_dir in list_committed_versions(self.spark, self.path)
        ]
        return read_folders(self.spark, self.path, paths, schema)


def describe(files: DataFrame) -> DataFrame:
    """Replace each file's content with its SHA-256 digest and line count to reduce shuffle size."""
    return files.select(
        "file_id",
        "pair_id",
        "received_at",
        sha2("content", 256).alias("digest"),
        size(text_lines(coalesce("content", lit(""))))
        .cast("long")
        .alias("lines_total"),
    )


def _build_ledger_entries(pending: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build new ledger entries, marking duplicates of a pair's earlier files as ``repeat``."""
    dedup_keys = ["pair_id", "digest"]
    originals = (
        pending.groupBy(*dedup_keys)
        .agg(min_by("file_id", struct("received_at", "file_id")).alias("file_id"))
        .join(ledger.filter(col("status") == "loaded"), dedup_keys, "left_anti")
        .select("file_id", lit(True).alias("is_original"))
    )
    status = when(col("is_original") | isnull("digest"), "loaded").otherwise("repeat")
    flagged = pending.join(originals, "file_id", "left")
    return flagged.select("file_id", *dedup_keys, status.alias("status"), "lines_total")


def _with_line_counts(entries: DataFrame, validated: DataFrame) -> DataFrame:
    counts = validated.groupBy("file_id").agg(
        count_if(isnull("reason")).alias("rows_loaded"),
        count("reason").alias("lines_rejected"),
    )
    return entries.join(counts, "file_id", "left").fillna(
        0, ["rows_loaded", "lines_rejected"]
    )
