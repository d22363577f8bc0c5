"""Corpus table reader and transformations shared by multiple operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, desc, floor, lit, log2, xxhash64

from airgrade.operators.joins import broadcast_if_small
from airgrade.sources.workspace import ScratchFolder


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def fold(num_folds: int) -> Column:
    """Assign each document a fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents with duplicate or null IDs."""
    return xxhash64(coalesce("text", lit("")))


def document_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return a boolean ``label`` per ``doc_id`` from a 0/1 column. Conflicts resolve to true."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg((F.max(label_col) == 1).alias("label"))


def commonest(counts: DataFrame, key_col: str, limit: int) -> pa.ChunkedArray:
    """Return the top ``limit`` keys by count ``n``, considering only positive counts.

    A plain top-k sends ``limit`` rows from every partition to a single task, so a log2 histogram
    of the counts is used to prune most candidates first.
    """
    with ScratchFolder(counts.sparkSession, "commonest") as scratch:
        binned_counts = scratch.keep(counts.withColumn("magnitude", floor(log2("n"))))
        min_magnitude, num_candidates = 0, 0
        histogram = binned_counts.groupBy("magnitude").count().collect()
        for magnitude, num_keys in sorted(histogram, reverse=True):
            if num_candidates < limit:
                min_magnitude, num_candidates = magnitude, num_candidates + num_keys
        candidates = binned_counts.filter(col("magnitude") >= min_magnitude)
        return candidates.orderBy(desc("n"), key_col).limit(limit).toArrow()[key_col]


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with a materialized table on ``doc_id`` (null-safe) and ``text_hash``."""
    rejected_keys = broadcast_if_small(rejected.select("doc_id", "text_hash")).alias(
        "rejected"
    )
    same_id = col("docs.doc_id").eqNullSafe(col("rejected.doc_id"))
    same_text = text_hash() == col("rejected.text_hash")
    return docs.alias("docs").join(rejected_keys, same_id & same_text, "left_anti")
