"""Pipeline from raw documents to token IDs: filter, deduplicate, decontaminate and encode.

Every stage except the last preserves its input columns, including extra ones, and empty input
produces empty output. See the operators' docstrings for how nulls and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrade.llm import decontamination, near_dedup, quality, queries, suffix_dedup
from airgrade.llm.corpus import read_corpus
from airgrade.sources.workspace import (
    ScratchFolder,
    build_with_small_arrow_batches,
    materialize,
    small_arrow_batches,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and documents that fail the base rules or cutoffs certified on ``labels``."""
    return quality.drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80 percent of their 5-word shingles."""
    with small_arrow_batches(spark):
        return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also appear in an earlier document."""
    return build_with_small_arrow_batches(
        spark, lambda: suffix_dedup.drop_repeated_passages(docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a ``benchmark`` item."""
    with small_arrow_batches(spark):
        return decontamination.drop_contaminated(
            docs, read_corpus(spark, sf_dir, "benchmark")
        )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count, and digests of the IDs and decoded text."""
    return build_with_small_arrow_batches(
        spark, lambda: queries.tokenize_documents(docs)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchFolder(spark, "corpus") as scratch, small_arrow_batches(spark):
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
