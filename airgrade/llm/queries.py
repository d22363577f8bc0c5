"""Queries that run each corpus operator on a full table, given a SparkSession and a data directory.

Text and token ids are reported as SHA-256 digests so that results are cheap to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat_ws,
    length,
    sha2,
    size,
    sort_array,
)

from airgrade.llm import (
    bpe,
    decontamination,
    html_text,
    language,
    licenses,
    near_dedup,
    quality,
    suffix_dedup,
    toxicity,
    warc,
)
from airgrade.llm.corpus import fold, read_corpus
from airgrade.llm.license_templates import BASE_PHRASES
from airgrade.sources.tables import ensure_min_partitions
from airgrade.sources.workspace import new_shared_path

TOKENIZER_FILE = "word_bpe_49k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus(spark, data_dir, "documents"))


def _array_size(col_name: str) -> Column:
    return size(col_name).cast("long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return suffix_dedup.remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``out_dir``, read them back and return their metadata."""
    out_dir = out_dir or new_shared_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), out_dir)
    return warc.records_to_pages(warc.read_archives(spark, out_dir)).drop(
        "url", "payload"
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count and digests of the ids and decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    codec = bpe.Codec.for_corpus(docs, bpe.read_vocabulary(path))
    return codec.round_trip(docs).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    return tokenize_documents(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, calibrated per language."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.assess_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
        "own_cutoffs",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages using a model trained on two thirds of the documents."""
    docs = _read_documents(spark, data_dir)
    is_held_out = fold(3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.train(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        concat_ws(",", "mixture.lang").alias("languages"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = fold(5).eqNullSafe(0)
    model = toxicity.train(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _array_size("sentences").alias("n_toxic_sentences"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every page."""
    return html_text.extract_main_text(
        ensure_min_partitions(read_corpus(spark, data_dir, "pages"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets have a Jaccard similarity of at least 80%."""
    config = near_dedup.SimilarityConfig(shingle_words=2)
    return near_dedup.near_duplicates(_read_documents(spark, data_dir), config)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and match positions for the three base phrases."""
    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        concat_ws(",", sort_array(array_distinct("base.label"))).alias("base_labels"),
        concat_ws(",", "labels").alias("labels"),
        "score",
    )
