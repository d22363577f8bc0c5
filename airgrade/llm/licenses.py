"""Detect licence notices in documents using a positional index of rare template words.

The first pass computes the document frequency of each template word. Templates are indexed by
their highest-IDF words (see ``license_index``), and a second pass looks up each document's words
in that index. A notice matches if its key phrases appear verbatim and enough of its other words
are within a few positions of their expected offsets. Words are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from airgrade.llm import arrays
from airgrade.llm.batches import map_text_batches, text_as_utf8
from airgrade.llm.license_index import (
    UNKNOWN_WORD_ID,
    TemplateIndex,
    build_vocabulary,
    lookup_word_ids,
)
from airgrade.llm.license_templates import TEMPLATES, Template
from airgrade.llm.words import LOWER_ALPHANUMERIC, split_words

MIN_SCORE = 0.7

_MATCH_FIELDS = ["template", "label", "start", "end", "score"]
_RESULT_SCHEMA = """
    doc_id long, n_words long,
    matches array<struct<template: int, label: string, start: long, end: long, score: double>>
"""


def inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word across all documents."""
    # The extra index ``vocab_size`` holds the total document count.
    vocab_size = len(vocabulary)

    def count_doc_frequencies(batch: pa.RecordBatch, texts: list[bytes]) -> Sequence:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        word_ids = lookup_word_ids(words, vocabulary)
        in_vocab = word_ids != UNKNOWN_WORD_ID
        doc_word_pairs = np.unique(
            arrays.parent_indices(words.per_text())[in_vocab] * vocab_size
            + word_ids[in_vocab]
        )
        counts = np.append(
            np.bincount(doc_word_pairs % vocab_size, minlength=vocab_size), len(texts)
        )
        return [np.flatnonzero(counts), counts[counts > 0]]

    counts_df = map_text_batches(
        docs.select(text_as_utf8()), count_doc_frequencies, "word int, n long"
    )
    frequencies = np.zeros(vocab_size + 1)
    for word_id, n in counts_df.groupBy("word").sum("n").collect():
        frequencies[word_id] = n
    return 1 + np.log((1 + frequencies[vocab_size]) / (1 + frequencies[:vocab_size]))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``score`` for each input row.

    Each match has a ``template`` index, a ``label``, a word range ``[start, end)`` and a ``score``:
    the IDF-weighted fraction of template words matched. Each document gets the sorted distinct
    labels and the maximum score of its matches. Null or empty text has no words, no matches and
    score 0. IDs pass through unchanged, including nulls and duplicates.
    """
    index = TemplateIndex(
        templates, inverse_document_frequencies(docs, build_vocabulary(templates))
    )
    labels = pa.array([template.label for template in templates], pa.string())

    def scan_batch(batch: pa.RecordBatch, texts: list[bytes]) -> Sequence:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        matches = index.find(words, min_score)
        template_ids = pa.array(matches["template"])
        fields = [
            template_ids,
            labels.take(template_ids),
            matches["start"],
            matches["end"],
            matches["score"],
        ]
        match_structs = pa.StructArray.from_arrays(fields, _MATCH_FIELDS)
        counts = np.bincount(matches["doc"], minlength=len(texts))
        return [
            batch["doc_id"],
            words.per_text(),
            arrays.list_array(match_structs, counts),
        ]

    return map_text_batches(
        docs.select("doc_id", text_as_utf8()), scan_batch, _RESULT_SCHEMA
    ).withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.score"), lit(0.0)),
        }
    )
