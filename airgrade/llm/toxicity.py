"""Document- and sentence-level toxicity scoring, trained on document labels only.

A logistic model scores each sentence from its words and their prefixes, which capture inflected
forms. A document is toxic if any sentence is (noisy-or), so a single insult is not averaged out in
a long text, and the same model identifies the toxic sentences.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, log, when, xxhash64

from airgrade.llm import arrays, noisy_or
from airgrade.llm.batches import map_text_batches, text_as_utf8
from airgrade.llm.corpus import document_labels
from airgrade.llm.words import LOWER_ALPHANUMERIC, Words, split_words
from airgrade.sources.workspace import ScratchFolder

MAX_TRAINING_DOCUMENTS = 50_000
MAX_FEATURES = 5_000
PREFIX_BYTES = range(3, 9)
SENTENCE_ENDS = b".!?\n"

# A candidate feature's likelihood ratio statistic must pass the chi-square test at p = 0.001.
_MIN_EVIDENCE = 10.8
# In a large sample even common words pass that test, so also require a minimum odds ratio.
_MIN_ODDS_RATIO = 3
# Within a document, a stem is counted once per distinct word that has it, up to this cap.
_MAX_WORD_FORMS = 3
_PENALTY_PER_TOXIC_EXAMPLE = 0.008
_RIDGE = 0.001
# ``opens`` marks the first feature of each sentence.
_BAG_SCHEMA = """
    doc_id long, label boolean, n_sentences long, opens array<boolean>, feature array<int>
"""
_RESULT_SCHEMA = """
    doc_id long, score double,
    sentences array<struct<start: int, end: int, score: double, text: string>>
"""


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


@dataclass(frozen=True)
class _Sentences:
    """The sentences in a batch that contain at least one word.

    Holds each word's sentence index, and each sentence's document index and byte range.
    """

    of_word: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], words: Words) -> _Sentences:
        is_end = bytes(byte in SENTENCE_ENDS for byte in range(256))
        ends = np.flatnonzero(
            np.frombuffer(b"\n".join([*texts, b""]).translate(is_end), bool)
        )
        word_offsets = np.concatenate([[0], np.searchsorted(words.starts, ends)])
        nonempty_idx = np.flatnonzero(np.diff(word_offsets))
        first_word = word_offsets[nonempty_idx]
        doc_idx = np.searchsorted(words.bounds, first_word, "right") - 1
        doc_offsets = arrays.offsets([len(text) + 1 for text in texts])
        start = words.starts[first_word]
        end = np.minimum(ends[nonempty_idx] + 1, doc_offsets[doc_idx + 1] - 1)
        word_to_sentence = arrays.parent_indices(np.diff(word_offsets)[nonempty_idx])
        return cls(
            word_to_sentence,
            doc_idx,
            start - doc_offsets[doc_idx],
            end - doc_offsets[doc_idx],
        )


def _term_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return (term index, feature) pairs for each term's hash and proper prefixes, in term order."""
    data, lengths = arrays.binary_parts(words.terms)
    leading_bytes = arrays.sliding_uint64(data)[arrays.offsets(lengths)[:-1]]
    prefixes = (leading_bytes >> 8 * (8 - size) for size in PREFIX_BYTES)
    features = np.column_stack([words.term_hashes(), *prefixes]).view(np.int64)
    term_idx, feature_type = np.nonzero(lengths[:, None] > [0, *PREFIX_BYTES])
    return term_idx, features[term_idx, feature_type]


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (left, right) integer pairs in sorted order, with their counts."""
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_unit_features(
    words: Words,
    word_to_unit: np.ndarray,
    term_idx: np.ndarray,
    feature_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map (term, feature) index pairs to distinct (text unit, feature) index pairs.

    The third array counts the distinct words in the unit that have the feature.
    """
    features_per_term = np.bincount(term_idx, minlength=len(words.terms))
    matched_words = np.flatnonzero(features_per_term[words.codes])
    units, codes, _ = _count_pairs(
        word_to_unit[matched_words], words.codes[matched_words]
    )
    unit_features = feature_idx[
        arrays.concat_ranges(
            arrays.offsets(features_per_term)[codes], features_per_term[codes]
        )
    ]
    return _count_pairs(np.repeat(units, features_per_term[codes]), unit_features)


def _sentence_features(
    texts: Sequence[bytes], vocabulary: np.ndarray
) -> tuple[_Sentences, np.ndarray, np.ndarray]:
    """Return the sentences and the (sentence, feature) index pairs for ``vocabulary`` features."""
    words = split_words(texts, LOWER_ALPHANUMERIC)
    sentences = _Sentences.of(texts, words)
    term_idx, features = _term_features(words)
    vocab_idx = (
        pc.index_in(pa.array(features), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    in_vocab = vocab_idx >= 0
    sentence_idx, feature_idx, _ = _count_unit_features(
        words, sentences.of_word, term_idx[in_vocab], vocab_idx[in_vocab]
    )
    return sentences, sentence_idx, feature_idx


def _count_features(rows: pa.RecordBatch, texts: list[bytes]) -> Sequence:
    words = split_words(texts, LOWER_ALPHANUMERIC)
    term_idx, features = _term_features(words)
    encoded = pa.array(features).dictionary_encode()
    features, indices = encoded.dictionary, encoded.indices.to_numpy()
    doc_idx, feature_idx, n_forms = _count_unit_features(
        words, arrays.parent_indices(words.per_text()), term_idx, indices
    )
    is_toxic = rows["label"].to_numpy(zero_copy_only=False)[doc_idx]
    capped_counts = np.minimum(n_forms, _MAX_WORD_FORMS)
    counts = (
        np.bincount(feature_idx, capped_counts * mask, len(features))
        for mask in (is_toxic, ~is_toxic)
    )
    return [features, *(count.astype(np.int64) for count in counts)]


def _select_candidate_features(examples: DataFrame, max_features: int) -> pa.Table:
    """Select the features most significantly overrepresented in toxic documents.

    The ``evidence`` column holds each feature's likelihood ratio (G-test) statistic.
    """
    n_toxic, n_total = examples.agg(count_if("label"), F.count("*")).first()
    base_rate = (n_toxic + 1) / (n_total + 2)
    toxic, clean = col("toxic"), col("clean")

    def compute_g_term(count: Column, rate: float) -> Column:
        return when(count > 0, count * log(count / (toxic + clean) / rate)).otherwise(0)

    g_statistic = 2 * (
        compute_g_term(toxic, base_rate) + compute_g_term(clean, 1 - base_rate)
    )
    meets_odds_ratio = toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * clean
    return (
        map_text_batches(
            examples, _count_features, "feature long, toxic long, clean long"
        )
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(meets_odds_ratio & (g_statistic >= _MIN_EVIDENCE))
        .select("feature", g_statistic.alias("evidence"))
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )


def _build_bags(examples: DataFrame, features: np.ndarray) -> noisy_or.Bags:
    """Collect each example's candidate feature occurrences to the driver, without its text."""

    def featurize(rows: pa.RecordBatch, texts: list[bytes]) -> Sequence:
        sentences, sentence_idx, feature_idx = _sentence_features(texts, features)
        feature_counts = np.bincount(sentences.doc[sentence_idx], minlength=len(texts))
        bag_sizes = np.bincount(sentences.doc, minlength=len(texts))
        is_sentence_start = arrays.list_array(
            arrays.changes(sentence_idx), feature_counts
        )
        return [
            rows["doc_id"],
            rows["label"],
            bag_sizes,
            is_sentence_start,
            arrays.list_array(feature_idx, feature_counts),
        ]

    table = (
        map_text_batches(examples, featurize, _BAG_SCHEMA).toArrow().sort_by("doc_id")
    )
    is_sentence_start = pc.list_flatten(table["opens"]).to_numpy()
    bag_idx = pc.list_parent_indices(table["opens"]).to_numpy()[is_sentence_start]
    feature_idx = pc.list_flatten(table["feature"]).to_numpy().astype(np.int64)
    labels = table["label"].to_numpy()
    bag_sizes = table["n_sentences"].to_numpy()
    return noisy_or.Bags(
        labels, bag_sizes, bag_idx, np.cumsum(is_sentence_start) - 1, feature_idx
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_documents`` labelled ids, sampled by hash.

    Labels come from ``labels.toxic``. Null labels are ignored, and duplicate texts count once.
    Without toxic examples, every score is close to zero.
    """
    sample = (
        document_labels(labels, "toxic")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled = docs.select("doc_id", text_as_utf8()).join(broadcast(sample), "doc_id")
    deduplicated = labelled.groupBy("text", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    with ScratchFolder(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.keep(deduplicated)
        candidates = _select_candidate_features(examples, max_features)
        features = candidates["feature"].to_numpy()
        bags = _build_bags(examples, features)
    # Features with weaker evidence are regularized more strongly.
    penalty_factors = (_MIN_EVIDENCE / candidates["evidence"].to_numpy()) ** 2
    penalties = _PENALTY_PER_TOXIC_EXAMPLE * bags.label.sum() * penalty_factors
    weights, bias, leak = noisy_or.fit(bags, penalties, _RIDGE)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias, leak)


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and toxic ``sentences``, using only its full text.

    ``sentences`` lists those whose own score reaches ``threshold``, with their byte ranges. Text
    that is null or has no words gets the leak probability: the small chance that a document is
    toxic without any toxic sentence.
    """

    def score_batch(rows: pa.RecordBatch, texts: list[bytes]) -> Sequence:
        sentences, sentence_idx, feature_idx = _sentence_features(texts, model.features)
        prior_logits = noisy_or.prior_logits(model.bias, np.bincount(sentences.doc))[
            sentences.doc
        ]
        hazards = noisy_or.hazard(
            prior_logits
            + np.bincount(sentence_idx, model.weights[feature_idx], len(prior_logits))
        )
        doc_hazards = np.bincount(sentences.doc, hazards, len(texts)) + noisy_or.hazard(
            model.leak
        )

        scores = noisy_or.probability(hazards)
        is_toxic = scores >= threshold
        doc_idx = sentences.doc[is_toxic]
        start = sentences.start[is_toxic]
        end = sentences.end[is_toxic]
        segments = (texts[i][lo:hi].rstrip() for i, lo, hi in zip(doc_idx, start, end))
        sentence_texts = pa.array(
            [segment.decode(errors="replace") for segment in segments], pa.string()
        )
        field_names = ["start", "end", "score", "text"]
        toxic_sentences = pa.StructArray.from_arrays(
            [start, end, scores[is_toxic], sentence_texts], field_names
        )
        counts = np.bincount(doc_idx, minlength=len(texts))
        return [
            rows["doc_id"],
            noisy_or.probability(doc_hazards),
            arrays.list_array(toxic_sentences, counts),
        ]

    return map_text_batches(
        docs.select("doc_id", text_as_utf8()), score_batch, _RESULT_SCHEMA
    )
