"""Language identification with support for multilingual documents.

Each document is modelled as a mixture in which every word comes from one language, with a
likelihood based on its byte n-grams. Expectation-maximisation (EM) estimates the language shares.
Languages are then added by descending share while the log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airgrade.llm import arrays
from airgrade.llm.batches import BATCH_BYTES, map_text_batches, text_as_utf8
from airgrade.llm.words import LOWER_LETTERS, split_words
from airgrade.sources.workspace import ScratchFolder

MAX_NGRAM_LENGTH = 4
NGRAM_BUCKETS = 1 << 17
# The model uses 0.5 MB per language and is shipped to every task.
MAX_LANGUAGES = 256
UNDETERMINED = "und"

# Penalty in nats for each additional language, on top of log(word count) / 2.
LANGUAGE_PENALTY = 10.0
EM_STEPS = 10

_SMOOTHING = 0.1
# Cap on a word's likelihood ratio between languages, to allow for names and loanwords.
_MAX_ODDS = 1e4
_RESULT_SCHEMA = """
    doc_id long, lang_pred string, score double, mixture array<struct<lang: string, share: double>>
"""


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each hashed n-gram (columns) in each language (rows)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _hash_ngrams(terms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term indices and hash buckets for each n-gram length. Terms are padded with spaces."""
    data, lengths = arrays.binary_parts(terms)
    padded = np.insert(np.frombuffer(data, np.uint8), arrays.offsets(lengths), ord(" "))
    windows = arrays.sliding_uint64(padded.tobytes()).astype(np.uint64)
    starts = arrays.offsets(lengths + 1)[:-1]
    for size in range(1, MAX_NGRAM_LENGTH + 1):
        counts = np.maximum(lengths + 3 - size, 0)
        ngrams = windows[arrays.concat_ranges(starts, counts)] >> 8 * (8 - size)
        yield arrays.parent_indices(counts), (
            arrays.mix64(ngrams) & NGRAM_BUCKETS - 1
        ).view(np.int64)


def _count_ngrams(rows: pa.RecordBatch, texts: list[bytes]) -> Sequence:
    languages = rows["lang"].dictionary_encode()
    counts = np.zeros((len(languages.dictionary), NGRAM_BUCKETS), np.int64)
    for lang_idx, lang_counts in enumerate(counts):
        row_indices = np.flatnonzero(languages.indices.to_numpy() == lang_idx)
        words = split_words([texts[row] for row in row_indices], LOWER_LETTERS)
        term_counts = words.per_term()
        for term_idx, bucket in _hash_ngrams(words.terms):
            np.add.at(lang_counts, bucket, term_counts[term_idx])
    lang_idx, bucket = np.nonzero(counts)
    return [languages.dictionary.take(lang_idx), bucket, counts[lang_idx, bucket]]


def train(docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Train an n-gram model on the full text of every document with a non-null ``lang``.

    Languages with no words are skipped. Raises ``ValueError`` if ``max_languages`` is exceeded.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select("lang", text_as_utf8())
    counts_df = map_text_batches(
        labelled_df, _count_ngrams, "lang string, bucket int, n long", 2 * BATCH_BYTES
    )
    with ScratchFolder(docs.sparkSession, "ngrams") as scratch:
        totals_df = scratch.keep(
            counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        )
        lang_rows = totals_df.select("lang").distinct().take(max_languages + 1)
        languages = sorted(row.lang for row in lang_rows)
        if len(languages) > max_languages:
            raise ValueError(f"The documents name more than {max_languages} languages.")
        table = totals_df.toArrow()
    matrix = np.full((len(languages), NGRAM_BUCKETS), _SMOOTHING)
    lang_idx = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    matrix[lang_idx.to_numpy(), table["bucket"].to_numpy()] += table["n"].to_numpy()
    log_probabilities = np.log(matrix / matrix.sum(axis=1, keepdims=True))
    # Ignore unseen n-grams, which would otherwise favour the language with the least training text.
    log_probabilities[:, (matrix == _SMOOTHING).all(axis=0)] = 0
    return LanguageModel(tuple(languages), log_probabilities.astype(np.float32))


def _term_likelihoods(terms: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return a language-by-term likelihood matrix, scaled so that each term's maximum is 1."""
    scores = np.zeros((len(model.languages), len(terms)))
    for term_idx, bucket in _hash_ngrams(terms):
        for lang_scores, log_probs in zip(scores, model.log_probabilities):
            lang_scores += np.bincount(term_idx, log_probs[bucket], len(terms))
    # Each n-gram length covers the whole word, so average over lengths to avoid overcounting.
    odds = np.exp((scores - scores.max(axis=0)) / MAX_NGRAM_LENGTH)
    return np.maximum(odds, 1 / _MAX_ODDS).astype(np.float32)


def _run_em(
    likelihoods: np.ndarray, lengths: np.ndarray, shares: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from ``shares`` (language by document) and return new shares and log-likelihoods."""
    starts = arrays.offsets(lengths)[:-1]
    for _ in range(steps):
        joint = np.repeat(
            (shares / shares.sum(axis=0)).astype(np.float32), lengths, axis=1
        )
        joint *= likelihoods
        evidence = joint.sum(axis=0)
        joint /= evidence
        shares = np.add.reduceat(joint, starts, axis=1).astype(np.float64)
    return shares / shares.sum(axis=0), np.add.reduceat(
        np.log(evidence), starts, dtype=np.float64
    )


def infer_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate language-by-document shares, where document ``i`` has ``lengths[i] > 0`` words."""
    n_languages = len(likelihoods)
    full_mixture, _ = _run_em(
        likelihoods, lengths, np.ones((n_languages, len(lengths))), EM_STEPS
    )
    rank = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    shares, log_lik = _run_em(likelihoods, lengths, (rank == 0) * 1.0, 1)
    active_docs = np.arange(len(lengths))
    for size in range(2, n_languages + 1):
        initial_shares = (full_mixture[:, active_docs] + 1e-3) * (
            rank[:, active_docs] < size
        )
        new_shares, new_log_lik = _run_em(
            likelihoods, lengths, initial_shares, EM_STEPS // 2
        )
        improved = new_log_lik - log_lik > penalty + np.log(lengths) / 2
        if not improved.any():
            break
        likelihoods = likelihoods[:, np.repeat(improved, lengths)]
        active_docs = active_docs[improved]
        lengths = lengths[improved]
        log_lik = new_log_lik[improved]
        shares[:, active_docs] = new_shares[:, improved]
    return shares


def _confidence(
    likelihoods: np.ndarray, lengths: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return the primary language's share times its probability against unselected languages."""
    monolingual_log_lik = np.add.reduceat(
        np.log(likelihoods), arrays.offsets(lengths)[:-1], axis=1
    )
    primary_log_lik = monolingual_log_lik[
        shares.argmax(axis=0), np.arange(len(lengths))
    ]
    unselected_odds = np.exp(np.minimum(monolingual_log_lik - primary_log_lik, 50)) * (
        shares == 0
    )
    return shares.max(axis=0) / (1 + unselected_odds.sum(axis=0))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``mixture`` for each input row.

    Each row is classified independently from its full text. ``mixture`` lists the selected
    languages by descending share, with ties broken alphabetically, and ``lang_pred`` is the first.
    The result is ``und`` with score 0 if the text is null or has no letters, or the model is empty.
    """
    letter_pattern = regex.compile(r"\p{L}")
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(rows: pa.RecordBatch, texts: list[bytes]) -> Sequence:
        decoded = (text.decode(errors="ignore") for text in texts)
        valid_idx = np.flatnonzero(
            [bool(letter_pattern.search(text)) for text in decoded]
        )
        shares = np.zeros((len(model.languages), len(texts)))
        primary_idx = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        if len(valid_idx) and model.languages:
            words = split_words([texts[row] for row in valid_idx], LOWER_LETTERS)
            likelihoods = _term_likelihoods(words.terms, model).take(
                words.codes, axis=1
            )
            shares[:, valid_idx] = valid_shares = infer_mixtures(
                likelihoods, words.per_text(), penalty
            )
            primary_idx[valid_idx] = valid_shares.argmax(axis=0)
            scores[valid_idx] = _confidence(likelihoods, words.per_text(), valid_shares)
        lang_idx, doc_idx = np.nonzero(shares)
        order = np.lexsort((-shares[lang_idx, doc_idx], doc_idx))
        fields = [labels.take(lang_idx[order]), shares[lang_idx, doc_idx][order]]
        mixture = pa.StructArray.from_arrays(fields, ["lang", "share"])
        counts = np.bincount(doc_idx, minlength=len(texts))
        return [
            rows["doc_id"],
            labels.take(primary_idx),
            scores,
            arrays.list_array(mixture, counts),
        ]

    # Limit the batch size, because intermediate arrays hold one value per word and language.
    batch_bytes = min(BATCH_BYTES, 16 * BATCH_BYTES // len(labels))
    return map_text_batches(
        docs.select("doc_id", text_as_utf8()),
        predict_batch,
        _RESULT_SCHEMA,
        batch_bytes,
    )
