"""A positional inverted index of licence templates, keyed by their rarest words.

Each word of a text is looked up in the index. Every matching posting, adjusted by its offset,
gives a candidate position for its template. The text is compared with a template only where all
its rare words align, so cost scales with the number of hits rather than the number of templates.
The rare words come from a mandatory phrase, so this filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from airgrade.llm import arrays
from airgrade.llm.license_templates import Template
from airgrade.llm.words import LOWER_ALPHANUMERIC, Words

# Number of words indexed per template.
RARE_WORDS = 2
# Maximum distance, in words, that part of a notice may shift due to insertions and deletions.
MAX_OFFSET_DRIFT = 8
# ID for out-of-vocabulary words, which appear in no template.
UNKNOWN_WORD_ID = -1
MATCH_DTYPE = np.dtype(
    [("doc", "i8"), ("start", "i8"), ("template", "i4"), ("end", "i8"), ("score", "f8")]
)

_COMPARISON_BATCH_WORDS = 1 << 18


def _tokens(text: str) -> list[bytes]:
    return text.encode().translate(LOWER_ALPHANUMERIC).split()


def build_vocabulary(templates: Sequence[Template]) -> pa.Array:
    """Return the sorted distinct words in the templates."""
    words = {word for template in templates for word in _tokens(template.text)}
    return pa.array(sorted(words), pa.large_binary())


def lookup_word_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or ``UNKNOWN_WORD_ID`` if it is missing."""
    return (
        pc.index_in(words.terms, vocabulary)
        .fill_null(UNKNOWN_WORD_ID)
        .to_numpy()[words.codes]
    )


def _locate_phrase(phrase: str, template: Template) -> slice:
    words = _tokens(template.text)
    phrase_words = _tokens(phrase)
    for start in range(len(words)):
        if phrase_words and words[start : start + len(phrase_words)] == phrase_words:
            return slice(start, start + len(phrase_words))
    raise ValueError(
        f"A template for {template.label} lacks its key phrase {phrase!r}."
    )


@dataclass(frozen=True)
class _TemplateEntry:
    """A template's word IDs and IDF weights. ``lead`` is the key phrase with the rarest word."""

    words: np.ndarray
    weights: np.ndarray
    lead: slice
    other_phrases: list[slice]

    @classmethod
    def of(
        cls, template: Template, word_to_id: dict[bytes, int], idf: np.ndarray
    ) -> _TemplateEntry:
        spans = [
            _locate_phrase(phrase, template)
            for phrase in template.key_phrases or [template.text]
        ]
        word_ids = np.array([word_to_id[word] for word in _tokens(template.text)])
        lead, *others = sorted(spans, key=lambda span: -idf[word_ids[span]].max())
        return cls(word_ids, idf[word_ids], lead, others)

    def rare_words(self) -> Iterator[tuple[int, int]]:
        """Return (word ID, offset in phrase) pairs for the lead phrase's highest-IDF words."""
        offsets = np.argsort(-self.weights[self.lead], kind="stable")[:RARE_WORDS]
        return zip(self.words[self.lead][offsets], offsets)

    def compare(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each passage has all key phrases, and its IDF-weighted template coverage.

        A passage is a row of word IDs extending ``MAX_OFFSET_DRIFT`` past each end of the template.
        """
        # Axes: (passage, shift, template word).
        is_match = sliding_window_view(passages, len(self.words), axis=1) == self.words
        has_phrases = is_match[:, MAX_OFFSET_DRIFT, self.lead].all(axis=1)
        for phrase in self.other_phrases:
            has_phrases &= is_match[:, :, phrase].all(axis=2).any(axis=1)
        missing = ~is_match.any(axis=1)
        return has_phrases, 1 - missing @ self.weights / self.weights.sum()


class TemplateIndex:
    """An inverted index from words to ``(template, offset)`` postings.

    ``idf`` must be aligned with ``build_vocabulary(templates)``.
    """

    def __init__(self, templates: Sequence[Template], idf: np.ndarray):
        self._vocabulary = build_vocabulary(templates)
        word_to_id = {
            word: word_id for word_id, word in enumerate(self._vocabulary.to_pylist())
        }
        self._entries = [
            _TemplateEntry.of(template, word_to_id, idf) for template in templates
        ]
        postings = sorted(
            (word_id, template_id, offset)
            for template_id, entry in enumerate(self._entries)
            for word_id, offset in entry.rare_words()
        )
        word_ids, self._templates, self._offsets = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        # The extra trailing zero is the count for ``UNKNOWN_WORD_ID`` (index -1).
        self._per_word = np.bincount(word_ids, minlength=len(word_to_id) + 1)
        self._per_template = np.bincount(self._templates)

    def find(self, words: Words, min_score: float) -> np.ndarray:
        """Return a ``MATCH_DTYPE`` record per template match, sorted by text and start offset."""
        word_ids = lookup_word_ids(words, self._vocabulary)
        template_ids, positions = self._propose(word_ids)
        group_starts = np.flatnonzero(arrays.changes(template_ids))
        match_chunks = [np.zeros(0, MATCH_DTYPE)]
        for template_id, candidates in zip(
            template_ids[group_starts], np.split(positions, group_starts[1:])
        ):
            lengths = np.full(
                len(candidates),
                len(self._entries[template_id].words) + 2 * MAX_OFFSET_DRIFT,
            )
            for chunk in arrays.balanced_slices(lengths, _COMPARISON_BATCH_WORDS):
                match_chunks.append(
                    self._verify(template_id, candidates[chunk], word_ids, words.bounds)
                )
        matches = np.concatenate(match_chunks)
        matches = matches[matches["score"] >= min_score]
        return matches[np.lexsort((matches["start"], matches["doc"]))]

    def _propose(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted template IDs and the lead phrase starts where all their postings align."""
        hits = np.flatnonzero(self._per_word[word_ids])
        counts = self._per_word[word_ids[hits]]
        posting_idx = arrays.concat_ranges(
            arrays.offsets(self._per_word)[word_ids[hits]], counts
        )
        starts = np.repeat(hits, counts) - self._offsets[posting_idx]
        packed_keys = (self._templates[posting_idx] << 32 | starts)[starts >= 0]
        candidates, hit_counts = np.unique(packed_keys, return_counts=True)
        return np.divmod(
            candidates[hit_counts == self._per_template[candidates >> 32]], 1 << 32
        )

    def _verify(
        self,
        template_id: int,
        positions: np.ndarray,
        word_ids: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return matches for the candidates that contain all key phrases within a single text."""
        entry = self._entries[template_id]
        doc_idx = np.searchsorted(bounds, positions, "right") - 1
        doc_start = bounds[doc_idx]
        doc_length = bounds[doc_idx + 1] - bounds[doc_idx]
        start = positions - entry.lead.start - doc_start
        offsets = start[:, None] + np.arange(
            -MAX_OFFSET_DRIFT, len(entry.words) + MAX_OFFSET_DRIFT
        )
        in_bounds = (offsets >= 0) & (offsets < doc_length[:, None])
        passages = np.where(
            in_bounds,
            word_ids.take(doc_start[:, None] + offsets, mode="clip"),
            UNKNOWN_WORD_ID,
        )
        has_phrases, scores = entry.compare(passages)

        matches = np.zeros(len(positions), MATCH_DTYPE)
        matches["doc"], matches["template"], matches["score"] = (
            doc_idx,
            template_id,
            scores,
        )
        matches["start"] = np.maximum(start, 0)
        matches["end"] = np.minimum(start + len(entry.words), doc_length)
        return matches[has_phrases]
