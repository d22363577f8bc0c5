"""Positional inverted index and phrase search for a single batch of documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airgrade.llm.arrays import balanced_slices, offsets, parent_indices, concat_ranges
from airgrade.llm.words import Words

NO_POSITION = np.iinfo(np.int32).max
# Sentinel id for terms that are not in the index.
MISSING_TERM_ID = -1

_CANDIDATE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Matches:
    """Phrase ``phrase[i]`` matches the word range ``[start[i], end[i])`` in document ``doc[i]``."""

    phrase: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Postings:
    """A sorted posting list per term. Positions are word offsets across the whole batch."""

    def __init__(
        self,
        terms: pa.Array,
        counts: np.ndarray,
        positions: np.ndarray,
        doc_lengths: np.ndarray,
    ):
        self.terms = terms
        self.counts = counts
        self.positions = positions
        self.doc_bounds = offsets(doc_lengths)
        self._term_bounds = offsets(counts)
        # Pack (term id, position) into sorted keys so one binary search can look up many terms.
        self._keys = np.append(
            parent_indices(counts) << 32 | positions, np.iinfo(np.int64).max
        )

    @classmethod
    def of(cls, words: Words) -> Postings:
        keys = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
        return cls(words.terms, words.per_term(), keys & NO_POSITION, words.per_text())

    def codes(self, terms: pa.Array) -> np.ndarray:
        return (
            pc.index_in(terms, self.terms)
            .fill_null(MISSING_TERM_ID)
            .to_numpy()
            .astype(np.int64)
        )

    def frequency(self, term_ids: np.ndarray) -> np.ndarray:
        return np.append(self.counts, 0)[term_ids]

    def occurrences(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all postings for the given terms as (indices into ``term_ids``, positions)."""
        counts = self.frequency(term_ids)
        return (
            parent_indices(counts),
            self.positions[concat_ranges(self._term_bounds[term_ids], counts)],
        )

    def seek(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or ``NO_POSITION``."""
        keys = self._keys[
            np.searchsorted(self._keys, term_ids << 32 | np.maximum(positions, 0))
        ]
        return np.where(keys >> 32 == term_ids, keys & NO_POSITION, NO_POSITION)

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, "right") - 1

    def find(
        self, phrases: np.ndarray, lengths: np.ndarray, slop: int = 0
    ) -> Iterator[Matches]:
        """Yield all phrase matches. Phrase ``i`` is the first ``lengths[i]`` term ids of row ``i``.

        A match starts wherever the first word is followed by the others, in order and in the same
        document, with at most ``slop`` extra words in between. Each start gives its shortest match.
        """
        in_phrase = np.arange(phrases.shape[1]) < lengths[:, None]
        frequencies = np.where(in_phrase, self.frequency(phrases), NO_POSITION)
        n_candidates = frequencies.min(axis=1)
        matchable = np.flatnonzero(n_candidates)
        for batch in balanced_slices(
            n_candidates[matchable] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            rows = matchable[batch]
            term_order = np.argsort(frequencies[rows], axis=1, kind="stable")
            phrase_idx, start = self._intersect(
                phrases[rows], lengths[rows], term_order, slop
            )
            yield self._confirm(phrases, lengths, rows[phrase_idx], start, slop)

    def _intersect(
        self,
        phrases: np.ndarray,
        lengths: np.ndarray,
        term_order: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate phrase starts by intersecting aligned posting lists, rarest term first."""
        phrase_idx, position = self.occurrences(
            phrases[np.arange(len(phrases)), term_order[:, 0]]
        )
        start = position - term_order[phrase_idx, 0]
        for rank in range(1, phrases.shape[1]):
            offset = term_order[phrase_idx, rank]
            expected = start + offset
            within_slop = (
                self.seek(phrases[phrase_idx, offset], expected - slop)
                <= expected + slop
            )
            is_candidate = within_slop | (rank >= lengths[phrase_idx])
            phrase_idx = phrase_idx[is_candidate]
            start = start[is_candidate]
        return phrase_idx, start

    def _confirm(
        self,
        phrases: np.ndarray,
        lengths: np.ndarray,
        phrase_idx: np.ndarray,
        start: np.ndarray,
        slop: int,
    ) -> Matches:
        """Verify in-order matches from each candidate start and the ``slop`` positions before it."""
        shifted_starts = np.maximum(start[:, None] - np.arange(slop + 1), 0)
        phrase_idx, start = np.divmod(
            np.unique(phrase_idx[:, None] << 32 | shifted_starts), 1 << 32
        )
        has_first_term = self.seek(phrases[phrase_idx, 0], start) == start
        phrase_idx = phrase_idx[has_first_term]
        start = start[has_first_term]
        end = start + 1
        for offset in range(1, phrases.shape[1]):
            next_end = self.seek(phrases[phrase_idx, offset], end) + 1
            end = np.where(offset < lengths[phrase_idx], next_end, end)
        doc_idx = self.doc_at(start)
        valid = (end - start <= lengths[phrase_idx] + slop) & (
            end <= self.doc_bounds[doc_idx + 1]
        )
        doc_start = self.doc_bounds[doc_idx[valid]]
        return Matches(
            phrase_idx[valid],
            doc_idx[valid],
            start[valid] - doc_start,
            end[valid] - doc_start,
        )
