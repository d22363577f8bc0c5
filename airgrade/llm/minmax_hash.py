"""Compute shingle sets and min-max hash signatures for a batch of texts.

Under a random permutation, the probability that two sets share a minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased signature values
per permutation, and their slight negative correlation lowers the variance of the estimate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

from airgrade.llm import arrays
from airgrade.llm.words import LOWER_NON_SPACE, split_words


@dataclass(frozen=True)
class ShingleSets:
    """Concatenated sets of sorted 64-bit shingle hashes. Set ``i`` has ``sizes[i]`` hashes."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], width: int) -> ShingleSets:
        """Build the set of distinct ``width``-word shingles for each text.

        A text with fewer than ``width`` words produces one shingle, or none if it has no words.
        """
        words = split_words(texts, LOWER_NON_SPACE)
        lengths = words.per_text()
        counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        text_idx = arrays.parent_indices(counts)
        # Zero-pad each text so that a short text still forms one full shingle.
        word_hashes = np.insert(
            words.term_hashes()[words.codes], np.repeat(words.bounds[1:], width), 0
        )
        hashes = np.zeros(len(word_hashes) - width, np.uint64)
        for offset in range(width):
            hashes = arrays.mix64(hashes + word_hashes[offset : offset - width])
        hashes = hashes[
            arrays.concat_ranges(arrays.offsets(lengths + width)[:-1], counts)
        ]
        for start, end in pairwise(arrays.offsets(counts).tolist()):
            hashes[start:end].sort()
        is_distinct = arrays.changes(text_idx, hashes)
        return cls(
            hashes[is_distinct],
            np.bincount(text_idx[is_distinct], minlength=len(texts)),
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        bounds = arrays.offsets(self.sizes).tolist()
        return [
            xxhash.xxh3_128_digest(self.hashes[a:b].tobytes())
            for a, b in pairwise(bounds)
        ]

    def signatures(self, permutations: int) -> np.ndarray:
        """Return one signature column per set: the per-permutation minima, then the maxima."""
        seeds = arrays.mix64(np.arange(1, permutations + 1, dtype=np.uint64))
        multipliers = (seeds >> 32 | 1).astype(np.uint32)
        increments = seeds.astype(np.uint32)
        values = self.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        starts = arrays.offsets(self.sizes)[non_empty]
        signatures = np.zeros((2, permutations, len(self.sizes)), np.uint32)
        for i, (multiplier, increment) in enumerate(zip(multipliers, increments)):
            permuted = values * multiplier + increment
            signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
            signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
        return np.concatenate(signatures)

    def band_keys(self, bands: int, band_rows: int) -> np.ndarray:
        """Return one row of LSH keys per set, hashing ``band_rows`` signature values per band."""
        signature_length = bands * band_rows
        signatures = self.signatures((signature_length + 1) // 2)[:signature_length]
        keys = np.tile(np.arange(bands, dtype=np.uint64) << 32, (len(self.sizes), 1))
        for row in range(band_rows):
            keys = arrays.mix64(keys + signatures[row::band_rows].T)
        return keys.view(np.int64)
