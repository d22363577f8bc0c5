"""Split UTF-8 texts into dictionary-encoded words, so costly work runs once per distinct word."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from airgrade.llm.arrays import binary_array, offsets


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps the bytes in a character class to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)))


# These tables define word characters. Non-ASCII characters always count; only A-Z is lower-cased.
NON_SPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
LOWER_NON_SPACE = NON_SPACE.lower()
LOWER_ALPHANUMERIC = _build_translation_table(rb"[^0-9A-Za-z\x80-\xFF]").lower()
LOWER_LETTERS = _build_translation_table(rb"[^A-Za-z\x80-\xFF]").lower()


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words for a batch of texts.

    Word ``i`` is ``terms[codes[i]]`` and starts at byte offset ``starts[i]`` in the texts joined by
    single spaces. Text ``t`` spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    terms: pa.LargeBinaryArray
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def per_term(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.terms))

    def term_hashes(self) -> np.ndarray:
        hashes = map(xxhash.xxh3_64_intdigest, self.terms.to_pylist())
        return np.fromiter(hashes, np.uint64, len(self.terms))


def split_words(texts: Sequence[bytes], translation_table: bytes) -> Words:
    joined = b" ".join(texts).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    words = binary_array(
        joined.translate(None, b" "), ends - starts
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
    return Words(words.dictionary, words.indices.to_numpy(), starts, bounds)
