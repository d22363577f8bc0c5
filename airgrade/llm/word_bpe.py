"""Byte-level BPE with end-of-word suffixes: pre-tokenization, per-word encoding and decoding."""

from __future__ import annotations

import json
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from airgrade.llm.arrays import list_array, replace_rows

# Special tokens are represented as words prefixed with a byte that never occurs in UTF-8.
_SPECIAL = b"\xff"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Printable Latin, basic Cyrillic, common punctuation, kana and the first block of CJK ideographs.
# These are unchanged by NFC and have the same character class in every Unicode version.
_STABLE_CHARS = (
    r"\x21-\x7E\xA1-\u024F\u0400-\u045F\u2010-\u2027"
    r"\u3041-\u3094\u30A1-\u30FA\u4E00-\u9FA5"
)


def _byte_symbols() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused code point."""
    unused = iter(range(256, 512))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    return [chr(byte if byte in printable else next(unused)) for byte in range(256)]


def _word_pattern(config: dict) -> str:
    """Return the pre-tokenizer's word regex, or raise if the tokenizer config is unsupported."""
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_flags = ("normalized", "lstrip", "rstrip", "single_word")
    if (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or config["decoder"]
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        return steps[0]["pattern"]["Regex"]
    raise ValueError(
        "Expected a lower-casing byte-level BPE tokenizer with word-end marks."
    )


class WordBpe:
    """BPE tokenizer built from ``tokenizers`` JSON. Truncation and padding settings are ignored."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._word = regex.compile(_word_pattern(config) + r"|\n")
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._special_ids = {
            _SPECIAL + token.encode(): token_id for token, token_id in specials.items()
        }
        special_pattern = (
            "|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = regex.compile(f"({special_pattern})")
        self._delicate = regex.compile(rf"[^\n{_STABLE_CHARS}]|{special_pattern}")

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        symbols = _byte_symbols()
        self._byte_of = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
        self._inner = [vocab[symbol] for symbol in symbols]
        self._final = [vocab[symbol + suffix] for symbol in symbols]

        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        ]
        self._rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._merged = [vocab[a + b] for a, b in pairs]
        id_to_token = {
            token_id: token for token, token_id in (vocab | specials).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )

    def words(self, chunks: Sequence[bytes]) -> pa.ListArray:
        """Split each text chunk into normalised words. Chunks must contain no ASCII whitespace.

        Chunks of stable characters are lower-cased and matched in a single pass. The rest fall back
        to the tokenizer's normaliser, because the result depends on its Unicode tables.
        """
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        matches = pa.array(
            self._word.findall("\n".join([*texts, ""]).lower()), pa.large_string()
        )
        is_newline = pc.equal(matches, "\n")
        counts = np.diff(np.flatnonzero(is_newline), prepend=-1) - 1
        words = list_array(
            matches.filter(pc.invert(is_newline)).cast(pa.large_binary()), counts
        )

        if not self._delicate.search("\n".join(texts)):
            return words
        fallback_rows = [
            row for row, text in enumerate(texts) if self._delicate.search(text)
        ]
        fallback_words = pa.array(
            [self._delicate_words(texts[row]) for row in fallback_rows], words.type
        )
        return replace_rows(words, fallback_rows, fallback_words)

    def _delicate_words(self, text: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                words.append(_SPECIAL + part.encode())
            else:
                splits = self._pre_tokenizer.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words += [
                    word.translate(self._byte_of).encode("latin-1")
                    for word, _ in splits
                ]
        return words

    def merge(self, word: bytes) -> list[int]:
        """Encode a word as token IDs by repeatedly merging the lowest-rank pair, leftmost first.

        Uses a heap over a linked list to avoid quadratic time on very long words.
        """
        if word in self._special_ids:
            return [self._special_ids[word]]
        get_rank = self._rank.get
        # The trailing None is a sentinel neighbour for both the first and last symbols.
        ids = [*map(self._inner.__getitem__, word[:-1]), self._final[word[-1]], None]
        next_links = list(range(1, len(ids) + 1))
        prev_links = list(range(-1, len(ids)))
        ranks = enumerate(map(get_rank, zip(ids, ids[1:])))
        heap = [(rank, left) for left, rank in ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if get_rank((ids[left], ids[right])) != rank:
                continue
            merged = ids[left] = self._merged[rank]
            ids[right] = None
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := get_rank((ids[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, ids[next_pos]))) is not None:
                heappush(heap, (rank, left))
        return [token_id for token_id in ids if token_id is not None]

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each ID list to space-separated vocabulary tokens. A null list decodes to ''."""
        counts = ids.value_lengths().fill_null(0).to_numpy()
        return pc.binary_join(list_array(self._tokens.take(ids.flatten()), counts), " ")
