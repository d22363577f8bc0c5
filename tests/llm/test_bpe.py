"""Tests comparing transducer-based byte-pair encoding with the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airgrade.llm import queries
from airgrade.llm.bpe import Codec, read_vocabulary
from airgrade.llm.transducer import Transducer
from tests.llm.samples import EDGE_CASE_TEXTS, prose, read_rows, table
from tests.support import assert_rows

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "It's THEY'RE we'LL !'s 3.14 ½ x²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338",
    "ΟΔΟΣ İstanbul e\u0301 \u0301 ﬁ Å ǅ",
    "a\u00a0b\u0085c\u2028d\u3000e\x1cf\u200bg\ufeffh",
    "a" * 5000,
    "".join(random.Random(1).choices("abcdefgh", k=50_000)),
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return read_vocabulary(path)


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def apply_merges(vocabulary, text):
    words = vocabulary.words(text.encode().split()).flatten().to_pylist()
    return [token for word in words for token in vocabulary.merge(word)]


SHORT_WORDS = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=5).map(bytes)


@given(
    st.dictionaries(SHORT_WORDS, st.lists(st.integers(0, 2), max_size=3)),
    st.lists(SHORT_WORDS),
)
@settings(deadline=None)
def test_transducer_lookup_matches_lexicon(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    actual = Transducer.compile(lexicon.items()).lookup(
        pa.array(words, pa.large_binary())
    )
    assert actual.to_pylist() == [lexicon.get(word) for word in words]


def test_memory_mapped_transducer_shares_suffixes(tmp_path):
    stems = [b"jump", b"walk", b"sing"]
    suffixes = [b"ed", b"ing", b"s"]
    lexicon = {
        stem + suffix: [i, 10 + j]
        for i, stem in enumerate(stems)
        for j, suffix in enumerate(suffixes)
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(lexicon.items()).to_bytes())
    transducer = Transducer.open(str(tmp_path / "lexicon"))
    assert len(transducer.keys) == len(b"".join(stems + suffixes)) + 1
    assert transducer.lookup(pa.array(lexicon, pa.large_binary())).to_pylist() == list(
        lexicon.values()
    )


@given(st.text() | st.text("aAeé'sStT1 \n!Σİ\u0301\u00a0"))
@settings(deadline=None, max_examples=300)
def test_merges_match_reference_for_arbitrary_text(vocabulary, library, text):
    assert apply_merges(vocabulary, text) == reference_round_trip(library, text)[0]


def test_tokenization_matches_reference_across_unicode(vocabulary, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 499),
    ]
    text = " ".join(
        f"a{chr(code_point)}!{chr(code_point)}" for code_point in code_points
    )
    assert apply_merges(vocabulary, text) == reference_round_trip(library, text)[0]


@pytest.mark.parametrize("lexicon_words", [0, 40])
def test_lexicon_size_does_not_affect_token_ids(
    spark, vocabulary, library, lexicon_words
):
    rows = [
        *enumerate(TOKENIZER_EDGE_CASES),
        *[(None, prose(1, 60))] * 2,
        (0, TOKENIZER_EDGE_CASES[9]),
    ]
    docs = table(spark, "documents", rows)
    codec = Codec.for_corpus(docs, vocabulary, lexicon_words)
    expected = [(doc_id, *reference_round_trip(library, text)) for doc_id, text in rows]
    assert_rows(codec.round_trip(docs), expected)
    assert_rows(
        codec.decode(codec.encode(docs)),
        [(doc_id, text) for doc_id, _, text in expected],
    )


def test_rejects_unsupported_tokenizer(path):
    with pytest.raises(ValueError, match="word-end"):
        read_vocabulary(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))


def test_token_digests_match_reference(spark, small_dir, library):
    def compute_digests(row):
        ids, decoded = reference_round_trip(library, row["text"])
        texts = " ".join(map(str, ids)), decoded
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = map(compute_digests, read_rows(small_dir, "documents"))
    assert_rows(queries.token_digests(spark, small_dir), expected)
