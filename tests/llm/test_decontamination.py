"""Tests for phrase and proximity search in the positional index against a brute-force scan."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airgrade.llm import queries, queries_sql
from airgrade.llm.decontamination import compute_contamination, drop_contaminated
from airgrade.llm.phrase_index import PhraseIndex
from airgrade.llm.postings import Postings
from airgrade.llm.words import LOWER_ALPHANUMERIC, split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    assert_equals_sql,
    collect_by_id,
    documents,
    prose,
    table,
    write_tables,
)
from tests.support import assert_rows

QUESTION = prose("question", 30).split()
ANSWER = prose("answer", 12).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[15:] + ANSWER)),
    (9, "Cödé 漢字"),
    (3, "a " * 40),
    (4, "X"),
    (5, "?!"),
    (6, None),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{prose(1, 20)} {', '.join(QUESTION).upper()} {prose(2, 20)}",
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[9:14]),
    " ".join(QUESTION[3:13] * 3),
    " ".join([*QUESTION[:5], "inserted", *QUESTION[5:10]]),
    f"{prose('long', 40_000)} {' '.join(ANSWER)}",
]


def occurrences(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        window = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
        ends = [
            next((end for end, word in window if word == term), None) for term in phrase
        ]
        if ends[-1]:
            yield start, ends[-1]


def brute_force_contamination(text, items, slop):
    words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = alphanumeric_words(item)
        for offset in range(max(len(item) - 9, bool(item))):
            for start, end in occurrences(words, item[offset : offset + 10], slop):
                hit_positions.update(range(start, end))
                item_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(item_ids), bool(hit_positions)


@given(
    st.lists(st.lists(st.sampled_from("aabc"), max_size=12), min_size=1, max_size=4),
    st.lists(
        st.lists(st.sampled_from("abcd"), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    st.integers(0, 3),
)
@settings(deadline=None, max_examples=300)
def test_postings_find_every_occurrence_once(docs, phrases, slop):
    texts = [" ".join(doc).encode() for doc in docs]
    postings = Postings.of(split_words(texts, LOWER_ALPHANUMERIC))
    padded = [word.encode() for phrase in phrases for word in (phrase + ["z"] * 4)[:4]]
    codes = postings.codes(pa.array(padded, pa.large_binary())).reshape(-1, 4)
    matches = postings.find(codes, np.array(list(map(len, phrases))), slop)
    assert sorted(row for batch in matches for row in zip(*vars(batch).values())) == [
        (phrase_idx, doc_idx, *span)
        for phrase_idx, phrase in enumerate(phrases)
        for doc_idx, doc in enumerate(docs)
        for span in occurrences(doc, phrase, slop)
    ]


def test_persisted_index_supports_phrase_and_proximity_search(spark, out_dir):
    PhraseIndex.build(documents(spark, TEXTS), out_dir, segment_bytes=300)
    index = PhraseIndex.load(spark, out_dir)
    benchmark_df = table(spark, "benchmark", BENCHMARK_ITEMS)
    for slop in (0, 2):
        results = collect_by_id(compute_contamination(index, benchmark_df, slop=slop))
        actual = {
            n: (r.n_words, r.n_hit, r.item_ids, r.contaminated)
            for n, r in results.items()
        }
        assert actual == {
            n: brute_force_contamination(text, BENCHMARK_ITEMS, slop)
            for n, text in enumerate(TEXTS)
        }
    small_blocks_df = index.search(benchmark_df, 10, block_bytes=100)
    assert set(small_blocks_df.collect()) == set(
        index.search(benchmark_df, 10).collect()
    )


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    contaminated = " ".join(QUESTION)
    clean = prose(3, 30)
    rows = [
        (1, contaminated),
        (1, contaminated),
        (1, clean),
        (None, contaminated),
        (None, clean),
        (2, None),
        (3, clean),
    ]
    docs_df = table(spark, "documents", rows)
    clean_df = drop_contaminated(
        docs_df, table(spark, "benchmark", [(None, contaminated)])
    )
    assert_rows(
        clean_df, [row for row in docs_df.collect() if row.text != contaminated]
    )


def test_benchmark_overlap_matches_sql(spark, small_dir, tmp_path):
    edge_case_dir = write_tables(
        tmp_path, documents=enumerate(TEXTS), benchmark=BENCHMARK_ITEMS
    )
    for data_dir in (small_dir, edge_case_dir):
        overlap_df = queries.benchmark_overlap(spark, data_dir)
        assert_equals_sql(overlap_df, data_dir, queries_sql.BENCHMARK_OVERLAP)
