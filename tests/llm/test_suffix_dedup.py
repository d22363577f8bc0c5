"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airgrade.llm import fragments, queries
from airgrade.llm.suffix_dedup import (
    PartitionConfig,
    remove_repeated_spans,
    drop_repeated_passages,
)
from airgrade.llm.suffix_sort import find_duplicate_prefixes
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, read_rows, table
from tests.support import assert_rows

NO_HOT_KEYS = np.zeros(0, np.int64)


def brute_force_substring_dedup(texts, width):
    """Return the byte count, removed spans and retained bytes for each document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + width] = b"\1" * width
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            retained_bytes,
        )
    return result


def make_edge_case_texts():
    rng = random.Random(1)
    passage = prose("passage", 40)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"{prose(n, 20)} {passage} {prose(-n, 20)}" for n in range(1, 30)),
        *("".join(rng.choices("ab", [30, 1], k=300)) for _ in range(8)),
        *("".join(rng.choices("éè漢🙂", [20, 1, 1, 1], k=100)) for _ in range(8)),
        *(passage[7 : 7 + length] for length in (49, 50, 51)),
        prose("itself", 30) * 3,
        prose("long", 30_000),
        prose("long", 30_000)[1234:-999],
    ]


@given(
    st.lists(st.sampled_from(b"\x00\x00\x00a\xff"), max_size=120).map(bytes),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_suffix_sort_returns_only_duplicate_windows_in_order(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    suffixes, is_group_start = find_duplicate_prefixes(data, starts, depth)
    counts = Counter(data[start : start + depth] for start in starts)
    windows = [data[start : start + depth] for start in suffixes]
    assert windows == sorted(
        window for window in counts.elements() if counts[window] > 1
    )
    assert list(is_group_start) == [a != b for a, b in zip([None, *windows], windows)]


@pytest.mark.parametrize(
    ("width", "layout"),
    [
        (50, PartitionConfig()),
        (50, PartitionConfig(bucket_windows=20_000, fan_out=3, batch_bytes=30_000)),
        (50, PartitionConfig(bucket_windows=500, batch_bytes=2000, sample_fraction=1)),
        (7, PartitionConfig(bucket_windows=50_000)),
    ],
    ids=["one bucket", "three passes", "crowded anchors", "narrow windows"],
)
def test_result_is_independent_of_partitioning(spark, width, layout):
    texts = make_edge_case_texts()
    deduped_rows = remove_repeated_spans(
        documents(spark, texts), width, layout
    ).collect()
    actual = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in deduped_rows
    }
    assert actual == brute_force_substring_dedup(dict(enumerate(texts)), width)


def test_line_shared_by_all_documents_does_not_skew_buckets():
    texts = [
        f"{prose(n, 9)} {prose('line', 8)} {prose(-n, 9)}".encode()
        for n in range(1, 2000)
    ]

    def rank_keys_by_window_count(hot_keys):
        batch = fragments.split_into_fragments(
            np.arange(len(texts)), texts, 50, hot_keys
        )
        batch = fragments.combine(batch, buckets=np.iinfo(np.int64).max)
        return Counter(np.repeat(batch.key, batch.windows).tolist()).most_common()

    before = rank_keys_by_window_count(NO_HOT_KEYS)
    after = rank_keys_by_window_count(
        np.array([key for key, n_windows in before if n_windows > 500])
    )
    assert before[0][1] > 10_000 and after[0][1] <= 500


def test_combine_deduplicates_within_batch_before_shuffle():
    batch = fragments.split_into_fragments(
        np.arange(100), [prose(1, 200).encode()] * 100, 50, NO_HOT_KEYS
    )
    combined = fragments.combine(batch, buckets=8)
    assert set(combined.doc_id[[bool(text) for text in combined.text.to_pylist()]]) == {
        0
    }


def test_packed_blocks_are_deterministic_across_task_retries():
    batch = fragments.split_into_fragments(
        np.arange(3), [prose(n, 200).encode() for n in range(3)], 50, NO_HOT_KEYS
    )
    shuffled = batch.take(np.random.default_rng(1).permutation(len(batch.key)))
    packed, packed_shuffled = (
        fragments.pack_fragments(fragments.combine(f, 8), 2) for f in (batch, shuffled)
    )
    assert packed[1:] == packed_shuffled[1:]


def test_null_and_duplicate_ids_are_not_deduplicated_against_each_other(spark):
    text = prose(1, 30)
    rows = [(None, text), (None, text), (-5, text), (-5, text), (2**62, text)]
    deduped_df = remove_repeated_spans(table(spark, "documents", rows)).select(
        "doc_id", "text"
    )
    assert_rows(deduped_df, [*rows[:4], (2**62, "")])


def test_dedup_preserves_schema_and_utf8_boundaries(spark):
    passage = prose(1, 20)
    rows = [
        (1, f"©{passage}é", "en", "s", 7),
        (2, f"Aé{passage}èZ", None, None, 9),
        (3, None),
    ]
    docs_df = table(spark, "documents", rows)
    deduped_df = drop_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.drop("text", "n_chars"), docs_df.drop("text", "n_chars").collect()
    )
    assert_rows(
        deduped_df.select("text", "n_chars"), [(rows[0][1], 7), ("AZ", 2), (None, None)]
    )


def test_repeated_passages_matches_brute_force(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in brute_force_substring_dedup(
            texts, 50
        ).items()
    ]
    assert_rows(queries.repeated_passages(spark, small_dir), expected)
