"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from airgrade.llm import queries, queries_sql
from airgrade.llm.components import connected_components
from airgrade.llm.minmax_hash import ShingleSets
from airgrade.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from airgrade.sources.workspace import ScratchFolder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_arrow_table,
    ascii_lower,
    assert_equals_sql,
    documents,
    non_space_words,
    prose,
    table,
)
from tests.support import assert_rows


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_near_dedup(texts, width):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [
        build_shingles(non_space_words(ascii_lower(text))) for text in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 4 * len(a | b) > 0]
    roots = find_connected_components(range(len(shingle_sets)), edges)
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in roots.items()]


def make_edge_case_texts():
    """Build clusters straddling the similarity threshold, a transitive chain, and short texts."""
    rng = random.Random(2)

    def replace_random_words(text, n_edits):
        words = text.split()
        for pos in rng.sample(range(len(words)), n_edits):
            words[pos] = prose(rng.random(), 1)
        return " ".join(words)

    variants = [prose("family", 120)]
    for _ in range(90):
        variants.append(replace_random_words(rng.choice(variants), rng.randint(0, 9)))
    chain_words = prose("chain", 400).split()
    threshold_words = prose("exact", 11).split()
    texts = [
        *variants,
        prose("template", 100),
        *(replace_random_words(prose("template", 100), 5) for _ in range(25)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{prose('boilerplate', 80)} {prose(n, 15)}" for n in range(30)),
        *(" ".join(threshold_words[:length]) for length in (7, 9, 11)),
        *EDGE_CASE_TEXTS * 2,
        *[
            "One",
            "one ",
            "one one",
            "ONE\ttwo",
            "one two",
            "É",
            "é",
            prose("long", 30_000),
        ]
        * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    texts = make_edge_case_texts()
    groups_df = near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=width)
    )
    assert_rows(groups_df, brute_force_near_dedup(texts, width))


def test_finds_similar_pairs_when_no_pivot_matches(spark):
    """With band_rows=0, all documents share one bucket, so only the exact join can match them."""
    texts = [prose("stranger", 50), *make_edge_case_texts()]
    single_bucket_config = SimilarityConfig(shingle_words=2, bands=1, band_rows=0)
    assert_rows(
        near_duplicates(documents(spark, texts), single_bucket_config),
        brute_force_near_dedup(texts, 2),
    )


def test_min_and_max_hashes_estimate_jaccard_similarity():
    words = [f"w{n}" for n in range(200)]
    shingle_sets = ShingleSets.of(
        [" ".join(doc).encode() for doc in (words[:160], words[40:])], 1
    )
    signatures = shingle_sets.signatures(permutations=2000)
    match_rates = (signatures[:, 0] == signatures[:, 1]).reshape(2, -1).mean(axis=1)
    assert match_rates == pytest.approx([0.6, 0.6], abs=0.035)
    assert (signatures[:2000] < signatures[2000:]).all()


def test_finds_connected_components_across_tasks(spark):
    chain = np.random.default_rng(3).permutation(120).tolist()
    edges = [*zip(chain, chain[1:]), *((1000, 1000 + n) for n in range(60)), (-4, -9)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with ScratchFolder(spark, "test") as scratch:
        edges_df = spark.createDataFrame(to_arrow_table(edges, "a long, b long"))
        components_df = connected_components(edges_df, scratch, links_per_task=70)
        assert_rows(
            components_df,
            [(node, root) for node, root in roots.items() if node != root],
        )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    rows = [
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (7, other_text),
        (8, None),
        (9, None),
    ]
    docs_df = table(spark, "documents", [*rows, (None, text)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df, docs_df.filter("doc_id IS DISTINCT FROM 6").distinct().collect()
    )


def test_near_duplicate_groups_matches_sql(spark, small_dir):
    groups_df = queries.near_duplicate_groups(spark, small_dir)
    assert_equals_sql(groups_df, small_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert not groups_df.filter("NOT kept").isEmpty()
