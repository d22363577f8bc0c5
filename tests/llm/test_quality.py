"""Tests for quality signals against a Python reference and for calibrated cutoff guarantees."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from airgrade.llm import quality, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_arrow_table,
    collect_by_id,
    documents,
    non_space_words,
    prose,
    read_rows,
    table,
)
from tests.support import assert_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SYMBOL_RULE = quality.RULES[:1]


def brute_force_quality_signals(text):
    words = non_space_words(text)
    lines = [line for line in (text or "").split("\n") if non_space_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + k
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_labelled_signals(spark, groups):
    """Build signals and labels for 1000-word documents from (stratum, quality, symbol counts)."""
    cases = [
        (stratum, label, n)
        for stratum, label, symbol_counts in groups
        for n in symbol_counts
    ]
    signals = [
        (doc_id, stratum, 1000, n, False)
        for doc_id, (stratum, _, n) in enumerate(cases)
    ]
    schema = (
        "doc_id long, stratum string, n_words long, n_symbols long, base_failed boolean"
    )
    labels_df = table(
        spark, "labels", [(doc_id, case[1]) for doc_id, case in enumerate(cases)]
    )
    return spark.createDataFrame(to_arrow_table(signals, schema)), labels_df


def test_signals_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab#🙂 \n\r\x0b\u00a0", k=n)) for n in range(0, 400, 5)),
        *(prose(1, n) for n in (49, 50)),
        *(f"{prose(2, 25)} {prose(3, n)} {prose(2, 25)}" for n in (49, 50)),
        "a a a a",
        "line\r\nline\nline\r\n \n \n",
        prose("long", 50_000, "ab"),
    ]
    signals_df = quality.measure(documents(spark, texts)).select(
        "doc_id", *BASE_COLUMNS
    )
    assert_rows(
        signals_df,
        [(n, *brute_force_quality_signals(text)) for n, text in enumerate(texts)],
    )
    assert not re.search(
        "Python|Arrow|Exchange", signals_df._jdf.queryExecution().toString()
    )


def test_binomial_cdf_matches_exact_value(spark):
    cases = [(0, 1), (0, 90), (3, 200), (7, 7), (4200, 8500)]
    cases_df = spark.createDataFrame(to_arrow_table(cases, "k long, n long"))
    for k, n, cdf in cases_df.select(
        "*", quality.binomial_cdf(col("k"), col("n"), 0.5)
    ).collect():
        expected = Fraction(sum(math.comb(n, i) for i in range(k + 1)), 2**n)
        assert cdf == pytest.approx(float(expected), rel=1e-8, abs=0)


def test_calibrates_cutoffs_only_for_strata_with_enough_labels(spark):
    signals_df, labels_df = make_labelled_signals(
        spark,
        [
            ("prose", 1, [n % 50 for n in range(3000)]),
            ("prose", 0, [400] * 50),
            # High-quality code is symbol-heavy, but the class imbalance favors a strict cutoff.
            ("code", 1, range(1000)),
            ("code", 0, [*range(200, 2000)] * 2),
            ("rare", 1, [0] * 5),
            ("rare", 0, [1900]),
            ("unlabelled", None, [0, 1900]),
        ],
    )
    cutoffs_df = quality.calibrate_cutoffs(signals_df, labels_df, SYMBOL_RULE)
    cutoff_by_stratum = {row.stratum: row.symbols for row in cutoffs_df.collect()}
    assert set(cutoff_by_stratum) == {"prose", "code", None}
    assert (
        0.05 < cutoff_by_stratum["prose"] < 0.4
        and 0.95 < cutoff_by_stratum["code"] < 1.2
    )

    fallback_df = quality.apply_quality_rules(
        signals_df, cutoffs_df, SYMBOL_RULE
    ).filter("NOT own_cutoffs")
    assert_rows(
        fallback_df.select("n_symbols", "kept", "failed_rules").distinct(),
        [(0, True, []), (1900, False, ["symbols"])],
    )


def test_more_strata_require_more_labels_per_stratum(spark):
    def count_calibrated_strata(n_strata):
        label_groups = [(1, [0] * 80), (0, [900] * 80)]
        groups = [
            (str(n), *label_group)
            for n in range(n_strata)
            for label_group in label_groups
        ]
        cutoffs_df = quality.calibrate_cutoffs(
            *make_labelled_signals(spark, groups), SYMBOL_RULE
        )
        return cutoffs_df.filter("stratum IS NOT NULL AND symbols IS NOT NULL").count()

    assert (count_calibrated_strata(1), count_calibrated_strata(4)) == (1, 0)


def test_falls_back_to_base_rules_without_labels(spark):
    clean_text, symbol_heavy_text = prose(1, 60), prose(2, 60).replace(" ", "### ")
    rows = [
        (1, clean_text),
        (1, clean_text),
        (1, "short"),
        (None, clean_text),
        (None, None),
        (2, symbol_heavy_text),
    ]
    docs_df = table(spark, "documents", rows)
    filtered_df = quality.drop_low_quality(
        docs_df, table(spark, "labels", [(None, 0), (2, None)])
    )
    assert_rows(
        filtered_df,
        [
            row
            for row in docs_df.collect()
            if row.text in (clean_text, symbol_heavy_text)
        ],
    )


def test_quality_verdicts_separates_high_and_low_quality_documents(spark, medium_dir):
    results = collect_by_id(queries.quality_verdicts(spark, medium_dir))
    for row in read_rows(medium_dir, "documents"):
        assert tuple(
            results[row["doc_id"]][name] for name in BASE_COLUMNS
        ) == brute_force_quality_signals(row["text"])
    confusion_matrix = Counter(
        (row["quality"], results[row["doc_id"]].kept)
        for row in read_rows(medium_dir, "labels")
        if not results[row["doc_id"]].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
