"""Tests for license scanning: exact matching of base phrases and fuzzy matching of notices."""

from __future__ import annotations

import random

import pytest

from airgrade.llm import queries
from airgrade.llm.license_templates import NOTICES, TEMPLATES, Template
from airgrade.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    collect_by_id,
    documents,
    prose,
    read_rows,
    table,
    write_tables,
)
from tests.support import assert_rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def brute_force_license_matches(text):
    words = alphanumeric_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def test_base_phrase_findings_match_brute_force(spark, medium_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Under the",
        "MIT",
        "License",
        "Apache",
        "Version 2.0",
        "CC",
        "BY-NC",
        "cc by",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ends under the",
        "MIT license begins",
        f"{prose('long', 50_000)} CC_BY_NC cc by nc",
        *(" ".join(rng.choices(fragments, k=60)) for _ in range(150)),
    ]
    for data_dir in (medium_dir, write_tables(tmp_path, documents=enumerate(texts))):
        findings = collect_by_id(queries.license_findings(spark, data_dir))
        expected = {
            r["doc_id"]: brute_force_license_matches(r["text"])
            for r in read_rows(data_dir, "documents")
        }
        assert {doc_id: row[1:6] for doc_id, row in findings.items()} == expected
        for row in findings.values():
            assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            assert row.score == bool(row.labels)


def test_each_template_matches_only_its_own_label(spark):
    texts = [
        f"{prose(n, 30)} {t.text} {prose(-n, 30)}" for n, t in enumerate(TEMPLATES)
    ]
    findings_df = scan_licenses(documents(spark, texts)).select(
        "doc_id", "labels", "score"
    )
    assert_rows(
        findings_df,
        [(n, [template.label], 1.0) for n, template in enumerate(TEMPLATES)],
    )


def test_fuzzy_notice_match_requires_key_phrases(spark):
    shuffled = NOTICE_TEXT_BY_LABEL["mit"].split()
    random.Random(1).shuffle(shuffled)
    # Synthetic variants of real license notices.
    texts = [
        NOTICE_TEXT_BY_LABEL["gpl-3"]
        .replace("This program", "Foo")
        .replace("as pub", "(GPL, for short) as pub"),
        "\n * ".join(
            NOTICE_TEXT_BY_LABEL["mit"].replace("merge, publish,", "").upper().split()
        ),
        NOTICE_TEXT_BY_LABEL["mit"].replace(
            "without restriction", "with some restrictions"
        ),
        NOTICE_TEXT_BY_LABEL["gpl-3"].replace("version 3", "version 9"),
        " ".join(shuffled),
        f"is hereby granted, free of charge {prose(1, 20)} without restriction",
    ]
    findings = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [findings[n].labels for n in range(6)] == [
        ["gpl-3"],
        ["mit"],
        [],
        [],
        [],
        [],
    ]
    assert 0.7 < findings[0].score < 1 and 0.7 < findings[1].score < 1


def test_custom_templates_with_null_and_duplicate_ids(spark):
    rows = [(None, "a b house rules apply"), (1, None), (1, None)]
    findings_df = scan_licenses(
        table(spark, "documents", rows), [Template("house", "House rules")]
    )
    matched_row = (None, 5, [(0, "house", 2, 4, 1.0)], ["house"], 1.0)
    assert_rows(findings_df, [matched_row, *[(1, 0, [], [], 0.0)] * 2])


def test_distinguishes_many_templates_with_shared_words(spark):
    templates = [
        Template(str(n), f"terms a{n % 50} b{n // 50} apply") for n in range(5000)
    ]
    texts = [
        "terms a7 b3 apply; terms a3 b7 apply",
        "terms b3 a7 apply",
        "a7 b3 apply",
        "terms a7",
    ]
    findings_df = scan_licenses(documents(spark, texts), templates).select(
        "doc_id", "labels"
    )
    assert_rows(findings_df, [(0, ["157", "353"]), (1, []), (2, []), (3, [])])


def test_reports_every_occurrence_of_repeated_notice(spark):
    [starts] = (
        scan_licenses(documents(spark, ["CC BY-NC " * 40_000]))
        .select("matches.start")
        .first()
    )
    assert starts == list(range(0, 120_000, 3))


def test_empty_template_list_yields_no_matches(spark):
    assert_rows(
        scan_licenses(documents(spark, ["CC BY-NC"]), []), [(0, 3, [], [], 0.0)]
    )


def test_raises_when_key_phrase_is_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []), [Template("house", "House rules", ("garden",))]
        )
