"""Tests for the corpus pipeline on injected cases and for every corpus query on empty tables."""

from __future__ import annotations

import os
from contextlib import nullcontext

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airgrade.llm import queries
from tests.llm.samples import EDGE_CASE_TEXTS, prose, table, write_tables
from tests.support import assert_rows, losing_first_attempts

PASSAGE = prose("passage", 60)
QUESTION = prose("question", 20)
CLEAN_DOCS = {n: prose(n, 80) for n in range(100)}
LOW_QUALITY_DOCS = {n: prose(n, 80).replace(" ", "$$$ ") for n in range(100, 110)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: f"{CLEAN_DOCS[1]} again",
    202: f"{prose(202, 70)} {PASSAGE}",
    203: f"{prose(203, 70)}-{PASSAGE}",
    204: f"{prose(204, 70)} {QUESTION}",
    205: prose("long", 30_000),
}
ROWS = [
    *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
    *enumerate(EDGE_CASE_TEXTS, 300),
    (2, CLEAN_DOCS[2]),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(n, int(n in CLEAN_DOCS)) for n in range(5, 105)]
    return write_tables(
        tmp_path, documents=ROWS, labels=labels, benchmark=[(1, QUESTION)]
    )


@pytest.mark.parametrize(
    "mishaps", [nullcontext, losing_first_attempts], ids=["calm", "retried"]
)
def test_token_ids_reflect_all_pipeline_stages(spark, data_dir, mishaps):
    expected_texts = CLEAN_DOCS | {
        202: INJECTED_DOCS[202],
        203: f"{prose(203, 70)}-",
        205: INJECTED_DOCS[205],
    }
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    encodings = tokenizer.encode_batch(
        list(expected_texts.values()), add_special_tokens=False
    )
    expected = zip(expected_texts, (encoding.ids for encoding in encodings))
    with mishaps(spark):
        assert_rows(
            corpus_pipeline.run(spark, data_dir).select("doc_id", "ids"), expected
        )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_clean_rows_and_extra_columns(spark, data_dir, name):
    docs_df = table(
        spark, "documents", [(None, CLEAN_DOCS[0], "en", "web", 1), (1, CLEAN_DOCS[1])]
    )
    docs_df = docs_df.select(*reversed(docs_df.columns))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(result_df, docs_df.collect())


@pytest.mark.parametrize(
    "job",
    [
        queries.repeated_passages,
        queries.archive_round_trip,
        queries.token_digests,
        queries.quality_verdicts,
        queries.document_languages,
        queries.toxicity_scores,
        queries.page_texts,
        queries.near_duplicate_groups,
        queries.benchmark_overlap,
        queries.license_findings,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_yield_empty_result(spark, tmp_path, job):
    result_df = job(spark, write_tables(tmp_path))
    assert result_df.collect() == [] and result_df.dtypes[0][1] == "bigint"
