"""Tests for language identification on held-out documents and synthetic language mixtures."""

from __future__ import annotations

import zlib
from statistics import fmean

import numpy as np
import pytest

from airgrade.llm import language, queries
from tests.llm.samples import (
    collect_by_id,
    documents,
    prose,
    read_rows,
    table,
    write_tables,
)
from tests.support import assert_rows

ALPHABETS = {"aa": "aeiklmnt", "bb": "aeoprstu", "cc": "éèçaiovz"}


def generate_text(lang, n_words, seed=0):
    return prose(f"{lang}{seed}", n_words, ALPHABETS[lang])


TRAINING_ROWS = [
    (n, generate_text(lang, 2000, "training"), lang) for n, lang in enumerate(ALPHABETS)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        table(spark, "documents", [*TRAINING_ROWS, (7, "xyz", None), (8, None, "dd")])
    )


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [
        {"aa": 40},
        {"bb": 70, "cc": 30},
        {"cc": 50, "aa": 30, "bb": 20},
        {"bb": 30_000},
    ]
    texts = [
        " ".join(generate_text(lang, n) for lang, n in word_counts.items())
        for word_counts in mixtures
    ]
    predictions = collect_by_id(
        language.identify_languages(documents(spark, texts), model)
    )
    for doc_id, word_counts in enumerate(mixtures):
        shares = [n / sum(word_counts.values()) for n in word_counts.values()]
        assert [component.lang for component in predictions[doc_id].mixture] == list(
            word_counts
        )
        assert [
            component.share for component in predictions[doc_id].mixture
        ] == pytest.approx(shares, abs=0.03)
        assert predictions[doc_id][1:3] == (
            next(iter(word_counts)),
            pytest.approx(shares[0], abs=0.03),
        )


def test_penalty_excludes_language_of_single_foreign_word(spark, model):
    docs_df = documents(spark, [f"{generate_text('aa', 100)} {generate_text('cc', 1)}"])
    assert language.identify_languages(docs_df, model).first().mixture == [("aa", 1.0)]
    assert (
        len(language.identify_languages(docs_df, model, penalty=0).first().mixture) == 2
    )


def test_inferred_proportions_match_grid_search():
    likelihoods = (
        np.random.default_rng(1).dirichlet([0.15, 0.3], 500).T.astype(np.float32)
    )
    grid = np.linspace(0.01, 0.99, 981)
    log_likelihoods = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    shares = language.infer_mixtures(likelihoods + 1e-9, np.array([500]), penalty=0)
    assert shares[0, 0] == pytest.approx(grid[log_likelihoods.argmax()], abs=0.005)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, "12 !? \n"), (3, "🙂 ½ …")]
    predictions_df = language.identify_languages(
        table(spark, "documents", [*rows, (4, "漢")]), model
    )
    assert_rows(
        predictions_df.filter("doc_id IS DISTINCT FROM 4"),
        [(n, "und", 0.0, []) for n, _ in rows],
    )
    unknown_script = collect_by_id(predictions_df)[4]
    assert unknown_script.lang_pred in ALPHABETS and 0 < unknown_script.score < 1


def test_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, ["some words"])
    assert_rows(
        language.identify_languages(docs_df, language.train(docs_df)),
        [(0, "und", 0.0, [])],
    )


def test_train_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language.train(table(spark, "documents", TRAINING_ROWS), max_languages=2)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    is_held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(12)]
    langs = ["bb" if held_out else "aa" for held_out in is_held_out]
    rows = [(n, generate_text(lang, 50), lang) for n, lang in enumerate(langs)]
    predictions_df = queries.document_languages(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert_rows(
        predictions_df.select(predictions_df.columns[:3]),
        [(*row, "aa") for row in enumerate(is_held_out)],
    )


def test_document_languages_is_accurate_on_held_out_set(spark, medium_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    held_out = (
        queries.document_languages(spark, medium_dir).filter("held_out").collect()
    )
    assert fmean(row.lang_pred == true_langs[row.doc_id] for row in held_out) > 0.98
    assert all(0 <= row.score <= 1 for row in held_out)
