"""Held-out tests for the toxicity model trained on document labels. All insults are synthetic."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from airgrade.llm import queries, toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_rows,
    table,
)


def sentences(seed, count):
    return " ".join(
        f"{prose(f'{seed}/{n}', 7, 'abcde').capitalize()}." for n in range(count)
    )


def insult(ending):
    return f"Abc zorg{ending} dee!"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{sentences(n, 4)} {insult(prose(n, 1)) * (n % 5 == 0)} {sentences(-n, 4)}"
        for n in range(300)
    ]
    labels = [(n, None, int(n % 5 == 0)) for n in range(300)]
    labels += [(None, 1, 1), (1, 1, None), (5, 1, 1), (300, 1, 0), (999, 1, 1)]
    return toxicity.train(
        documents(spark, [*texts, None]), table(spark, "labels", labels)
    )


def test_locates_toxic_sentence_in_long_text(spark, model):
    clean_text = f"Éé ü.\n{sentences('long', 3000)}"
    toxic_text = f"{clean_text} {insult('ish')} {sentences('end', 3)}"
    predictions = collect_by_id(
        toxicity.score(documents(spark, [clean_text, toxic_text]), model)
    )
    [sentence] = predictions[1].sentences
    assert (
        predictions[0].score < 0.2 < 0.9 < predictions[1].score
        and predictions[0].sentences == []
    )
    assert (
        sentence.text
        == toxic_text.encode()[sentence.start : sentence.end].decode()
        == insult("ish")
    )


def test_learns_stem_from_inflections_in_two_documents(spark):
    texts = [sentences(n, 8) for n in range(20)]
    texts += [
        " ".join(map(insult, endings))
        for endings in (["en", "is", "u"], ["a", "os", "y"])
    ]
    labels_df = table(spark, "labels", [(n, None, int(n >= 20)) for n in range(22)])
    model = toxicity.train(documents(spark, texts), labels_df)
    predictions = collect_by_id(
        toxicity.score(documents(spark, [sentences("new", 8), insult("lich")]), model)
    )
    assert predictions[0].score < 0.1 and predictions[1].score > 0.5


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = toxicity.ToxicityModel(
        np.zeros(0, np.int64), np.zeros(0), bias=-1.0, leak=-2.0
    )
    row = toxicity.score(
        documents(spark, ["One. Two!? ...\nthree"]), model, threshold=0
    ).first()
    assert [sentence.text for sentence in row.sentences] == ["One.", "Two!", "three"]
    non_toxic_prob = math.prod(1 - sentence.score for sentence in row.sentences) / (
        1 + math.exp(-2)
    )
    assert row.score == pytest.approx(1 - non_toxic_prob)


def test_edge_case_rows_get_low_scores(spark, model):
    rows = [(doc_id, text) for doc_id in (None, 1) for text in EDGE_CASE_TEXTS]
    predictions = toxicity.score(table(spark, "documents", rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score < 0.1 for row in predictions
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 0)]], ids=["no labels", "no toxic label"]
)
def test_score_is_low_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, [insult("s")])
    model = toxicity.train(docs_df, table(spark, "labels", labels))
    assert toxicity.score(docs_df, model).first().score < 0.1


def test_toxicity_scores_is_accurate_on_held_out_set(spark, large_dir):
    predictions = collect_by_id(queries.toxicity_scores(spark, large_dir))
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, row in predictions.items()
    )
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]].predicted)
        for row in read_rows(large_dir, "labels")
        if predictions[row["doc_id"]].held_out
    )
    assert (
        confusion_matrix[1, 1] > 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    )
