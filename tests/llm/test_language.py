from __future__ import annotations

import zlib

import numpy as np
import pytest

from cartledger.llm import queries
from cartledger.llm.language import (
    filter_by_language,
    train_language_model,
    with_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_passed_through,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, sample_folder


def make_labelled_rows(seeds, n_words):
    return [
        (n, generate_text(n, n_words, lang), lang) for n in seeds for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(range(30), 40) + edge_case_rows()
    return train_language_model(
        with_conflicting_columns(documents(spark, rows), "draw"), sample_rows=60
    )


def grams(text):
    text = text.encode().lower()
    return {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}


def kernel(a, b):
    return len(grams(a) & grams(b)) / np.sqrt(len(grams(a)) * len(grams(b)))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = make_labelled_rows(range(5), 6)
    test_texts = ["Skei laña", "кова jord", "pé"]
    model = train_language_model(documents(spark, rows), ridge=0.1)
    kernel_matrix = np.array([[kernel(a[1], b[1]) for b in rows] for a in rows])
    targets = np.array([[row[2] == lang for lang in model.languages] for row in rows])
    coefficients = np.linalg.solve(kernel_matrix + 0.1 * np.eye(len(rows)), targets)
    for _, text, _, _, prediction in with_language(
        documents(spark, enumerate(test_texts)), model
    ).collect():
        scores = np.maximum(
            np.array([kernel(text, row[1]) for row in rows]) @ coefficients, 0
        )
        assert prediction.lang == model.languages[scores.argmax()]
        coverage = np.mean(
            [any(gram in grams(row[1]) for row in rows) for gram in grams(text)]
        )
        assert prediction.score == pytest.approx(
            coverage**0.5 * scores.max() / scores.sum(), abs=1e-5
        )


def test_classifies_unseen_texts_without_truncation(spark, model):
    rows = make_labelled_rows(range(100, 130), 3) + [
        (1, "0 " * 600_000 + generate_text(1, 50, "east"), "east")
    ]
    predictions = (
        with_language(documents(spark, rows), model)
        .select("lang", "language")
        .collect()
    )
    assert all(
        lang == language.lang and 0.5 < language.score <= 1
        for lang, language in predictions
    )


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 34"), (2, "漢字仮名交文")]
    input_df = with_conflicting_columns(documents(spark, rows), "language")
    undetermined_df = with_language(input_df, model).filter(
        "language.lang = 'und' AND language.score = 0"
    )
    assert {row.doc_id for row in undetermined_df.collect()} == {
        9001,
        9002,
        9003,
        None,
        1,
    }
    filtered_df = filter_by_language(input_df, model)
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        0,
        9004,
        9005,
        9005,
        9005,
    ]
    assert_passed_through(filtered_df, input_df)


def test_empty_tables(spark, model):
    assert with_language(documents(spark, []), model).collect() == []
    empty_model = train_language_model(documents(spark, []))
    input_df = documents(spark, [(1, "a"), (2, "")])
    assert {row.language for row in with_language(input_df, empty_model).collect()} == {
        ("und", 0.0)
    }
    assert [
        row.doc_id for row in filter_by_language(input_df, empty_model).collect()
    ] == [1]


def test_job_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_folder(), "documents")
    }
    rows = queries.document_languages(spark, sample_folder()).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
