"""Tests for language identification on held-out texts, unknown languages and edge cases."""

import random
import zlib

import numpy as np
import pytest

from quotemill.llm import jobs
from quotemill.llm.language import fit_language_model, with_language
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_text,
    read_rows,
    write_corpus,
)

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(documents):
    """Fit a model on the languages `bb` (one script) and `two` (two scripts)."""
    rng = random.Random(1)
    labels = {"aa": "two", "bb": "bb", "cc": "two"}
    rows = [
        (n, generate_text(rng, 60, lang), labels[lang])
        for n, lang in enumerate([*labels] * 30)
    ]
    rows += [(None, None, "void"), (1, "123", "digits"), (2, "unlabelled", None)]
    return fit_language_model(documents(rows, LABELLED_SCHEMA))


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = jobs.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: is_held_out(n) for n in labels
    }
    held_out = [row for row in predictions if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.02


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rng = random.Random(2)
    languages = ["bb" if is_held_out(n) else "aa" for n in range(30)]
    rows = [(n, generate_text(rng, 30, lang), lang) for n, lang in enumerate(languages)]
    predictions = jobs.document_languages(spark, write_corpus(tmp_path, rows))
    assert collect_sorted_rows(predictions.select("lang_pred").distinct()) == [("aa",)]


def test_identifies_each_script_and_rejects_unknown_languages(documents, model):
    rng = random.Random(3)
    texts = [generate_text(rng, 60, lang) for lang in ("aa", "cc", "bb")] + [
        "αβγ δεζ ηθι κλμ " * 9
    ]
    texts.append(f"{generate_text(rng, 3000, 'bb')} {LONG_TEXT}")
    predictions = with_language(documents(enumerate(texts)), model)
    assert set(model.languages) == {"two", "bb"}
    assert_rows_equal(
        predictions.selectExpr(
            "doc_id", "IF(rejected, NULL, lang_pred)", "score > 0.8"
        ),
        [
            (0, "two", True),
            (1, "two", True),
            (2, "bb", True),
            (3, None, False),
            (4, "two", True),
        ],
    )


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    predictions = with_language(odd_docs, model)
    assert_rows_equal(
        predictions.selectExpr("doc_id", "lang_pred = 'und'", "score BETWEEN 0 AND 1"),
        [
            (doc_id, not any(map(str.isalpha, text or "")), True)
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_ties_are_broken_by_language_name(documents):
    docs = documents(
        [(1, "same words", "zz"), (2, "same words", "yy")] * 3, LABELLED_SCHEMA
    )
    predictions = with_language(docs, fit_language_model(docs))
    assert collect_sorted_rows(predictions.select("lang_pred")) == [("yy",)] * 6


def test_empty_training_set_leaves_all_rows_undetermined(documents, odd_docs):
    predictions = with_language(
        odd_docs, fit_language_model(documents([], LABELLED_SCHEMA))
    )
    assert collect_sorted_rows(
        predictions.select("lang_pred", "score", "rejected").distinct()
    ) == [("und", 0, True)]
