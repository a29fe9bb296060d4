"""Tests for ordinal regression gradients, parameter recovery and grading of held-out documents."""

import random
from pathlib import Path

import numpy as np
import pytest

from quotemill.llm.batches import lengths_to_offsets
from quotemill.llm.corpus import LABELS_SCHEMA, Corpus
from quotemill.llm.ordinal import (
    SparseRows,
    fit_ordinal,
    compute_gradients,
    compute_tail_probabilities,
    spacing_to_thresholds,
)
from quotemill.llm.quality import (
    fit_quality_model,
    grades_from_labels,
    select_by_quality,
    with_quality,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

RATING_SCHEMA = "doc_id BIGINT, grade DOUBLE"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    levels = np.arange(12) % 4
    params = rng.normal(size=15)

    def loss(values: np.ndarray) -> float:
        probabilities = -np.diff(
            compute_tail_probabilities(values[:12], spacing_to_thresholds(values[12:]))
        )
        return -np.log(probabilities[np.arange(12), levels]).sum()

    numeric = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(15)
    ]
    analytic = np.concatenate(compute_gradients(params[:12], levels, params[12:]))
    assert analytic == pytest.approx(numeric, abs=1e-6)


def test_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(2)
    true_weights = np.array([2.0, -1.5, 1.0, 0, 0, 0])
    features = rng.random((20_000, 6)) < 0.4
    levels = np.searchsorted(
        [-1.0, 0.5, 2.0], features @ true_weights + rng.logistic(size=20_000)
    )
    rows = SparseRows(np.nonzero(features)[1], lengths_to_offsets(features.sum(axis=1)))
    fitted_weights, thresholds = fit_ordinal(rows, levels, 6, penalty=0.5)
    assert (
        fitted_weights == pytest.approx(true_weights, abs=0.1)
        and not fitted_weights[3:].any()
    )
    assert thresholds == pytest.approx([-1.0, 0.5, 2.0], abs=0.1)


def test_grading_accuracy_on_held_out_large_sample(spark, sample_dir):
    corpus = Corpus(spark, str(Path(sample_dir).with_name("sf0.1")))
    ratings = grades_from_labels(corpus.labels())
    model = fit_quality_model(corpus.documents(), ratings.filter("doc_id % 4 > 0"))
    held_out = corpus.documents().join(ratings.filter("doc_id % 4 = 0"), "doc_id")
    graded = with_quality(held_out, model).selectExpr(
        "*", "int(tail_probability >= 0.5) AS kept"
    )
    low_quality, toxic, clean = collect_sorted_rows(
        graded.groupBy("grade").avg("kept", "expected_grade")
    )
    assert low_quality[1] < 0.03 and toxic[1] < 0.12 and clean[1] > 0.99
    assert [low_quality[2], toxic[2], clean[2]] == pytest.approx([0, 1, 2], abs=0.15)


def test_learns_arbitrary_grade_scale_from_bounded_sample(frame, documents):
    # The positive and negative marker words are synthetic test data.
    rng = random.Random(3)
    markers = {1.0: "dunderhead", 2.5: "", 5.0: "splendid"}
    grades = [rng.choice(list(markers)) for _ in range(600)]
    docs = documents(
        (n, f"{generate_text(rng, 40)} {markers[grade]}")
        for n, grade in enumerate(grades)
    )
    ratings = frame(RATING_SCHEMA, enumerate(grades))
    model = fit_quality_model(docs, ratings, max_examples=400, max_entries=20_000)
    scored = collect_sorted_rows(
        with_quality(docs, model).select("doc_id", "expected_grade")
    )
    assert [grade for _, grade in scored] == pytest.approx(grades, abs=0.2)
    selected = select_by_quality(docs, model, min_grade=2)
    assert selected.columns == docs.columns
    assert_rows_equal(
        selected.select("doc_id"),
        [(n,) for n, grade in enumerate(grades) if grade >= 2],
    )


@pytest.mark.parametrize(
    "grades, expected", [([], 0.0), ([(3, 4.0), (3, 9.0), (None, 1.0)], 4.0)]
)
def test_keeps_all_rows_with_fewer_than_two_usable_grades(
    frame, odd_docs, grades, expected
):
    model = fit_quality_model(
        odd_docs, frame(RATING_SCHEMA, [*grades, (4, None), (999, 0.0)])
    )
    scores = with_quality(odd_docs, model).select("expected_grade", "tail_probability")
    assert collect_sorted_rows(scores) == [(expected, 1.0)] * len(EDGE_CASE_ROWS)


def test_training_and_scoring_handle_edge_case_rows(frame, odd_docs):
    model = fit_quality_model(
        odd_docs, frame(RATING_SCHEMA, [(n, n % 3) for n in range(13)])
    )
    scores_in_range = (
        "expected_grade BETWEEN 0 AND 2 AND tail_probability BETWEEN 0 AND 1"
    )
    assert with_quality(odd_docs, model).filter(scores_in_range).count() == len(
        EDGE_CASE_ROWS
    )


def test_labels_map_to_three_grades(frame):
    cases = {(0, 0): 0, (0, 1): 0, (0, None): 0, (1, 1): 1, (1, 0): 2}
    cases |= {(1, None): None, (None, 1): None}
    labels = frame(LABELS_SCHEMA, [(n, *case) for n, case in enumerate(cases)])
    assert_rows_equal(grades_from_labels(labels), enumerate(cases.values()))
