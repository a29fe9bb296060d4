"""Test text metrics against a Python reference, and the label model against synthetic ground truth."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from quotemill.llm import jobs
from quotemill.llm.rules import BAD, fit_label_model, apply_quality_rules
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_rows, write_corpus

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(1)
    parts = ["a ", "a ", "b ", "a\n", "\n", " \n", "😀<> "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    text_at_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*texts, text_at_threshold, text_at_threshold[:-3], "a " * 5, "a " * 6], 100
        ),
    ]
    verdicts = jobs.rule_verdicts(spark, write_corpus(tmp_path, rows))
    assert_rows_equal(
        verdicts.drop("kept", "quality_probability"),
        [expected_metrics(*r) for r in rows],
    )
    assert verdicts.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_sample_corpus_verdicts_agree_with_unseen_labels(spark, sample_dir):
    verdicts = jobs.rule_verdicts(spark, sample_dir)
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        verdicts.drop("kept", "quality_probability"),
        [expected_metrics(*r) for r in rows],
    )
    predictions = dict(
        collect_sorted_rows(verdicts.filter("NOT base_failed").select("doc_id", "kept"))
    )
    labels = [
        row
        for row in read_rows(sample_dir, "labels", "doc_id", "quality")
        if row[0] in predictions
    ]
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if is_good]) > 0.99
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if not is_good])
        < 0.1
    )


def test_label_model_recovers_accuracies_and_downweights_unreliable_rule(frame):
    rng = np.random.default_rng(2)
    accuracies = np.array([0.97, 0.9, 0.85, 0.8, 0.55])
    true_labels = np.where(rng.random((8000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((8000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random((8000, 5)) < 0.8
    votes_df = frame("a INT, b INT, c INT, d INT, e INT", map(tuple, votes.tolist()))
    model = fit_label_model(votes_df.select(array(*"abcde").alias("votes")), 5)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.04)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    cases = [1, 1, 0, 0, BAD], [BAD, 0, 0, 0, 1]
    good_case_prob, bad_case_prob = votes_df.select(
        *(model.probability(lit(case)) for case in cases)
    ).first()
    assert good_case_prob > 0.95 and bad_case_prob < 0.5


def test_keeps_all_documents_in_clean_corpus(documents):
    rng = random.Random(3)
    texts = [
        generate_text(rng, rng.randint(12, 300), rng.choice(["aa", "cc"]))
        for _ in range(200)
    ]
    docs = documents(enumerate(texts))
    assert collect_sorted_rows(apply_quality_rules(docs).groupBy("kept").count()) == [
        (True, 200)
    ]
