"""Tests for text slicing, term hashing and aggregation helpers."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.batches import sum_over_texts, iter_text_slices, to_text_array
from quotemill.llm.corpus import select_most_frequent
from quotemill.llm.terms import hash_terms
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS

TERM_PATTERN = re.compile(r"[!-/:-@\[-`{-~]+|[^\x00-/:-@\[-`{-~]+")


def test_slices_respect_size_limits_without_splitting_texts():
    texts = ["ab", None, "c" * 9, "", "é", "d", "e", "f"]
    slices = [
        part.to_pylist() for part in iter_text_slices(pa.array(["x", *texts])[1:], 4, 3)
    ]
    assert slices == [["ab", ""], ["c" * 9], ["", "é", "d"], ["e", "f"]]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aAbé😀,! \n\x00") | st.text("ab", min_size=8, max_size=40), max_size=6
    )
)
def test_term_hashes_are_equal_iff_terms_are_equal(texts):
    column = to_text_array(pa.array(texts, pa.string()))
    expected = [
        TERM_PATTERN.findall(text) for text in pc.utf8_lower(column).to_pylist()
    ]
    terms = hash_terms(column)
    assert np.diff(terms.offsets).tolist() == [len(row_terms) for row_terms in expected]
    all_terms = sum(expected, [])
    assert (
        len(set(zip(all_terms, terms.hashes)))
        == len(set(all_terms))
        == len(set(terms.hashes))
    )
    rows, _, counts = terms.frequencies(36)
    expected_counts = [
        (row, n)
        for row, row_terms in enumerate(expected)
        for n in Counter(row_terms).values()
    ]
    assert sorted(zip(rows, counts)) == sorted(expected_counts)


def test_vectors_are_summed_over_all_partitions(odd_docs):
    def accumulate(acc, texts):
        acc[0] += len(texts)
        acc[-1] += sum(map(len, texts.to_pylist()))

    total = sum_over_texts(odd_docs.repartition(3), 5000, accumulate)
    assert (total[0], total[-1]) == (
        len(EDGE_CASE_ROWS),
        sum(len(text or "") for _, text in EDGE_CASE_ROWS),
    )
    assert not total[1:-1].any()


def test_select_most_frequent_respects_row_limit(frame):
    counts_df = frame("count BIGINT", [(n,) for n in (900, 40, 7, 7, 7, 1)])
    assert collect_sorted_rows(select_most_frequent(counts_df, 4)) == [(40,), (900,)]
    assert select_most_frequent(counts_df, 6).count() == 6
