"""Test chunked tokenization and pre-token-based counts against full-text `tokenizers` output."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import jobs
from quotemill.llm.token_counts import count_tokens
from quotemill.llm.tokenizer import ChunkTokenizer, resolve_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, read_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u3000",
    *"aZéÉßÿµ×÷İΣ7²中😀\u0301\u0338.,'_|<>=\x00",
    *(
        " word",
        " Élan",
        "  ",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
_text_strategy = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()
)


@pytest.fixture(
    scope="module", params=[jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER]
)
def both_ways(request):
    path = resolve_tokenizer_path(request.param)
    return ChunkTokenizer(path), Tokenizer.from_file(path)


def expected_counts(rows: list[tuple]) -> list[tuple]:
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    )
    texts = [text or "" for _, text in rows]
    encoded = reference_tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    ]


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(st.lists(_text_strategy, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(both_ways, texts):
    chunk_tokenizer, reference_tokenizer = both_ways
    ids, offsets = chunk_tokenizer.encode(pa.array(texts, pa.large_string()))
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert (
            ids[start:end].tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_rejects_tokenizer_with_add_prefix_space(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        ChunkTokenizer(str(tmp_path / "tokenizer.json"))


@pytest.mark.parametrize("n_broadcast", [0, 20, 10**6])
def test_edge_case_token_counts_are_independent_of_join_strategy(odd_docs, n_broadcast):
    counts = count_tokens(
        odd_docs, resolve_tokenizer_path(jobs.COUNTING_TOKENIZER), n_broadcast
    )
    assert_rows_equal(counts, expected_counts(EDGE_CASE_ROWS))


def test_token_counts_match_reference_on_sample_corpus(spark, sample_dir):
    expected = expected_counts(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert_rows_equal(
        jobs.document_tokens(spark, sample_dir),
        [
            (doc_id, n_bytes, n_tokens, n_tokens > 1024)
            for doc_id, n_bytes, n_tokens in expected
        ],
    )
