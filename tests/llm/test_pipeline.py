"""Test the pipeline stages on synthetic cases, and every job on empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from quotemill.llm import jobs
from quotemill.llm.corpus import DOCUMENTS_SCHEMA
from quotemill.workspace import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, write_corpus
from tests.llm.test_packing import tokenize_documents, unpack_sequences

JOBS = [
    jobs.embedding_neighbours,
    jobs.document_languages,
    jobs.document_likelihoods,
    jobs.document_grades,
    jobs.near_duplicates,
    jobs.secret_report,
    jobs.source_mix,
    jobs.rule_verdicts,
    jobs.document_tokens,
    jobs.packed_pieces,
    corpus_pipeline.run,
]


def run_stages(spark, docs, corpus_dir: str) -> tuple[list[list[tuple]], Counter]:
    """Return the (doc_id, text) rows from each stage before packing, and the packed document counts."""
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            collect_sorted_rows(docs.selectExpr("doc_id", "make_valid_utf8(text)"))
        )
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    sequences = (
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
        .toArrow()
        .sort_by("sequence_id")
    )
    return stage_outputs, unpack_sequences(sequences.to_pylist(), 2048)


def count_tokenized_documents(rows: list[tuple]) -> Counter:
    doc_ids, texts = zip(*rows)
    return Counter(zip(doc_ids, map(tuple, tokenize_documents(texts))))


def test_each_stage_produces_expected_output(spark, documents, tmp_path):
    # The low-quality text, insult and password are synthetic test data.
    rng = random.Random(1)
    clean = [generate_text(rng, 80) for _ in range(120)]
    clean[7] += " password=made-up-1"
    low_quality = ["### ".join(generate_text(rng, 80).split()) for _ in range(40)]
    toxic = [f"{generate_text(rng, 80)} dunderhead" for _ in range(40)]
    texts = [*clean, *low_quality, *toxic, clean[0], clean[1].replace(" ", "  ")]
    rows = [(n, text, "aa", "abc"[n % 3], len(text)) for n, text in enumerate(texts)]
    labels = [(n, int(not 120 <= n < 160), int(n >= 160)) for n in range(0, 200, 2)]

    corpus_dir = write_corpus(tmp_path, rows, labels)
    (filtered, deduplicated, masked, mixed), packed = run_stages(
        spark, documents(rows, DOCUMENTS_SCHEMA), corpus_dir
    )
    assert [doc_id for doc_id, _ in filtered] == [*range(120), 200, 201]
    assert deduplicated == list(enumerate(clean))
    assert masked == [
        (n, text.replace("made-up-1", "[SECRET]")) for n, text in deduplicated
    ]
    per_source = Counter(doc_id % 3 for doc_id, _ in mixed)
    assert set(mixed) < set(masked)
    assert [per_source[source] for source in range(3)] == pytest.approx(
        [80, 66.7, 33.3], abs=1
    )
    assert packed == count_tokenized_documents(mixed)


def test_all_stages_handle_edge_case_rows(spark, documents, tmp_path):
    stage_outputs, packed = run_stages(
        spark, documents(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA), write_corpus(tmp_path)
    )
    assert Counter(stage_outputs[0]) == Counter(EDGE_CASE_ROWS)
    assert packed == count_tokenized_documents(stage_outputs[-1])


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, frame, tmp_path):
    # These bytes are intentionally invalid UTF-8.
    raw = frame(
        DOCUMENTS_SCHEMA.replace("text STRING", "text BINARY"), [(1, b"cut \xc3 off")]
    )
    docs = raw.withColumn("text", raw.text.cast("string"))
    _, packed = run_stages(spark, docs, write_corpus(tmp_path))
    assert set(packed) == set(count_tokenized_documents([(1, "cut \ufffd off")]))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
