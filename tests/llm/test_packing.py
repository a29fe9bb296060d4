"""Tests for retrieval-based packing: lossless round trips, BM25 scores and topic grouping."""

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quotemill.llm import jobs
from quotemill.llm.bm25 import STATISTICS_BITS, Bm25Index, CorpusStatistics
from quotemill.llm.packing import PackingSettings, pack_by_retrieval
from quotemill.llm.terms import hash_terms
from quotemill.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_rows

SMALL_SETTINGS = PackingSettings(separator_id=1, window=100, shard_bytes=4096)


def pack(docs, settings: PackingSettings) -> list[dict]:
    packed = pack_by_retrieval(
        docs, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), settings
    )
    return packed.toArrow().sort_by("sequence_id").to_pylist()


def tokenize_documents(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    encoded = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encoded]


def unpack_sequences(sequences: list[dict], window: int) -> Counter:
    """Validate the sequence layout and count the reassembled (doc_id, token IDs) pairs."""
    doc_counts, ids = Counter(), []
    for sequence in sequences:
        tokens = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        offset = 0
        for piece in sequence["pieces"]:
            assert (piece["offset"], piece["start"]) == (offset, len(ids))
            offset += piece["length"]
            ids += tokens[piece["offset"] : offset]
            if len(ids) == piece["doc_tokens"]:
                doc_counts[piece["doc_id"], tuple(ids)] += 1
                ids = []
        assert offset == sequence["n_tokens"] <= window and not any(tokens[offset:])
        assert len(tokens) == (offset if offset.bit_count() == 1 else window)
    return doc_counts


def test_edge_case_rows_round_trip_regardless_of_partitioning(odd_docs):
    sequences = pack(odd_docs, SMALL_SETTINGS)
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert unpack_sequences(sequences, 100) == Counter(
        zip(doc_ids, map(tuple, tokenize_documents(texts)))
    )
    assert pack(odd_docs.repartition(3), SMALL_SETTINGS) == sequences


def test_sample_corpus_pieces_cover_documents_and_sequences_contiguously(
    spark, sample_dir
):
    doc_ids, texts = zip(*read_rows(sample_dir, "documents", "doc_id", "text"))
    tokens_by_doc = dict(zip(doc_ids, tokenize_documents(texts)))
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    doc_lengths, seq_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.start, piece.offset) == (
            doc_lengths[piece.doc_id],
            seq_lengths[piece.sequence_id],
        )
        tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(tokens),
            len(tokens_by_doc[piece.doc_id]),
        )
        doc_lengths[piece.doc_id] += piece.length
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(
        seq_lengths.values()
    ) == 2048 and seq_lengths.total() > 0.99 * 2048 * len(seq_lengths)


def test_scores_match_bm25_formula():
    rng = random.Random(1)
    docs = [rng.choices("abcdefghijkl", k=rng.randint(0, 15)) for _ in range(30)]
    texts = pa.array([" ".join(words) for words in docs], pa.large_string())
    buckets = hash_terms(texts).frequencies(STATISTICS_BITS)[1]
    n_terms = sum(map(len, docs))
    frequencies = np.bincount(buckets, minlength=2**STATISTICS_BITS)
    index = Bm25Index(
        texts, CorpusStatistics.of(frequencies, 30, n_terms), query_terms=99
    )

    def bm25_weight(term: str, words: list[str]) -> float:
        doc_freq = sum(term in doc for doc in docs)
        term_freq = words.count(term)
        idf = math.log(1 + (30 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(words) * 30 / n_terms))
        )

    for query_index, query_doc in enumerate(docs):
        query = {term for term in query_doc if sum(term in doc for doc in docs) < 15}
        expected = [sum(bm25_weight(term, words) for term in query) for words in docs]
        assert index.scores(query_index) == pytest.approx(expected, rel=1e-5)


def test_topics_are_contiguous_within_each_shard(documents):
    rng = random.Random(2)
    topics = [[f"{name}{letter}" for letter in "abcdef"] for name in "ghijklmnop"]
    rows = [
        (n, " ".join(["the", *rng.choices(topics[n % 10], k=8)])) for n in range(400)
    ]
    sequences = pack(documents(rows), replace(SMALL_SETTINGS, shard_bytes=60_000))
    n_runs = 0
    for _, shard in groupby(sequences, lambda sequence: sequence["sequence_id"] >> 32):
        topic_ids = (
            piece["doc_id"] % 10 for sequence in shard for piece in sequence["pieces"]
        )
        runs = [topic for topic, _ in groupby(topic_ids)]
        assert len(runs) == len(set(runs))
        n_runs += len(runs)
    assert n_runs < 10 * (1 + (sequences[-1]["sequence_id"] >> 32))


@pytest.mark.parametrize(
    "doc_ids", [range(600), [None] * 599 + [7]], ids=["own ids", "one id"]
)
def test_large_duplicate_group_is_distributed_across_shards(documents, doc_ids):
    sequences = pack(
        documents((n, "the very same text") for n in doc_ids), SMALL_SETTINGS
    )
    per_shard = defaultdict(set)
    for sequence in sequences:
        shard = sequence["sequence_id"] >> 32
        per_shard[shard] |= {
            (piece["doc_id"], piece["copy"]) for piece in sequence["pieces"]
        }
    assert (
        len(set().union(*per_shard.values())) == 600
        and max(map(len, per_shard.values())) < 30
    )


def test_duplicate_rows_are_numbered_and_packed_in_separate_sequences(documents):
    rng = random.Random(3)
    rows = [(n, generate_text(rng, 12)) for n in range(60)]
    sequences = pack(documents(rows * 2), replace(SMALL_SETTINGS, shard_bytes=2**20))
    packed_copies = [
        (piece["doc_id"], piece["copy"]) for row in sequences for piece in row["pieces"]
    ]
    assert set(packed_copies) == {(n, copy) for n in range(60) for copy in (0, 1)}
    for sequence in sequences[:-3]:
        assert (
            max(Counter(piece["doc_id"] for piece in sequence["pieces"]).values()) == 1
        )
