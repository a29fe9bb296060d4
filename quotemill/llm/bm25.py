"""A single shard of a BM25 inverted index (Robertson and Zaragoza, 2009), queried by document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotemill.llm.batches import lengths_to_offsets, iter_text_slices
from quotemill.llm.terms import hash_terms

# Terms are identified by 36 bits of their hash; corpus statistics are bucketed by the top 20.
TERM_BITS = 36
STATISTICS_BITS = 20
_ENTRY_BITS = 63 - TERM_BITS
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_IDF_OF_HALF = np.float32(np.log(2))


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics, shared by all shards so that their scores are comparable."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(cls, document_frequencies: np.ndarray, n_docs: float, n_terms: float):
        odds = (n_docs - document_frequencies + 0.5) / (document_frequencies + 0.5)
        return cls(np.log1p(odds).astype(np.float32), max(n_terms, 1) / max(n_docs, 1))


class Bm25Index:
    """Inverted index over `texts`. A document's query is its top `query_terms` terms by weight,
    among those that also occur in another indexed text but in less than half the corpus.
    """

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics, query_terms: int):
        self.n_docs = len(texts)
        docs, terms, counts = _compute_term_frequencies(texts)
        relative_lengths = (
            np.bincount(docs, counts, self.n_docs) / statistics.mean_length
        )
        length_norm = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_lengths
        )
        idf = statistics.idf[terms >> (TERM_BITS - STATISTICS_BITS)]
        weights = idf * counts * (_SATURATION + 1) / (counts + length_norm[docs])

        term_order = _stable_argsort(terms)
        self._docs = docs[term_order]
        self._weights = weights[term_order]
        posting_starts = np.flatnonzero(np.diff(terms[term_order], prepend=-1))
        doc_freqs = np.diff(posting_starts, append=len(terms))
        self._postings = np.column_stack([posting_starts, posting_starts + doc_freqs])
        is_informative = (
            np.repeat(doc_freqs > 1, doc_freqs) & (idf > _IDF_OF_HALF)[term_order]
        )
        self._choose_queries(doc_freqs, is_informative, query_terms)

    def scores(self, query_doc: int) -> np.ndarray:
        """Return each document's BM25 score for the query built from document `query_doc`."""
        terms = self._queries[
            self._query_starts[query_doc] : self._query_ends[query_doc]
        ]
        posting_ranges = self._postings[terms].tolist()
        if not posting_ranges:
            return np.zeros(self.n_docs)
        docs = np.concatenate([self._docs[start:end] for start, end in posting_ranges])
        weights = np.concatenate(
            [self._weights[start:end] for start, end in posting_ranges]
        )
        return np.bincount(docs, weights, self.n_docs)

    def _choose_queries(
        self, doc_freqs: np.ndarray, mask: np.ndarray, query_terms: int
    ) -> None:
        terms = np.repeat(np.arange(len(doc_freqs)), doc_freqs)[mask]
        docs = self._docs[mask]
        desc_weight_key = 2**14 - 1 - (self._weights[mask] * 128).astype(np.int64)
        self._queries = terms[_stable_argsort(docs << 14 | desc_weight_key)]
        offsets = lengths_to_offsets(np.bincount(docs, minlength=self.n_docs))
        self._query_starts = offsets[:-1].tolist()
        self._query_ends = np.minimum(offsets[1:], offsets[:-1] + query_terms).tolist()


def _compute_term_frequencies(texts: pa.Array) -> tuple[np.ndarray, ...]:
    parts, doc_offset = [], 0
    for text_slice in iter_text_slices(texts):
        docs, terms, counts = hash_terms(text_slice).frequencies(TERM_BITS)
        parts.append((docs + doc_offset, terms, counts))
        doc_offset += len(text_slice)
    return tuple(map(np.concatenate, zip(*parts)))


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort`. Sorting keys packed with their indices is several times faster."""
    return np.sort(keys << _ENTRY_BITS | np.arange(len(keys))) & (2**_ENTRY_BITS - 1)
