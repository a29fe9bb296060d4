"""Pack related documents into the same training sequence using BM25 retrieval.

Based on Zhao et al., "Analysing the Impact of Sequence Composition on Language Model Pre-Training"
(2024), with the index partitioned into shards of lexically similar documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct

from quotemill.llm.batches import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    pack_binary_rows,
    build_record_batch,
    share,
    sum_over_texts,
    to_text_array,
    with_text_batch_columns,
)
from quotemill.llm.bm25 import STATISTICS_BITS, Bm25Index, CorpusStatistics
from quotemill.llm.corpus import content_digest, spread, valid_utf8_text
from quotemill.llm.terms import GOLDEN_RATIO_64, Terms, hash_terms, leading_bits, mix64
from quotemill.llm.tokenizer import ChunkTokenizer
from quotemill.operators.joins import join_lookup
from quotemill.workspace import materialize_measured

SEQUENCES_SCHEMA = """sequence_id BIGINT, n_tokens BIGINT, token_ids BINARY, pieces ARRAY<STRUCT<
    doc_id: BIGINT, copy: BIGINT, doc_tokens: BIGINT, start: BIGINT, length: BIGINT,
    offset: BIGINT, score: DOUBLE>>"""

_ANCHOR_BITS = 10
_N_ROUTING_CELLS = 2 ** (2 * _ANCHOR_BITS)
# Per-row overhead added to the text size, so that a shard of empty texts is also bounded.
_ROW_BYTES = 512
# Larger than any BM25 score, so that duplicates of a row already in the window rank last.
_DUPLICATE_PENALTY = 1e9


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    Each shard indexes `shard_bytes` of text; a task needs about 30 times that much memory.
    """

    separator_id: int
    window: int = 2048
    padding_id: int = 0
    shard_bytes: int = 6 * 2**20
    query_terms: int = 24


class DocumentSpan(NamedTuple):
    sequence: int
    doc: int
    start: int
    length: int
    offset: int
    score: float


def pack_by_retrieval(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings
) -> DataFrame:
    """Pack all documents, each followed by the separator id, into `SEQUENCES_SCHEMA` rows.

    One pass computes the BM25 corpus statistics. Documents are then sharded by MinHashes of their
    terms to co-locate similar ones, with skewed routing cells split across shards. Within a shard,
    each window starts with a seed document and is filled with its unused neighbours in descending
    score order. If they run out, a new seed is chosen. The remainder of a split document seeds the
    next window. Only a shard's last sequence can be short; it is padded to the window size unless
    its length is a power of two.

    `token_ids` holds little-endian unsigned 32-bit ids, of which `n_tokens` are not padding. Each
    entry in `pieces` covers `length` ids from `start` in its document and from `offset` in the
    sequence. Its `score` against the seed is null for the seed itself. The result does not depend
    on the input partitioning.

    A null or empty text produces only the separator, and a long text spans multiple sequences.
    Every row is packed, including those with null or duplicate ids. Rows with the same id and text
    are numbered by `copy`, and share a window only if no other documents remain. Extra columns are
    ignored. Empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text())
    statistics, cell_bytes = _compute_corpus_statistics(docs)
    broadcast_state = share(
        docs.sparkSession, (ChunkTokenizer(tokenizer_path), statistics)
    )
    schema = ddl_to_arrow_schema(SEQUENCES_SCHEMA)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        columns = _pack_shard(key[0].as_py(), shard, *broadcast_state.value, settings)
        return pa.Table.from_batches([build_record_batch(columns, schema)])

    sharded = _with_shard(
        _split_duplicate_groups(texts, settings.shard_bytes),
        cell_bytes,
        settings.shard_bytes,
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, SEQUENCES_SCHEMA)


def _compute_corpus_statistics(docs: DataFrame) -> tuple[CorpusStatistics, np.ndarray]:
    """Return the BM25 corpus statistics and the size in bytes of each routing cell."""
    section_ends = np.cumsum([2**STATISTICS_BITS, _N_ROUTING_CELLS, 2])

    def accumulate(acc: np.ndarray, batch: pa.LargeStringArray) -> None:
        frequencies, cell_bytes, corpus_counts = np.split(acc, section_ends[:-1])
        terms = hash_terms(batch)
        np.add.at(frequencies, terms.frequencies(STATISTICS_BITS)[1], 1.0)
        np.add.at(
            cell_bytes,
            _assign_routing_cells(terms),
            pc.binary_length(batch).to_numpy() + _ROW_BYTES,
        )
        corpus_counts += len(batch), len(terms.hashes)

    totals = sum_over_texts(docs, int(section_ends[-1]), accumulate)
    frequencies, cell_bytes, corpus_counts = np.split(totals, section_ends[:-1])
    return CorpusStatistics.of(frequencies, *corpus_counts), cell_bytes


def _assign_routing_cells(terms: Terms) -> np.ndarray:
    """Combine two MinHashes into a routing cell per text. Adjacent cells share the first hash."""
    cells = np.zeros(len(terms.offsets) - 1, np.int64)
    nonempty = np.flatnonzero(np.diff(terms.offsets))
    for hashes in (terms.hashes, terms.hashes * GOLDEN_RATIO_64):
        min_hashes = mix64(np.minimum.reduceat(hashes, terms.offsets[nonempty]))
        cells[nonempty] = cells[nonempty] << _ANCHOR_BITS | leading_bits(
            min_hashes, _ANCHOR_BITS
        )
    return cells


def _split_duplicate_groups(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Add `first_copy`, a salt that splits large duplicate groups into chunks to avoid skew."""
    keyed = texts.withColumn("key", struct("doc_id", content_digest()))
    chunk_size = expr(
        f"{shard_bytes} DIV (4 * (octet_length(text) + {_ROW_BYTES}L)) + 1 AS per_lot"
    )
    large_groups = (
        keyed.groupBy("key", chunk_size).count().filter("count > 4 * per_lot")
    )
    skewed_keys, n_skewed_keys = materialize_measured(
        large_groups, "repeats", count("*")
    )
    if not n_skewed_keys:
        return texts.withColumn("first_copy", lit(0))
    salted = (
        join_lookup(keyed, skewed_keys, ["key"])
        .distinct()
        .withColumn("first_copy", expr("explode(sequence(0, count - 1, per_lot))"))
        .transform(spread, "key", "first_copy")
        .withColumn(
            "copy", expr("explode(sequence(1, least(per_lot, count - first_copy)))")
        )
    )
    unsalted = join_lookup(keyed, skewed_keys, ["key"], "left_anti").withColumn(
        "first_copy", lit(0)
    )
    return unsalted.unionByName(salted.select(*unsalted.columns)).drop("key")


def _with_shard(
    texts: DataFrame, cell_bytes: np.ndarray, shard_bytes: int
) -> DataFrame:
    """Add `shard` by range-partitioning the routing cells into shards of roughly equal size.

    Each cell covers a range proportional to its bytes, and its documents are hashed across it.
    """
    total_bytes = max(cell_bytes.sum(), 1)
    bounds = lengths_to_offsets(cell_bytes.astype(np.int64)) * (
        np.ceil(total_bytes / shard_bytes) / total_bytes
    )
    broadcast_bounds = share(texts.sparkSession, bounds)

    def get_cell_bounds(batch: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        cells = _assign_routing_cells(hash_terms(batch))
        return broadcast_bounds.value[cells], broadcast_bounds.value[cells + 1]

    fraction = "pmod(xxhash64(doc_id, text, first_copy), 16777216) / 16777216"
    return with_text_batch_columns(
        texts, "low DOUBLE, high DOUBLE", get_cell_bounds
    ).selectExpr(
        "doc_id",
        "text",
        "first_copy",
        f"floor(low + (high - low) * {fraction}) AS shard",
    )


def _pack_shard(
    shard_id: int,
    shard: pa.Table,
    tokenizer: ChunkTokenizer,
    statistics: CorpusStatistics,
    settings: PackingSettings,
) -> tuple:
    """Pack one shard into sequences and return the `SEQUENCES_SCHEMA` columns."""
    shard = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "text", "first_copy")]
    )
    texts = to_text_array(shard["text"])
    doc_ids = shard["doc_id"].combine_chunks()
    token_ids, offsets = tokenizer.encode(texts)
    token_ids = np.insert(token_ids, offsets[1:], settings.separator_id)
    offsets += np.arange(len(offsets))
    doc_lengths, (duplicate_ranges, copy_numbers) = np.diff(
        offsets
    ), _find_duplicate_runs(shard)

    index = Bm25Index(texts, statistics, settings.query_terms)
    spans = list(
        _fill_windows(
            index, doc_lengths.tolist(), duplicate_ranges.tolist(), settings.window
        )
    )
    sequences, doc_idx, *span_columns, scores = map(np.array, zip(*spans))
    span_offsets = np.searchsorted(sequences, np.arange(sequences[-1] + 2))
    pieces = pa.StructArray.from_arrays(
        [
            doc_ids.take(doc_idx),
            copy_numbers[doc_idx],
            doc_lengths[doc_idx],
            *span_columns,
        ]
        + [pa.array(scores, mask=np.isnan(scores))],
        ["doc_id", "copy", "doc_tokens", "start", "length", "offset", "score"],
    )
    return (
        shard_id << 32 | np.arange(len(span_offsets) - 1),
        np.add.reduceat(span_columns[1], span_offsets[:-1]),
        _pack_token_ids(spans, token_ids, offsets.tolist(), settings),
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), pieces),
    )


def _find_duplicate_runs(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's [start, end) range of duplicates and its copy number in a sorted shard."""
    id_codes = (
        shard["doc_id"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices
    )
    is_run_start = pc.not_equal(shard["text"][1:], shard["text"][:-1]).to_numpy() | (
        np.diff(id_codes) != 0
    )
    first_copies = shard["first_copy"].to_numpy()
    run_ids = lengths_to_offsets(is_run_start)
    chunk_ids = lengths_to_offsets(is_run_start | (np.diff(first_copies) != 0))
    ranges = np.column_stack(
        [np.searchsorted(run_ids, run_ids, side) for side in ("left", "right")]
    )
    return ranges, first_copies + np.arange(len(chunk_ids)) - np.searchsorted(
        chunk_ids, chunk_ids
    )


def _fill_windows(
    index: Bm25Index,
    doc_lengths: list[int],
    duplicate_ranges: list[list[int]],
    window: int,
) -> Iterator[DocumentSpan]:
    """Yield spans covering every document token, ordered by sequence and offset."""
    is_packed = np.zeros(len(doc_lengths), bool)
    doc_idx = sequence = offset = 0
    for _ in doc_lengths:
        start = 0
        while start < doc_lengths[doc_idx]:
            if offset == 0:
                relevance = None
                penalties = np.where(is_packed, np.inf, 0.0)
            length = min(doc_lengths[doc_idx] - start, window - offset)
            score = np.nan if relevance is None else relevance[doc_idx]
            yield DocumentSpan(sequence, doc_idx, start, length, offset, score)
            start += length
            sequence, offset = divmod(sequence * window + offset + length, window)
        is_packed[doc_idx], penalties[doc_idx] = True, np.inf
        penalties[slice(*duplicate_ranges[doc_idx])] += _DUPLICATE_PENALTY
        if relevance is None:
            relevance = index.scores(doc_idx)
        doc_idx = int((relevance - penalties).argmax())
        if not relevance[doc_idx]:
            relevance = None


def _pack_token_ids(
    spans: list[DocumentSpan],
    token_ids: np.ndarray,
    offsets: list[int],
    settings: PackingSettings,
) -> pa.Array:
    remainder = len(token_ids) % settings.window
    padding = np.full(
        settings.window - remainder if remainder.bit_count() > 1 else 0,
        settings.padding_id,
    )
    span_tokens = [
        token_ids[offsets[span.doc] + span.start :][: span.length] for span in spans
    ]
    stream = np.concatenate([*span_tokens, padding], dtype="<u4", casting="unsafe")
    return pack_binary_rows(
        stream, np.append(np.arange(0, len(token_ids), settings.window), len(stream))
    )
