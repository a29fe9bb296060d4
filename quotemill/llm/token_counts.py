"""Count tokens from pre-token frequencies, without encoding documents to token ids."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, octet_length

from quotemill.llm.batches import (
    Batches,
    map_batches,
    offsets_to_segment_ids,
    share,
    iter_text_slices,
)
from quotemill.llm.corpus import (
    content_digest,
    select_most_frequent,
    explode_groups,
    valid_utf8_text,
)
from quotemill.llm.tokenizer import ChunkTokenizer
from quotemill.workspace import materialize

# Each distinct word is processed once per slice, so larger slices save more repeated work.
_SLICE_BYTES = 4 * 2**20
_BROADCAST_TOKEN_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer_path: str, n_broadcast: int = 400_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for every input row.

    The subword count of each distinct pre-token in the corpus is computed once and joined to the
    per-document pre-token frequencies. Up to `n_broadcast` short, frequent pre-tokens, which would
    be the join's hot keys, are broadcast; the rest use a shuffle join. Counts are exact either
    way, and a special token's string counts as a single token.

    Null text is treated as empty and has no tokens. Duplicate rows, and rows with duplicate or null
    ids, each get their own result. Extra columns are ignored, and empty input returns no rows.
    """
    tokenizer = share(docs.sparkSession, ChunkTokenizer(tokenizer_path))
    texts = docs.select("doc_id", content_digest().alias("digest"), valid_utf8_text())
    vocabulary = materialize(_build_vocabulary(texts, tokenizer), "pre-tokens")
    short_pre_tokens = vocabulary.filter(
        octet_length("pre_token") <= _BROADCAST_TOKEN_BYTES
    )
    common_pre_tokens = select_most_frequent(short_pre_tokens, n_broadcast).select(
        "pre_token", "n_pieces"
    )

    # Aggregate a document's common pre-tokens into one token count; rare ones keep a row each.
    partial_counts = materialize(
        _count_pre_tokens(texts, tokenizer)
        .join(broadcast(common_pre_tokens), "pre_token", "left")
        .groupBy(
            "doc_id",
            "digest",
            expr("IF(n_pieces IS NULL, pre_token, NULL) AS pre_token"),
        )
        .agg(expr("sum(frequency * coalesce(n_pieces, 1)) AS amount")),
        "frequencies",
    )
    common_counts = partial_counts.filter("pre_token IS NULL").withColumn(
        "n_tokens", col("amount")
    )
    rare_counts = partial_counts.join(vocabulary, "pre_token").withColumn(
        "n_tokens", expr("amount * n_pieces")
    )
    doc_sizes = texts.select(
        "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
    )
    token_counts = (
        doc_sizes.unionByName(common_counts, allowMissingColumns=True)
        .unionByName(rare_counts, allowMissingColumns=True)
        .groupBy("doc_id", "digest")
        .agg(
            expr("max(n_bytes) AS n_bytes"),
            expr("coalesce(sum(n_tokens), 0) DIV count(n_bytes) AS n_tokens"),
            expr("count(n_bytes) AS n_rows"),
        )
        .drop("digest")
    )
    return explode_groups(materialize(token_counts, "token-counts")).drop(
        "n_rows", "repeat"
    )


def _build_vocabulary(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct `pre_token` with its corpus `count` and subword count, `n_pieces`."""

    def count_per_slice(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                distinct, codes, _ = _pre_tokenize(text_slice, tokenizer.value)
                yield distinct, np.bincount(codes, minlength=len(distinct))

    @arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            map(tokenizer.value.n_pieces, pre_tokens.to_pylist()), pa.int64()
        )

    counts = map_batches(
        texts.select("text"), "pre_token STRING, count BIGINT", count_per_slice
    )
    totals = counts.groupBy("pre_token").agg(F.sum("count").alias("count"))
    return totals.withColumn("n_pieces", count_pieces("pre_token"))


def _count_pre_tokens(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return one row per document and distinct `pre_token`, with its `frequency` in that document."""

    def count_per_document(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            keys = batch.select(["doc_id", "digest"])
            for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                distinct, codes, offsets = _pre_tokenize(text_slice, tokenizer.value)
                pairs, counts = np.unique(
                    offsets_to_segment_ids(offsets) << 32 | codes, return_counts=True
                )
                yield *keys.take(pairs >> 32).columns, distinct.take(
                    pairs & 0xFFFFFFFF
                ), counts
                keys = keys.slice(len(text_slice))

    typed_texts = texts.withColumn("doc_id", col("doc_id").cast("long"))
    schema = "doc_id BIGINT, digest BIGINT, pre_token STRING, frequency BIGINT"
    return map_batches(typed_texts, schema, count_per_document)


def _pre_tokenize(
    texts: pa.LargeStringArray, tokenizer: ChunkTokenizer
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return dictionary-encoded pre-tokens as (distinct values, indices, per-text offsets)."""
    chunks = tokenizer.chunks(texts)
    chunk_pre_tokens = list(map(tokenizer.pre_tokens, chunks.distinct))
    encoded = pa.array(
        list(chain.from_iterable(chunk_pre_tokens)), pa.string()
    ).dictionary_encode()
    lengths = np.fromiter(map(len, chunk_pre_tokens), np.int64, len(chunk_pre_tokens))
    return encoded.dictionary, *chunks.expand(encoded.indices.to_numpy(), lengths)
