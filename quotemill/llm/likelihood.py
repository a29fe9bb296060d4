"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a window network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, expr, inline, sha2, try_divide, unhex

from quotemill.llm.batches import (
    Batches,
    map_batches,
    offsets_to_segment_ids,
    pack_binary_rows,
    share,
    sum_over_partitions,
    iter_text_slices,
    utf8_bytes,
    with_text_batch_columns,
)
from quotemill.llm.corpus import select_most_frequent, valid_utf8_text
from quotemill.llm.terms import Terms, hash_terms
from quotemill.llm.window_network import WindowNetwork
from quotemill.operators.joins import join_lookup
from quotemill.workspace import materialize, materialize_measured, short_lived

_TRAINING_BATCH_SIZE = 2048
_SCORING_BATCH_SIZE = 8192
# Approximate shuffle buffer size in tokens; each buffer samples documents from across a batch.
_SHUFFLE_BUFFER_TOKENS = 2**20
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class TrainingSettings:
    """Training settings. Each token is masked exactly once across all `passes`. The network's
    vocabulary is the `network_tokens` most frequent terms. Counts for up to `counted_tokens` terms
    are broadcast and the rest use a shuffle join; scores are the same either way."""

    passes: int = 3
    network_tokens: int = 2**14
    counted_tokens: int = 2**19


@dataclass
class Lexicon:
    """Maps each term to its network id and its log-probability given that id.

    Terms too rare for their own id share id 0 in proportion to their counts. The last entry is the
    fallback for terms outside the lexicon, including unseen ones, and assumes a count of one.
    """

    hashes: np.ndarray
    ids: np.ndarray
    log_shares: np.ndarray
    id_counts: np.ndarray

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(hashes.view(np.int64))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model. `term_counts` is the materialized `count` of each corpus `term`."""

    lexicon: Lexicon
    term_counts: DataFrame
    network: WindowNetwork
    weights: np.ndarray


def fit_masked_model(
    docs: DataFrame, settings: TrainingSettings | None = None
) -> MaskedModel:
    """Count terms and train the network on all documents.

    In each pass, every partition trains a replica with Adagrad and the weights are then averaged.
    Null and empty texts are ignored, and rows are not deduplicated.
    """
    settings = settings or TrainingSettings()
    if not 1 <= settings.network_tokens <= 2**16:
        raise ValueError("network_tokens must be between 1 and 65536")
    term_counts, lexicon = _count_terms(docs, settings)
    with short_lived():
        network = WindowNetwork(len(lexicon.id_counts))
        weights = network.initial_weights(lexicon.id_counts)
        encoded = materialize(_encode(docs, lexicon), "term-ids")
        for pass_idx in range(settings.passes):
            weights = _train_one_pass(
                encoded, network, weights, pass_idx, settings.passes
            )
    return MaskedModel(lexicon, term_counts, network, weights)


def with_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add `n_tokens`, `log_likelihood` and `perplexity` (lower is more typical of the corpus).

    Each term in the full text is masked in turn and predicted from its left and right context, and
    the natural log-probabilities are summed. Null or blank texts get 0 tokens, log-likelihood 0 and
    null perplexity. All input rows are preserved, existing columns with these names are
    overwritten, and empty input produces empty output.
    """
    digest = unhex(sha2(valid_utf8_text(), 256))
    scored = _score_by_lexicon(
        docs.select(valid_utf8_text(), digest.alias("digest")), model
    )
    scored = materialize(scored.drop("text").dropDuplicates(["digest"]), "scores")

    # Terms outside the lexicon were scored with a count of one; correct for their true counts.
    rare_corrections = (
        scored.select("digest", inline("rare"))
        .join(model.term_counts.where("count > 1").hint("merge"), "term")
        .selectExpr(
            "digest", "0L AS n_tokens", "frequency * ln(count) AS log_likelihood"
        )
    )
    totals = (
        rare_corrections.unionByName(scored.drop("rare"))
        .groupBy("digest")
        .agg(
            expr("sum(n_tokens) AS n_tokens"),
            expr("sum(log_likelihood) AS log_likelihood"),
        )
    )
    join_key = f"digest_{uuid4().hex}"
    sums_col = f"sums_{uuid4().hex}"
    totals = totals.selectExpr(
        f"digest AS {join_key}", f"struct(n_tokens, log_likelihood) AS {sums_col}"
    )
    results = {field: col(sums_col)[field] for field in ("n_tokens", "log_likelihood")}
    results["perplexity"] = exp(
        -try_divide(results["log_likelihood"], results["n_tokens"])
    )
    joined = join_lookup(docs.withColumn(join_key, digest), totals, [join_key], "left")
    return joined.withColumns(results).drop(join_key, sums_col)


def _score_by_lexicon(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add `n_tokens`, the lexicon-only `log_likelihood` and the out-of-lexicon terms (`rare`)."""
    shared_model = share(
        docs.sparkSession, (model.lexicon, model.network, model.weights)
    )

    def score_batch(texts: pa.LargeStringArray) -> tuple:
        lexicon, network, flat_weights = shared_model.value
        weights = network.views(flat_weights)
        terms = hash_terms(texts)
        entries = lexicon.entries(terms.hashes)
        n_tokens = np.diff(terms.offsets)
        padded_ids, positions = network.spaced(lexicon.ids[entries], terms.offsets)
        log_probs = lexicon.log_shares[entries]
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            chunk = slice(start, start + _SCORING_BATCH_SIZE)
            log_probs[chunk] += network.log_probabilities(
                weights, padded_ids, positions[chunk]
            )
        sums = np.bincount(
            offsets_to_segment_ids(terms.offsets), log_probs, len(texts)
        ).astype(float)
        return (
            n_tokens,
            sums,
            _compute_term_frequencies(terms, np.flatnonzero(entries < 0)),
        )

    rare_field = "rare ARRAY<STRUCT<term: BIGINT, frequency: BIGINT>>"
    return with_text_batch_columns(
        docs, f"n_tokens BIGINT, log_likelihood DOUBLE, {rare_field}", score_batch
    )


def _compute_term_frequencies(terms: Terms, positions: np.ndarray) -> pa.ListArray:
    """Return (term, frequency) pairs for each text, counting only the tokens at `positions`."""
    hashes, codes = np.unique(
        terms.hashes[positions].view(np.int64), return_inverse=True
    )
    text_indices = np.searchsorted(terms.offsets, positions, "right") - 1
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    rows = pa.StructArray.from_arrays(
        [hashes[pairs & 0xFFFFFFFF], counts], ["term", "frequency"]
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(terms.offsets)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), rows)


def _count_terms(
    docs: DataFrame, settings: TrainingSettings
) -> tuple[DataFrame, Lexicon]:
    """Return the materialized counts of all terms and a lexicon of the most frequent ones."""

    def count_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            hashes = [
                hash_terms(texts).hashes for texts in iter_text_slices(batch["text"])
            ]
            yield np.unique(np.concatenate(hashes).view(np.int64), return_counts=True)

    partial_counts = map_batches(
        docs.select(valid_utf8_text()), "term BIGINT, count BIGINT", count_batches
    )
    totals = expr("struct(count(*), coalesce(sum(count), 0))")
    term_counts, (n_terms, n_tokens) = materialize_measured(
        partial_counts.groupBy("term").agg(F.sum("count").alias("count")),
        "terms",
        totals,
    )
    top_terms = select_most_frequent(term_counts, settings.counted_tokens).toArrow()
    n_vocab_terms = min(n_terms, settings.network_tokens - 1)
    if len(top_terms) < n_vocab_terms:
        top_terms = (
            term_counts.orderBy(desc("count"), "term").limit(n_vocab_terms).toArrow()
        )
    top_terms = top_terms.sort_by([("count", "descending"), ("term", "ascending")])

    counts = np.append(top_terms["count"].to_numpy(), 0).astype(float)
    counts[-1] = n_tokens - counts.sum() + 1
    ids = np.zeros(len(counts), np.uint16)
    ids[:n_vocab_terms] = np.arange(1, n_vocab_terms + 1)
    id_counts = np.bincount(ids, counts)
    counts[-1] = 1
    log_probs = np.log(counts / id_counts[ids])
    return term_counts, Lexicon(top_terms["term"].to_numpy(), ids, log_probs, id_counts)


def _encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    shared = share(docs.sparkSession, lexicon)

    def encode_batch(texts: pa.LargeStringArray) -> list[pa.Array]:
        terms = hash_terms(texts)
        return [
            pack_binary_rows(
                shared.value.ids[shared.value.entries(terms.hashes)], terms.offsets
            )
        ]

    return with_text_batch_columns(
        docs.select("text"), "ids BINARY", encode_batch
    ).select("ids")


def _train_one_pass(
    encoded: DataFrame,
    network: WindowNetwork,
    init_weights: np.ndarray,
    pass_idx: int,
    n_passes: int,
) -> np.ndarray:
    """Train one pass per partition and average the results, weighted by masked token count."""
    shared_weights = share(encoded.sparkSession, init_weights)

    def train_partition(batches: Batches) -> np.ndarray:
        flat_weights = shared_weights.value.copy()
        n_masked = 0
        weights = network.views(flat_weights)
        squared_grads = network.views(np.ones_like(flat_weights))
        for padded_ids, masked_positions in _iter_minibatches(
            batches, network, pass_idx, n_passes
        ):
            network.descend(
                weights, squared_grads, padded_ids, masked_positions, _LEARNING_RATE
            )
            n_masked += len(masked_positions)
        return np.append(flat_weights, 1.0).astype(float) * n_masked

    total = sum_over_partitions(encoded, network.n_weights + 1, train_partition)
    shared_weights.unpersist()
    return (total[:-1] / total[-1]).astype(np.float32) if total[-1] else init_weights


def _iter_minibatches(
    batches: Batches, network: WindowNetwork, pass_idx: int, n_passes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield padded token ids with a shuffled minibatch of the positions to mask in this pass.

    Tokens are assigned to passes by position within their text, independently of batching.
    """
    rng = np.random.default_rng(pass_idx)
    for batch in batches:
        row_order = rng.permutation(len(batch))
        n_buffers = min(len(batch), batch.nbytes // (2 * _SHUFFLE_BUFFER_TOKENS) + 1)
        for row_indices in np.array_split(row_order, n_buffers):
            data, offsets = utf8_bytes(
                batch["ids"].take(row_indices).cast(pa.large_binary())
            )
            ids, offsets = data.view(np.uint16), offsets // 2
            padded_ids, positions = network.spaced(ids, offsets)
            distance_to_end = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
                len(ids)
            )
            masked_positions = rng.permutation(
                positions[distance_to_end % n_passes == pass_idx]
            )
            for start in range(0, len(masked_positions), _TRAINING_BATCH_SIZE):
                yield padded_ids, masked_positions[start : start + _TRAINING_BATCH_SIZE]
