"""Numerical checks for the window network and pseudo-likelihood tests on held-out texts."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.batches import lengths_to_offsets, pack_binary_rows
from quotemill.llm.corpus import Corpus
from quotemill.llm.likelihood import (
    TrainingSettings,
    _iter_minibatches,
    fit_masked_model,
    with_pseudo_likelihood,
)
from quotemill.llm.window_network import WindowNetwork
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS

NETWORK = WindowNetwork(n_tokens=11, n_embedding=3, n_hidden=4, max_classes=3)


def test_probabilities_sum_to_one_and_use_bidirectional_context_within_document():
    weights = NETWORK.views(np.random.default_rng(1).normal(size=NETWORK.n_weights))

    def probability(prev_doc_token: int, left: int, token: int, right: int) -> float:
        ids = np.array([prev_doc_token, left, token, right])
        stream, positions = NETWORK.spaced(ids, np.array([0, 1, 4]))
        return math.exp(NETWORK.log_probabilities(weights, stream, positions)[2])

    assert sum(probability(0, 1, token, 2) for token in range(11)) == pytest.approx(1)
    assert probability(0, 1, 5, 2) == pytest.approx(probability(9, 1, 5, 2))
    assert (
        probability(0, 9, 5, 2)
        != pytest.approx(probability(0, 1, 5, 2))
        != probability(0, 1, 5, 9)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    flat_weights = rng.normal(size=NETWORK.n_weights)
    stream, positions = NETWORK.spaced(
        rng.integers(11, size=40), np.array([0, 1, 1, 25, 40])
    )

    def loss(values: np.ndarray) -> float:
        return -NETWORK.log_probabilities(
            NETWORK.views(values), stream, positions
        ).sum()

    numeric = [
        (loss(flat_weights + step) - loss(flat_weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(flat_weights))
    ]
    assert NETWORK.gradient(
        NETWORK.views(flat_weights), stream, positions
    ) == pytest.approx(numeric, abs=1e-5)


def reference_log_probability(
    network: WindowNetwork, flat_weights: np.ndarray, window: np.ndarray
) -> float:
    """Compute the log probability of the middle token of `window` directly, in double precision."""
    weights = network.views(flat_weights.astype(float))
    token = window[network.reach]
    inputs = weights.embeddings[np.delete(window, network.reach)].ravel()
    state = np.append(np.tanh(inputs @ weights.hidden + weights.hidden_bias), 1)
    class_id = np.searchsorted(network.class_edges, token, "right") - 1
    class_logits = state @ weights.classes
    token_logits = state @ weights.token_layers[class_id]
    target_logit = (
        class_logits[class_id] + token_logits[token - network.class_edges[class_id]]
    )
    return (
        target_logit
        - np.logaddexp.reduce(class_logits)
        - np.logaddexp.reduce(token_logits)
    )


@pytest.mark.parametrize("scale", [0.3, 100], ids=["usual", "overflowing"])
def test_long_text_scores_match_reference(scale):
    rng = np.random.default_rng(4)
    network = WindowNetwork(3000)
    flat_weights = rng.normal(0, 0.3, network.n_weights).astype(np.float32)
    weights = network.views(flat_weights)
    for output_weights in (weights.classes, weights.tokens):
        output_weights[:] = rng.normal(0, scale, output_weights.shape)
    stream, positions = network.spaced(
        rng.integers(3000, size=5000), np.array([0, 7, 5000])
    )
    expected = [
        reference_log_probability(network, flat_weights, stream[pos - 2 : pos + 3])
        for pos in positions[::9]
    ]
    actual = network.log_probabilities(weights, stream, positions)
    assert actual[::9] == pytest.approx(expected, abs=scale * 1e-4)


@pytest.mark.parametrize("n_masked", [1, 30, 2000])
def test_in_place_update_matches_dense_adagrad(n_masked):
    rng = np.random.default_rng(5)
    network = WindowNetwork(3000)
    flat_weights, direction = rng.normal(0, 0.3, (2, network.n_weights))
    expected, squared_grad_sums = flat_weights.copy(), np.ones_like(flat_weights)
    weights = network.views(flat_weights)
    accumulators = network.views(squared_grad_sums.copy())
    for _ in range(3):
        example = network.spaced(
            rng.integers(3000, size=n_masked), np.array([0, n_masked])
        )
        gradient = network.gradient(network.views(expected), *example)
        log_prob_minus, log_prob_plus = (
            network.log_probabilities(
                network.views(expected + step * direction), *example
            ).sum()
            for step in (-1e-6, 1e-6)
        )
        assert gradient @ direction == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2e-6, abs=1e-4
        )
        squared_grad_sums += gradient**2
        expected -= 0.1 * gradient / np.sqrt(squared_grad_sums)
        network.descend(weights, accumulators, *example, 0.1)
    np.testing.assert_allclose(flat_weights, expected, atol=1e-9)


def test_training_step_peak_memory_is_below_half_model_size():
    network = WindowNetwork(2**14)
    flat_weights = network.initial_weights(np.ones(2**14))
    weights = network.views(flat_weights)
    accumulators = network.views(np.ones_like(flat_weights))
    example = network.spaced(np.arange(0, 2**14, 128), np.array([0, 128]))
    tracemalloc.start()
    try:
        network.descend(weights, accumulators, *example, 0.1)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < flat_weights.nbytes / 2


def test_untrained_model_matches_unigram_frequencies(documents):
    corpus = documents([(1, "a a a a a a a a b b b b"), (2, "C c d e")])
    model = fit_masked_model(
        corpus, TrainingSettings(passes=0, network_tokens=2, counted_tokens=3)
    )
    scored = with_pseudo_likelihood(
        documents(enumerate(["a", "b c", "d", "unseen"])), model
    )
    log_likelihoods = [
        value
        for _, value in collect_sorted_rows(scored.select("doc_id", "log_likelihood"))
    ]
    assert np.exp(log_likelihoods) == pytest.approx(
        [8 / 17, 4 / 17 * 2 / 17, 1 / 17, 1 / 17], rel=1e-5
    )


def test_held_out_texts_have_lower_perplexity_than_shuffled_texts(documents):
    rng = random.Random(3)

    def generate_random_walk() -> list[str]:
        steps = np.cumsum(rng.choices([1, 7], k=200)) + rng.randrange(40)
        return [f"w{step % 40}" for step in steps]

    model = fit_masked_model(
        documents((n, " ".join(generate_random_walk())) for n in range(600))
    )
    held_out = [generate_random_walk() for _ in range(10)]
    texts = map(
        " ".join, held_out + [rng.sample(words, len(words)) for words in held_out]
    )
    scored = with_pseudo_likelihood(documents(enumerate(texts)), model)
    perplexities = [
        value for _, value in collect_sorted_rows(scored.select("doc_id", "perplexity"))
    ]
    assert max(perplexities[:10]) < 3 and min(perplexities[10:]) > 40


def test_trained_model_outperforms_unigram_baseline_on_held_out_sample(
    spark, sample_dir
):
    docs = Corpus(spark, sample_dir).documents()

    def perplexity(settings: TrainingSettings) -> float:
        model = fit_masked_model(docs.filter("doc_id % 5 > 0"), settings)
        scored = with_pseudo_likelihood(docs.filter("doc_id % 5 = 0"), model)
        return scored.selectExpr("exp(-sum(log_likelihood) / sum(n_tokens))").first()[0]

    assert perplexity(TrainingSettings()) < perplexity(TrainingSettings(passes=0)) / 2


@pytest.mark.parametrize("training_rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scores_all_edge_case_rows(documents, odd_docs, training_rows):
    model = fit_masked_model(documents(training_rows), TrainingSettings(passes=1))
    scored = with_pseudo_likelihood(odd_docs, model).selectExpr(
        "doc_id",
        "n_tokens = 0",
        "perplexity IS NULL",
        "log_likelihood BETWEEN -1e9 AND 0",
    )
    blank_flags = [
        (doc_id, not (text or "").strip()) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        scored, [(doc_id, is_blank, is_blank, True) for doc_id, is_blank in blank_flags]
    )


@pytest.mark.parametrize("counted_tokens", [0, 2, 100])
def test_terms_outside_broadcast_vocabulary_use_exact_counts(documents, counted_tokens):
    counts = {"a": 16, "b": 9, "c": 5, "d": 3, "e": 2, "f": 1}
    corpus = documents(enumerate(f"{term} " * count for term, count in counts.items()))
    settings = TrainingSettings(
        passes=0, network_tokens=3, counted_tokens=counted_tokens
    )
    model = fit_masked_model(corpus, settings)
    rows = [
        (1, "c"),
        (1, "d"),
        (2, "a d d e"),
        (2, "a d d e"),
        (None, "b c f unseen"),
        (3, "a"),
    ]
    scored = with_pseudo_likelihood(documents(rows), model)
    assert_rows_equal(scored.select("doc_id", "text"), rows)
    for row in scored.collect():
        log_probs = [math.log(counts.get(term, 1) / 37) for term in row.text.split()]
        assert row.log_likelihood == pytest.approx(sum(log_probs), rel=1e-5)
        assert row.perplexity == pytest.approx(math.exp(-np.mean(log_probs)), rel=1e-5)
    assert model.network.n_tokens == 3


@pytest.mark.parametrize("passes", [1, 3])
def test_each_token_is_masked_once_across_passes_regardless_of_batch_size(passes):
    offsets = lengths_to_offsets([0, 1, 2, 7, 300, 0, 9000, 5])
    ids = np.arange(offsets[-1], dtype=np.uint16)
    encoded = pa.table({"ids": pack_binary_rows(ids, offsets)})
    targets = []
    for pass_index in range(passes):
        batches = encoded.to_batches(max_chunksize=pass_index + 2)
        for stream, masked_positions in _iter_minibatches(
            batches, WindowNetwork(len(ids)), pass_index, passes
        ):
            targets += stream[masked_positions].tolist()
    assert sorted(targets) == ids.tolist()
