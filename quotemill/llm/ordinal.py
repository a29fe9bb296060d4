"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

A single weight vector scores each row, and ordered thresholds convert the score into the
probability of exceeding each level: P(level > k) = sigmoid(score - thresholds[k]).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from quotemill.llm.batches import offsets_to_segment_ids

# G-test critical value. A feature independent of the level exceeds it with probability 1e-4.
_MIN_EVIDENCE = 15.0
_LEARNING_RATE = 0.3


class SparseRows(NamedTuple):
    """Binary matrix in CSR layout: row `i` contains `features[offsets[i]:offsets[i + 1]]`."""

    features: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_segment_ids(self.offsets),
            weights[self.features],
            len(self.offsets) - 1,
        )

    def restricted_to(self, feature_ids: np.ndarray) -> "SparseRows":
        """Select only `feature_ids`, which must be sorted, and reindex them from 0."""
        indices = np.flatnonzero(np.isin(self.features, feature_ids, kind="table"))
        return SparseRows(
            feature_ids.searchsorted(self.features[indices]),
            indices.searchsorted(self.offsets),
        )


def compute_tail_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(level >= k) for each score, from k = 0 (always 1) to one past the top level."""
    margins = scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh(margins / 2)) / 2


def fit_ordinal(
    rows: SparseRows,
    levels: np.ndarray,
    n_features: int,
    penalty: float,
    n_steps: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds with Adam. `levels` must cover consecutive integers from 0.

    Only features that differ significantly between two adjacent levels get a weight, and the L1
    `penalty` adds further sparsity, so long texts do not accumulate noise. Thresholds are
    parameterized as the first value followed by the log of each gap, which keeps them ordered.
    """
    all_weights = np.zeros(n_features, np.float32)
    if not levels.any():
        return all_weights, np.zeros(0)
    selected_features = _select_significant_features(rows, levels)
    rows = rows.restricted_to(selected_features)
    params, momentum, variance = np.zeros((3, len(selected_features) + levels.max()))
    weights, spacing = np.split(params, [len(selected_features)])

    for step in range(1, n_steps + 1):
        score_grad, spacing_grad = compute_gradients(rows.dot(weights), levels, spacing)
        weight_grad = np.bincount(
            rows.features, score_grad.repeat(np.diff(rows.offsets)), len(weights)
        )
        gradient = np.concatenate([weight_grad, spacing_grad])
        momentum += (gradient - momentum) / min(step, 10)
        variance += (gradient**2 - variance) / min(step, 30)
        learning_rates = _LEARNING_RATE * (1 - step / n_steps) / (1 + np.sqrt(variance))
        params -= learning_rates * momentum
        shrinkage = penalty * learning_rates[: len(weights)]
        weights -= weights.clip(-shrinkage, shrinkage)

    all_weights[selected_features] = weights
    return all_weights, spacing_to_thresholds(spacing)


def spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))


def compute_gradients(
    scores: np.ndarray, levels: np.ndarray, spacing: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients for `scores` and the threshold `spacing`."""
    tail_probs = compute_tail_probabilities(scores, spacing_to_thresholds(spacing))
    row_idx = np.arange(len(scores))
    prob_below = 1 - tail_probs[row_idx, levels]
    prob_above = tail_probs[row_idx, levels + 1]
    threshold_grad = (
        np.bincount(levels, prob_below)[1:] - np.bincount(levels, prob_above)[:-1]
    )
    spacing_grad = np.cumsum(threshold_grad[::-1])[::-1]
    gaps = np.exp(spacing[1:])
    inner_level_counts = np.bincount(levels)[1:-1]
    spacing_grad[1:] = (
        spacing_grad[1:] + inner_level_counts * np.exp(-gaps) / np.expm1(-gaps)
    ) * gaps
    return prob_above - prob_below, spacing_grad


def _select_significant_features(rows: SparseRows, levels: np.ndarray) -> np.ndarray:
    """Return the features with a significant G-test for any pair of adjacent levels."""
    entry_levels = levels.astype(np.int32).repeat(np.diff(rows.offsets))
    counts_by_level = (
        (*np.unique(rows.features[entry_levels == level], return_counts=True), n_rows)
        for level, n_rows in enumerate(np.bincount(levels))
    )
    selected_features = set()
    for (low_ids, low_counts, n_low), (high_ids, high_counts, n_high) in pairwise(
        counts_by_level
    ):
        features, inverse = np.unique(
            np.concatenate([low_ids, high_ids]), return_inverse=True
        )
        low_freq = np.bincount(inverse[: len(low_ids)], low_counts, len(features))
        high_freq = np.bincount(inverse[len(low_ids) :], high_counts, len(features))
        alt_log_likelihood = _binomial_log_likelihood(
            low_freq, n_low
        ) + _binomial_log_likelihood(high_freq, n_high)
        g_statistic = 2 * (
            alt_log_likelihood
            - _binomial_log_likelihood(low_freq + high_freq, n_low + n_high)
        )
        selected_features.update(features[g_statistic > _MIN_EVIDENCE])
    return np.array(sorted(selected_features), np.int32)


def _binomial_log_likelihood(successes: np.ndarray, n_trials: int) -> np.ndarray:
    """Return the log-likelihood of `successes` in `n_trials` at the maximum-likelihood rate."""
    return sum(
        count * np.log(count.clip(1) / n_trials)
        for count in (successes, n_trials - successes)
    )
