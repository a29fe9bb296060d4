"""Calm and turbulent regimes per ticker, from a two-state hidden Markov model of its returns.

Returns are modelled as zero-mean Gaussians with one variance per state. Variances and transition
probabilities are estimated per ticker with Baum-Welch. Tickers are independent, so all are fitted
in a single pass, one batch at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quotemill.operators.bars import compute_clipped_returns, build_return_series
from quotemill.sources.snapshot import Snapshot

_ITERATIONS = 25
_MIN_VARIANCE = 1e-10

# Priors, as pseudo-observations: states tend to persist, especially the calm state, and turbulent
# returns have several times the variance. They prevent overfitting on short histories.
_PRIOR_TRANSITIONS = np.array([[19.0, 1.0], [2.0, 8.0]])
_PRIOR_VARIANCE_RATIOS = np.array([0.7, 6.0])
_PRIOR_RETURNS = 4

# The median of a squared standard normal variable.
_CHI_SQUARED_MEDIAN = 0.455


def estimate_turbulence_probabilities(returns: DataFrame) -> DataFrame:
    """Estimate `p_turbulent` for each daily return, conditioned on the symbol's full history."""
    series = build_return_series(returns, min_days=1)
    schema = series.withColumn("chances", col("returns")).schema
    return (
        series.mapInArrow(_fit_batches, schema)
        .selectExpr("symbol", "inline(arrays_zip(days, returns, chances))")
        .selectExpr(
            "symbol",
            "date_from_unix_date(days) AS day",
            "returns AS day_return",
            "chances AS p_turbulent",
        )
    )


def find_regime_periods(daily_probabilities: DataFrame) -> DataFrame:
    """Group consecutive days by most likely regime, with their volatility and mean confidence."""
    day_window = "OVER (PARTITION BY symbol ORDER BY day)"
    return (
        daily_probabilities.withColumn(
            "regime", expr("IF(p_turbulent > 0.5, 'turbulent', 'calm')")
        )
        .withColumn("switched", expr(f"regime <> lag(regime) {day_window}"))
        .withColumn("period", expr(f"count_if(switched) {day_window}"))
        .groupBy("symbol", "period", "regime")
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("count(*) AS n_days"),
            expr("sqrt(avg(day_return * day_return)) AS volatility"),
            expr("avg(greatest(p_turbulent, 1 - p_turbulent)) AS confidence"),
        )
        .drop("period")
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        lengths = pc.list_value_length(batch["returns"]).to_numpy()
        observed = np.arange(lengths.max()) < lengths[:, None]
        squared_returns = np.full(observed.shape, np.nan)
        squared_returns[observed] = batch["returns"].flatten().to_numpy() ** 2
        posteriors = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)), _fit_hmm(squared_returns)[observed]
        )
        yield batch.append_column("chances", posteriors)


def _fit_hmm(squared_returns: np.ndarray) -> np.ndarray:
    """Estimate turbulence probabilities from NaN-padded squared returns shaped (symbols, days)."""
    robust_variance = (
        np.nanmedian(squared_returns, axis=1, keepdims=True) / _CHI_SQUARED_MEDIAN
    )
    variance_floor = (
        np.nanmean(squared_returns, axis=1, keepdims=True) / 100 + _MIN_VARIANCE
    )
    variances = prior = (
        np.maximum(robust_variance, variance_floor) * _PRIOR_VARIANCE_RATIOS
    )
    observed = ~np.isnan(squared_returns[..., None])
    squared_returns = np.nan_to_num(squared_returns[..., None])
    transition_counts = np.zeros((len(squared_returns), 2, 2))
    for _ in range(_ITERATIONS):
        neg_log_lik = (
            observed
            * (squared_returns / variances[:, None] + np.log(variances[:, None]))
            / 2
        )
        likelihoods = np.exp(neg_log_lik.min(axis=2, keepdims=True) - neg_log_lik)
        posteriors, transition_counts = _forward_backward(
            likelihoods,
            _normalize_weights(transition_counts + _PRIOR_TRANSITIONS),
            observed,
        )
        variances = (
            (posteriors * squared_returns).sum(axis=1) + _PRIOR_RETURNS * prior
        ) / (posteriors.sum(axis=1) + _PRIOR_RETURNS)
    return np.where(
        variances[:, 1:] >= variances[:, :1], posteriors[..., 1], posteriors[..., 0]
    )


def _forward_backward(
    likelihoods: np.ndarray, transitions: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute daily posterior state probabilities and expected transition counts."""
    n_days = likelihoods.shape[1]
    forward = np.empty_like(likelihoods)
    backward = np.ones_like(likelihoods)
    predicted = _normalize_weights(transitions[:, [1, 0], [0, 1]])
    for day in range(n_days):
        forward[:, day] = _normalize_weights(predicted * likelihoods[:, day])
        predicted = np.einsum("si,sij->sj", forward[:, day], transitions)
    for day in range(n_days - 1, 0, -1):
        weighted_backward = likelihoods[:, day] * backward[:, day]
        backward[:, day - 1] = _normalize_weights(
            np.einsum("sij,sj->si", transitions, weighted_backward)
        )

    weighted_backward = (likelihoods * backward)[:, 1:]
    pair_posteriors = np.einsum(
        "sti,sij,stj->stij", forward[:, :-1], transitions, weighted_backward
    )
    pair_posteriors *= observed[:, 1:, None] / pair_posteriors.sum(
        axis=(2, 3), keepdims=True
    )
    return _normalize_weights(forward * backward) * observed, pair_posteriors.sum(
        axis=1
    )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's calm and turbulent periods, with their volatility and confidence.

    Every ticker with at least one return is included. The priors dominate for short histories.
    """
    returns = compute_clipped_returns(Snapshot(spark, data_dir).quotes())
    return find_regime_periods(estimate_turbulence_probabilities(returns))
