"""Tests that compare models with NumPy results, simple baselines and synthetic ground truth."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from quotemill.operators.bars import compute_clipped_returns
from quotemill.plans.models import anomalies, clusters, factor, forecasts, regimes
from quotemill.schemas import POSITION_FIELDS, QUOTE_SCHEMA
from quotemill.sources.snapshot import Snapshot
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql

RETURN_SCHEMA = "symbol STRING, day DATE, day_return DOUBLE"
FIRST_DAY = date(2024, 1, 1)


def compute_exact_returns(data_dir: str, min_days: int) -> pd.DataFrame:
    """Compute clipped daily returns, pivoted to one row per day and one column per symbol."""
    sql = f"""SELECT symbol, day, greatest(-0.2, least(0.2, day_return)) AS r FROM close_returns
              QUALIFY count(*) OVER (PARTITION BY symbol) >= {min_days}"""
    returns_pdf = run_sql(data_dir, sql, uses="close_returns").to_pandas()
    return returns_pdf.pivot(index="day", columns="symbol", values="r")


def make_return_rows(values_by_symbol: dict[str, list[float]]) -> list[tuple]:
    return [
        (symbol, FIRST_DAY + timedelta(days=day), value)
        for symbol, values in values_by_symbol.items()
        for day, value in enumerate(values)
    ]


def assert_is_leading_factor(result_df, data_dir: str) -> None:
    matrix = compute_exact_returns(data_dir, 20).fillna(0)
    _, singular_values, right_vectors = np.linalg.svd(matrix.to_numpy())
    loadings = right_vectors[0] * np.sign(right_vectors[0].sum())
    explained_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
    assert_rows_equal(
        result_df, [(*pair, explained_ratio) for pair in zip(matrix.columns, loadings)]
    )


def test_market_factor_matches_leading_singular_vector(spark, data_dir):
    assert_is_leading_factor(factor.market_factor(spark, data_dir), data_dir)


def test_leading_factor_converges_with_fewer_basis_vectors_than_days(
    spark, awkward_dir
):
    returns_df = compute_clipped_returns(Snapshot(spark, awkward_dir).quotes())
    assert_is_leading_factor(
        factor.compute_leading_factor(returns_df, max_cells=600), awkward_dir
    )


def test_clusters_are_converged_compact_and_deterministic(spark, data_dir):
    result_df = clusters.symbol_clusters(spark, data_dir)
    returns_pdf = compute_exact_returns(data_dir, 20)
    assert_rows_equal(
        result_df.drop("cluster"),
        zip(returns_pdf.columns, returns_pdf.mean(), returns_pdf.std(ddof=0)),
    )

    result_pdf = result_df.toArrow().to_pandas()
    features = result_pdf[["risk", "mean_return"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result_pdf.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.risk.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == result_pdf.cluster).all()
    assert squared_distances.min(axis=1).sum() <= (features**2).to_numpy().sum() / 2

    shuffled_df = compute_clipped_returns(
        Snapshot(spark, data_dir).quotes().repartition(3)
    )
    assert_rows_equal(
        clusters.cluster_symbols(shuffled_df), collect_sorted_rows(result_df)
    )


def test_degenerate_returns_give_fewer_clusters_and_no_factor(frame):
    zero_returns_df = frame(
        RETURN_SCHEMA, make_return_rows({"A": [0.0] * 20, "B": [0.0] * 20})
    )
    two_groups_df = zero_returns_df.union(
        frame(RETURN_SCHEMA, make_return_rows({"C": [0.1] * 20}))
    )
    assert factor.compute_leading_factor(zero_returns_df).isEmpty()
    assert collect_sorted_rows(
        clusters.cluster_symbols(zero_returns_df).select("cluster")
    ) == [(0,), (0,)]
    assert collect_sorted_rows(
        clusters.cluster_symbols(two_groups_df).select("cluster")
    ) == [(0,), (0,), (1,)]


def test_five_unevenly_spaced_points_give_five_clusters(frame):
    levels = [0.0] * 30 + [1e-7, 1e-5, 1e-3, 1e-1]
    returns_df = frame(
        RETURN_SCHEMA,
        make_return_rows({f"S{i}": [level] * 20 for i, level in enumerate(levels)}),
    )
    assert (
        clusters.cluster_symbols(returns_df).select("cluster").distinct().count() == 5
    )


def test_volatility_forecast_mse_is_within_tolerance_of_linear_baseline(
    spark, data_dir
):
    examples_pdf = run_sql(
        data_dir,
        """SELECT symbol, day, least(abs(day_return), 0.2) AS move, avg(move) OVER recent AS mean
           FROM close_returns
           WINDOW recent AS (
               PARTITION BY symbol ORDER BY day ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
           QUALIFY count(*) OVER recent = 10""",
        uses="close_returns",
    ).to_pandas()
    is_training = examples_pdf.day < forecasts.DEFAULT_SPLIT_DATE
    train_pdf = examples_pdf[is_training]
    test_pdf = examples_pdf[~is_training]
    baseline = np.polyval(
        np.polyfit(train_pdf["mean"], train_pdf.move, 1), test_pdf["mean"]
    )

    result_df = forecasts.volatility_forecast(spark, data_dir)
    assert_rows_equal(
        result_df.drop("forecast"), zip(test_pdf.symbol, test_pdf.day, test_pdf.move)
    )
    mse, min_forecast = result_df.selectExpr(
        "avg(pow(forecast - move, 2))", "min(forecast)"
    ).first()
    assert min_forecast >= 0
    assert mse <= 1.05 * ((baseline - test_pdf.move) ** 2).mean()


def test_uptick_brier_score_is_no_worse_than_last_move_baseline(spark, sample_dir):
    examples_pdf = run_sql(
        sample_dir,
        """SELECT symbol, timestamp, day, lead(price) OVER ticking > price AS rises,
                  sign(price - lag(price) OVER ticking) AS step
           FROM ticks WINDOW ticking AS (PARTITION BY symbol, day ORDER BY timestamp)
           QUALIFY rises IS NOT NULL AND step IS NOT NULL""",
        uses="ticks",
    ).to_pandas()
    is_training = examples_pdf.day < forecasts.DEFAULT_SPLIT_DATE
    train_pdf = examples_pdf[is_training]
    test_pdf = examples_pdf[~is_training]
    baseline = test_pdf.step.map(train_pdf.groupby("step").rises.mean())

    result_df = forecasts.next_move_classifier(spark, sample_dir)
    assert_rows_equal(
        result_df.drop("p_rise"),
        zip(test_pdf.symbol, test_pdf.timestamp, test_pdf.rises),
    )
    assert result_df.where("NOT p_rise BETWEEN 0 AND 1").isEmpty()
    brier_score = result_df.selectExpr("avg(pow(p_rise - int(rises), 2))").first()[0]
    assert brier_score <= ((baseline - test_pdf.rises) ** 2).mean()


def test_forecasts_have_no_lookahead_bias(spark, sample_dir):
    quotes_df = Snapshot(spark, sample_dir).quotes()
    split_date = forecasts.DEFAULT_SPLIT_DATE
    is_past = "timestamp <= TIMESTAMP '2025-01-09 17:00:00Z'"
    perturbed_df = quotes_df.selectExpr(
        "symbol", "timestamp", f"IF({is_past}, price, price * 2) AS price"
    )

    def predict_past_moves(df):
        result_df = forecasts.forecast_moves(compute_clipped_returns(df), split_date)
        return result_df.where("day <= '2025-01-09'").drop("move")

    def predict_past_upticks(df):
        return forecasts.predict_upticks(df, split_date).where(is_past).drop("rises")

    for predict in predict_past_moves, predict_past_upticks:
        assert_rows_equal(
            predict(perturbed_df), collect_sorted_rows(predict(quotes_df))
        )


def test_forecasts_are_empty_without_training_data(spark, awkward_dir):
    for job in forecasts.volatility_forecast, forecasts.next_move_classifier:
        assert job(spark, awkward_dir, split=date(1900, 1, 1)).isEmpty()


def test_injected_anomalies_are_detected_without_false_positives(frame):
    rng = random.Random(5)
    history, incoming = [], []
    for symbol_index in range(30):
        symbol = f"S{symbol_index}"
        price = 10 ** rng.uniform(0, 4)
        sigma = rng.uniform(0.005, 0.03)
        for day in range(45):
            open_price = price
            price = price * math.exp(rng.gauss(0, sigma))
            high = max(open_price, price) * (1 + sigma / 2)
            low = min(open_price, price) / (1 + sigma / 2)
            timestamp = datetime(2025, 1, 1, 20) + timedelta(days=day)
            (history if day < 40 else incoming).append(
                (symbol, price, high, low, open_price, timestamp)
            )
        incoming += [
            (
                symbol,
                price * 10,
                high * 10,
                low * 10,
                open_price * 10,
                timestamp,
                "level",
            ),
            (symbol, price, high, low, open_price * 2, timestamp, "move"),
            (symbol, price, high * 3, low, open_price, timestamp, "range"),
        ]
    incoming += [
        ("NEW", 5.0, 5.1, 4.9, None, timestamp),
        ("NEW", 5.0, 50.0, 4.9, 5.0, timestamp, "range"),
    ]

    profiles = anomalies.fit_profiles(frame(QUOTE_SCHEMA, history))
    scored_df = anomalies.score_quotes(
        frame(f"{QUOTE_SCHEMA}, planted STRING", incoming), profiles
    )
    assert collect_sorted_rows(scored_df.where("NOT planted <=> fault")) == []


def make_quote_with_range(
    day: int, hour: int, spread: float, symbol: str = "A"
) -> tuple:
    timestamp = datetime(2025, 1, 1, hour) + timedelta(days=day)
    return symbol, 100.0 + day % 2, 101.0 + spread, 100.0 - spread, 100.5, timestamp


def collect_scores(frame, history: list[tuple], incoming: list[tuple]) -> list[tuple]:
    profiles = anomalies.fit_profiles(frame(QUOTE_SCHEMA, history))
    scored_df = anomalies.score_quotes(frame(QUOTE_SCHEMA, incoming), profiles)
    return collect_sorted_rows(scored_df.select("timestamp", "symbol", "score"))


def test_anomaly_scores_ignore_same_day_and_future_history(frame):
    history = [make_quote_with_range(day, 15, 1) for day in range(10)]
    incoming = [
        make_quote_with_range(0, 20, 3),
        make_quote_with_range(10, 20, 3),
        make_quote_with_range(10, 20, 3, "NEW"),
    ]
    later_quotes = [
        make_quote_with_range(day, 9, 9, symbol)
        for day in (10, 11)
        for symbol in ("A", "NEW", "B")
    ]
    scores = collect_scores(frame, history, incoming)
    assert [score > 0 for *_, score in scores] == [False, True, True]
    assert collect_scores(frame, history + later_quotes, incoming) == scores


def test_profiles_include_intraday_quotes(frame):
    closing_quotes = [make_quote_with_range(day, 20, 1) for day in range(10)]
    incoming = [make_quote_with_range(10, 12, 5)]
    intraday_quotes = [make_quote_with_range(day, 12, 5) for day in range(10)]
    close_only_score, all_quotes_score = (
        collect_scores(frame, closing_quotes + extra, incoming)[0][2]
        for extra in ([], intraday_quotes)
    )
    assert all_quotes_score < close_only_score / 2


def test_every_valid_quote_gets_a_finite_score(spark, data_dir):
    scored_df = anomalies.quote_anomaly_scores(spark, data_dir)
    sql = "SELECT topic, msg_partition, msg_offset, true FROM parsed_messages WHERE is_valid"
    is_finite = "score >= 0 AND score < double('Infinity')"
    expected = collect_sorted_rows(run_sql(data_dir, sql, uses="parsed_messages"))
    assert_rows_equal(scored_df.selectExpr(*POSITION_FIELDS, is_finite), expected)


@pytest.fixture(scope="module")
def planted_regimes(frame):
    """Return estimated turbulence probabilities and true hidden states for synthetic returns.

    Every third symbol is never turbulent.
    """
    rng = random.Random(6)
    returns, states = {}, {}
    for symbol_index in range(45):
        is_turbulent, sigma, symbol = (
            False,
            rng.uniform(0.003, 0.02),
            f"S{symbol_index}",
        )
        states[symbol] = []
        for _ in range(rng.randint(60, 150)):
            is_turbulent ^= symbol_index % 3 > 0 and rng.random() < (
                0.08 if is_turbulent else 0.04
            )
            states[symbol].append(is_turbulent)
        returns[symbol] = [
            rng.gauss(0, sigma * (4 if state else 1)) for state in states[symbol]
        ]
    return regimes.estimate_turbulence_probabilities(
        frame(RETURN_SCHEMA, make_return_rows(returns))
    ), make_return_rows(states)


def test_hidden_states_are_recovered(planted_regimes):
    probabilities_df, true_states = planted_regimes
    predicted_states = collect_sorted_rows(
        probabilities_df.selectExpr("symbol", "day", "p_turbulent > 0.5")
    )
    assert (
        np.mean(
            [a == b for a, b in zip(predicted_states, sorted(true_states), strict=True)]
        )
        > 0.93
    )


def test_single_return_gives_one_day_regime_period(frame):
    probabilities_df = regimes.estimate_turbulence_probabilities(
        frame(RETURN_SCHEMA, make_return_rows({"NEW": [0.01], "FLAT": [0.0]}))
    )
    periods_df = regimes.find_regime_periods(probabilities_df).select(
        "symbol", "regime", "n_days"
    )
    assert collect_sorted_rows(periods_df) == [("FLAT", "calm", 1), ("NEW", "calm", 1)]


def test_regime_periods_alternate_and_cover_each_symbol_history(spark, data_dir):
    periods_pdf = regimes.volatility_regimes(spark, data_dir).toArrow().to_pandas()
    returns_pdf = compute_exact_returns(data_dir, 1)
    assert (
        periods_pdf.groupby("symbol").n_days.sum().to_dict()
        == returns_pdf.count().to_dict()
    )
    assert periods_pdf.confidence.between(0.5, 1).all()
    for _, symbol_periods in periods_pdf.sort_values("first_day").groupby("symbol"):
        assert (symbol_periods.regime != symbol_periods.regime.shift()).all()
        assert (
            symbol_periods.first_day.to_numpy()[1:]
            > symbol_periods.last_day.to_numpy()[:-1]
        ).all()
