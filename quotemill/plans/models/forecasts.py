"""Next-move forecasts, trained on days before a split date and applied from that date onward."""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    expr,
    lag,
    lead,
    sort_array,
)

from quotemill.functions.clock import DAY, HOUR, to_micros, utc_day
from quotemill.operators.bars import compute_clipped_returns
from quotemill.operators.quotes import ticks
from quotemill.operators.series import Series
from quotemill.sources.snapshot import Snapshot
from quotemill.workspace import materialize_measured

DEFAULT_SPLIT_DATE = date(2025, 1, 6)

_LOOKBACK_DAYS = 10
_BASE_FEATURES = ("1D", "recent_mean")
_EXTRA_FEATURES = ("last_move", "recent_median", "overall_mean")

# Prior strengths: the number of examples at which the data and the baseline get equal weight.
_REGRESSION_PRIOR = 2000
_CELL_PRIOR = 100


def build_move_features(returns: DataFrame) -> DataFrame:
    """Compute each day's absolute return (`move`) and features from the symbol's prior days only."""
    day_window = Window.partitionBy("symbol").orderBy("day")
    lookback_window = day_window.rowsBetween(-_LOOKBACK_DAYS, -1)
    expanding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    middle_sum = f"recent[{(_LOOKBACK_DAYS - 1) // 2}] + recent[{_LOOKBACK_DAYS // 2}]"
    return (
        returns.selectExpr("symbol", "day", "abs(day_return) AS move")
        .withColumns(
            {
                "last_move": lag("move").over(day_window),
                "recent": sort_array(collect_list("move").over(lookback_window)),
                "recent_mean": avg("move").over(lookback_window),
                "overall_mean": avg("move").over(expanding_window),
            }
        )
        .filter(f"size(recent) = {_LOOKBACK_DAYS}")
        .withColumn("recent_median", expr(f"({middle_sum}) / 2"))
        .drop("recent")
    )


def forecast_moves(returns: DataFrame, split: date) -> DataFrame:
    """Forecast absolute returns from `split` onward using short-, medium- and long-term features.

    The model is a heterogeneous autoregression (Corsi, 2009), fitted from a single aggregation.
    Coefficients other than the intercept and recent mean are shrunk towards zero, so small
    training sets stay close to the baseline model.
    """
    features = (*_BASE_FEATURES, *_EXTRA_FEATURES)
    columns = (*features, "move")
    moment_exprs = (
        f"sum(IF(day < DATE '{split}', {a} * {b}, 0))"
        for a, b in combinations_with_replacement(columns, 2)
    )
    examples, sums = materialize_measured(
        build_move_features(returns),
        "examples",
        expr(f"array({', '.join(moment_exprs)})"),
    )
    holdout = examples.filter(col("day") >= split)
    if not sums[0]:
        return holdout.selectExpr("symbol", "day", "move", "0D AS forecast").limit(0)

    moments = np.zeros((len(columns), len(columns)))
    moments[np.triu_indices(len(columns))] = sums
    moments += np.triu(moments, 1).T
    weights = _solve_ridge(
        moments[:-1, :-1], moments[:-1, -1], unpenalised=len(_BASE_FEATURES)
    )
    prediction = " + ".join(
        f"{weight!r}D * {feature}"
        for weight, feature in zip(weights.tolist(), features)
    )
    return holdout.selectExpr(
        "symbol", "day", "move", f"greatest({prediction}, 0) AS forecast"
    )


def _solve_ridge(gram: np.ndarray, target: np.ndarray, unpenalised: int) -> np.ndarray:
    """Solve the ridge normal equations (intercept first), scaling penalties by feature variance."""
    n_examples = gram[0, 0]
    penalty = _REGRESSION_PRIOR * (
        np.diag(gram) / n_examples - (gram[0] / n_examples) ** 2
    )
    penalty[:unpenalised] = 0
    return np.linalg.lstsq(gram + np.diag(penalty), target)[0]


def build_tick_features(quotes: DataFrame) -> DataFrame:
    """Build features and an uptick label for each tick except a symbol's first and last each day."""
    with_neighbours = Series.by_time(["symbol", "day"], "timestamp").neighbours(
        ticks(quotes).withColumn("day", utc_day("timestamp")),
        reach=2,
        columns=lambda window: {
            "following": lead("price").over(window),
            "previous": lag("price").over(window),
            "earlier": lag("price", 2).over(window),
        },
    )
    return with_neighbours.filter(
        "following IS NOT NULL AND previous IS NOT NULL"
    ).selectExpr(
        "symbol",
        "day",
        "timestamp",
        "following > price AS rises",
        "int(sign(double(price) - previous)) AS last_step",
        "previous <=> earlier AS was_flat",
        f"pmod(position, {to_micros(DAY)}) DIV {to_micros(HOUR / 2)} AS half_hour",
    )


def predict_upticks(quotes: DataFrame, split: date) -> DataFrame:
    """Predict the probability of an uptick after each tick from `split` onward.

    The model is a lookup table of uptick rates keyed by the direction of the last step, whether
    the step before was flat, and time of day, since prices freeze outside market hours. Sparse
    cells are shrunk towards the overall rate for their last step. The table has at most
    3 x 2 x 48 cells, so it is broadcast.
    """
    is_training = utc_day("timestamp") < split
    cell_keys = ["last_step", "was_flat", "half_hour"]
    counts = (
        build_tick_features(quotes.filter(is_training))
        .groupBy(*cell_keys)
        .agg(expr("count(*) AS n_seen"), expr("count_if(rises) AS n_rises"))
    )
    cell_counts, n_training = materialize_measured(counts, "model", F.sum("n_seen"))
    priors = cell_counts.groupBy("last_step").agg(
        expr("sum(n_rises) / sum(n_seen) AS prior")
    )

    smoothed_rises = f"coalesce(n_rises, 0) + {_CELL_PRIOR} * coalesce(prior, 0.5)"
    predictions = (
        build_tick_features(quotes.filter(~is_training))
        .join(broadcast(priors), "last_step", "left")
        .join(broadcast(cell_counts), cell_keys, "left")
        .withColumn(
            "p_rise",
            expr(f"({smoothed_rises}) / (coalesce(n_seen, 0) + {_CELL_PRIOR})"),
        )
        .select("symbol", "timestamp", "rises", "p_rise")
    )
    return predictions if n_training else predictions.limit(0)


def volatility_forecast(
    spark: SparkSession, data_dir: str, split: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Return predicted and actual absolute returns per ticker and day from `split` onward."""
    return forecast_moves(
        compute_clipped_returns(Snapshot(spark, data_dir).quotes()), split
    )


def next_move_classifier(
    spark: SparkSession, data_dir: str, split: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Return the uptick probability and actual outcome for each tick from `split` onward."""
    return predict_upticks(Snapshot(spark, data_dir).quotes(), split)
