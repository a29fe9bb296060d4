"""Score incoming quotes for anomalies against each ticker's historical baseline.

A quote can pass every validation rule and still be wrong: another ticker's values, a misplaced
decimal point, a stale open or an inflated range. Detecting these requires the ticker's history.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    expr,
    greatest,
    isnotnull,
    last,
    lit,
    ln,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quotemill.functions.clock import utc_day
from quotemill.operators.joins import join_lookup
from quotemill.operators.messages import parse_valid_quote_messages
from quotemill.schemas import POSITION_FIELDS, QUOTE_FIELDS
from quotemill.sources.snapshot import Snapshot
from quotemill.workspace import materialize

# Converts median absolute deviation to standard deviation for a normal distribution.
_MAD_TO_SIGMA = 1.4826
_MIN_SCALE = 1e-4
_ANCHOR_DAYS = 5
_SCALE_DAYS = 60
# Clip feature values at this limit so that a single quote cannot dominate the daily mean.
_MAX_TRAINING_VALUE = 0.2
# Days of history at which a ticker's own scale and the market prior have equal weight.
_PRIOR_DAYS = 5

# Quote features: distance from recent prices, distance from the open, and high-low range.
FEATURES = ("level", "move", "range")


def _abs_log_ratio(a: str, b: str) -> Column:
    """Return the absolute log ratio of `a` to `b`; null unless both are finite and positive."""
    log_ratio = f"abs(ln(double({a})) - ln(double({b})))"
    return expr(f"IF({log_ratio} < double('Infinity'), {log_ratio}, NULL)")


def _build_feature_columns() -> dict[str, Column]:
    """Build the feature expressions, given an `anchor` price that is `anchor_age` days old.

    `level` is scaled to account for prices drifting with the square root of time.
    """
    return {
        "level": _abs_log_ratio("price", "anchor") / expr("sqrt(anchor_age)"),
        "move": _abs_log_ratio("price", "open"),
        "range": _abs_log_ratio("high", "low"),
    }


def fit_profiles(history_df: DataFrame) -> DataFrame:
    """Compute each symbol's `anchor` price and feature baselines as of the end of each day.

    Quotes are averaged per day, which allows partial aggregation before the shuffle. Rolling
    medians over recent days then make the profile robust to outliers in the history.
    """
    window_spec = "PARTITION BY symbol ORDER BY day"
    features = _build_feature_columns()

    def clipped_mean(feature: str) -> Column:
        value = features[feature]
        return avg(
            when(value > _MAX_TRAINING_VALUE, _MAX_TRAINING_VALUE).otherwise(value)
        ).alias(feature)

    def rolling_median(name: str, days: int) -> Column:
        return expr(
            f"percentile({name}, 0.5) OVER ({window_spec} ROWS {days - 1} PRECEDING)"
        )

    return (
        history_df.groupBy("symbol", utc_day("timestamp").alias("day"))
        .agg(
            expr("exp(avg(ln(price))) AS price"),
            clipped_mean("move"),
            clipped_mean("range"),
        )
        .withColumn("anchor", expr(f"lag(price) OVER ({window_spec})"))
        .withColumn("anchor_age", expr(f"datediff(day, lag(day) OVER ({window_spec}))"))
        .withColumn("level", features["level"])
        .select(
            "symbol",
            "day",
            expr(f"row_number() OVER ({window_spec}) AS n_days"),
            rolling_median("price", _ANCHOR_DAYS).alias("anchor"),
            *(
                rolling_median(feature, _SCALE_DAYS).alias(f"usual_{feature}")
                for feature in FEATURES
            ),
        )
    )


def score_quotes(
    quotes_df: DataFrame, profiles_df: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Add `score`, the largest feature z-score, and `fault`, that feature if above `threshold`.

    Each quote is scored against earlier days only, so later data cannot change its score. Tickers
    with little or no history fall back on the market baseline. If there is no history at all, the
    score is 0.
    """
    incoming_df = materialize(
        quotes_df.withColumn("day", utc_day("timestamp")), "incoming"
    )
    profiles_df = materialize(
        profiles_df.withColumn("last_day", col("day")), "profiles"
    )
    keys_df = incoming_df.select("symbol", "day").distinct()
    market_df = _join_as_of_previous_day(
        keys_df.select("day").distinct(), _compute_market_profiles(profiles_df)
    )
    baselines_df = join_lookup(
        _join_as_of_previous_day(keys_df, profiles_df), market_df, ["day"]
    )

    anchor_age = datediff("day", "last_day") + _ANCHOR_DAYS
    scores = {
        feature: _standardize_feature(feature, value)
        for feature, value in _build_feature_columns().items()
    }
    top_feature = coalesce(
        *(when(col(feature) == col("score"), feature) for feature in FEATURES)
    )
    return (
        join_lookup(incoming_df, baselines_df, ["symbol", "day"])
        .withColumn("anchor_age", anchor_age)
        .withColumns(scores)
        .withColumn("score", greatest(*FEATURES))
        .withColumn("fault", when(col("score") > threshold, top_feature))
        .select(*quotes_df.columns, "score", "fault")
    )


def _compute_market_profiles(profiles_df: DataFrame) -> DataFrame:
    """For each day, compute each feature baseline's geometric mean over all profiles to date."""

    def cumulative_sum(daily_total: Column) -> Column:
        return F.sum(daily_total).over(Window.orderBy("day"))

    def geometric_mean(log_value: Column) -> Column:
        log_mean = try_divide(
            cumulative_sum(F.sum(log_value)), cumulative_sum(count(log_value))
        )
        return greatest(exp(log_mean), lit(_MIN_SCALE))

    means = (
        geometric_mean(ln(f"usual_{feature}")).alias(f"market_{feature}")
        for feature in FEATURES
    )
    return profiles_df.groupBy("day").agg(*means)


def _join_as_of_previous_day(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """As-of join each row of `left_df` to the latest `right_df` row from a strictly earlier day.

    `left_df` holds distinct combinations of `day` and any join keys.
    """
    join_keys = [name for name in left_df.columns if name != "day"]
    payload = struct(
        *(name for name in right_df.columns if name not in left_df.columns)
    )
    timeline_df = right_df.select(*left_df.columns, payload.alias("fact"))
    window = Window.partitionBy(*join_keys).orderBy("day", isnotnull("fact"))
    return (
        timeline_df.unionByName(left_df, allowMissingColumns=True)
        .withColumn("latest", last("fact", ignorenulls=True).over(window))
        .filter("fact IS NULL")
        .select(*left_df.columns, "latest.*")
    )


def _standardize_feature(feature: str, value: Column) -> Column:
    """Convert `value` to a z-score using a weighted mean of the ticker and market baselines."""
    prior = col(f"market_{feature}")
    weight = expr(f"n_days / (n_days + {_PRIOR_DAYS})")
    baseline = coalesce(weight * col(f"usual_{feature}") + (1 - weight) * prior, prior)
    return zeroifnull(value / (baseline * _MAD_TO_SIGMA))


def quote_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 6.0
) -> DataFrame:
    """Score each valid quote on the topic against its ticker's baseline, in standard deviations.

    Above `threshold`, `fault` names the most anomalous feature: `level`, `move` or `range`.
    """
    snapshot = Snapshot(spark, data_dir)
    incoming_df = parse_valid_quote_messages(snapshot.messages()).select(
        *POSITION_FIELDS, *QUOTE_FIELDS
    )
    scored_df = score_quotes(incoming_df, fit_profiles(snapshot.quotes()), threshold)
    return scored_df.select(
        *POSITION_FIELDS, "symbol", "timestamp", "price", "score", "fault"
    )
