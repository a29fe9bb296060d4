"""Daily returns, technical indicators and monthly price distributions per ticker."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, product, trunc

from quotemill.functions.clock import utc_day
from quotemill.operators.bars import get_daily_closes, with_daily_return
from quotemill.operators.smoothing import with_exponential_averages
from quotemill.sources.snapshot import Snapshot

_DAILY_WINDOW_SPEC = "PARTITION BY symbol ORDER BY day"

# Common non-integer split ratios: 4-for-3, 3-for-2, 5-for-3 and 5-for-2.
_FRACTIONAL_SPLIT_RATIOS = (4 / 3, 3 / 2, 5 / 3, 5 / 2)
# Over a longer gap between closes, any price change is plausible without a split.
_MAX_HALT_DAYS = 31

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_cumulative_returns(closes_df: DataFrame) -> DataFrame:
    """Compute returns since the previous close and since each symbol's first close."""
    return with_daily_return(closes_df).selectExpr(
        "symbol",
        "day",
        "close",
        f"lag(day) OVER ({_DAILY_WINDOW_SPEC}) AS prev_day",
        "day_return",
        f"double(close) / first(close) OVER ({_DAILY_WINDOW_SPEC}) - 1 AS total_return",
    )


def compute_ma_crossovers(
    closes_df: DataFrame, short: int = 5, long: int = 20, n_stddevs: float = 2.0
) -> DataFrame:
    """Compute `short` and `long` moving averages, Bollinger bands on the latter, and crossovers."""

    def rolling_agg(days: int, agg_func: str) -> Column:
        frame = f"OVER ({_DAILY_WINDOW_SPEC} ROWS {days - 1} PRECEDING)"
        return F.expr(
            f"IF(count(*) {frame} = {days}, {agg_func}(double(close)) {frame}, NULL)"
        )

    short_col = f"mean_{short}"
    long_col = f"mean_{long}"
    return (
        closes_df.withColumns(
            {
                short_col: rolling_agg(short, "avg"),
                long_col: rolling_agg(long, "avg"),
                "deviation": rolling_agg(long, "stddev_pop"),
            }
        )
        .withColumn(
            "lead_before",
            F.expr(f"lag({short_col} - {long_col}) OVER ({_DAILY_WINDOW_SPEC})"),
        )
        .selectExpr(
            "symbol",
            "day",
            "close",
            short_col,
            long_col,
            f"{long_col} + {n_stddevs} * deviation AS upper_band",
            f"{long_col} - {n_stddevs} * deviation AS lower_band",
            f"""CASE WHEN {short_col} > {long_col} AND lead_before <= 0 THEN 'up'
                WHEN {short_col} < {long_col} AND lead_before >= 0 THEN 'down' END AS signal""",
        )
    )


def compute_rsi(closes_df: DataFrame, days: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index once a symbol has `days` price changes.

    The averages are seeded with the simple means of the first `days` gains and losses.
    """

    def seed_with_mean(expr: str) -> str:
        return f"IF(n_changes = {days}, sum({expr}) OVER ({_DAILY_WINDOW_SPEC}) / {days}, {expr})"

    changes_df = (
        closes_df.selectExpr(
            "symbol",
            "day",
            f"double(close) - lag(close) OVER ({_DAILY_WINDOW_SPEC}) AS change",
            f"row_number() OVER ({_DAILY_WINDOW_SPEC}) - 1 AS n_changes",
        )
        .selectExpr(
            "*",
            f"{seed_with_mean('greatest(change, 0)')} AS gain",
            f"{seed_with_mean('greatest(0 - change, 0)')} AS loss",
        )
        .filter(f"n_changes >= {days}")
    )
    ema_specs = {"avg_gain": ("gain", 1 / days), "avg_loss": ("loss", 1 / days)}
    return with_exponential_averages(changes_df, "symbol", "day", ema_specs).selectExpr(
        "symbol",
        "day",
        "avg_gain",
        "avg_loss",
        "coalesce(100 * try_divide(avg_gain, avg_gain + avg_loss), 50) AS rsi",
    )


def adjust_for_splits(closes_df: DataFrame, tolerance: float = 0.08) -> DataFrame:
    """Add the back-adjusted `adjusted_close`, plus `split_ratio` and `confirmed` on split days.

    A split divides the price overnight, and a reverse split multiplies it, by an integer (within
    `tolerance`) or a common fractional ratio (within half of `tolerance`). To rule out bad prints,
    the closes one day further out on each side must show the same ratio. One of these is missing
    on a symbol's second and latest day, so a split there is applied but not `confirmed`.
    """
    ratios = ", ".join(
        ["round(factor)", *(f"{ratio}D" for ratio in _FRACTIONAL_SPLIT_RATIOS)]
    )
    nearest_ratio = (
        f"array_min(transform(array({ratios}), r -> (abs(factor / r - 1), r AS r))).r"
    )
    ratio_error = "greatest(abs(overnight / ratio - 1), abs(wider / ratio - 1))"
    max_error = f"{tolerance}D / IF(nearest = round(nearest), 1, 2)"
    is_split = f"days_apart <= {_MAX_HALT_DAYS} AND ratio <> 1 AND {ratio_error} <= {max_error}"
    desc_window = Window.partitionBy("symbol").orderBy(desc("day"))
    adjustment_factor = product("split_ratio").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        closes_df.selectExpr(
            "*",
            f"lag(double(close), 2) OVER ({_DAILY_WINDOW_SPEC}) AS earlier",
            f"lag(double(close)) OVER ({_DAILY_WINDOW_SPEC}) AS previous",
            f"lead(double(close)) OVER ({_DAILY_WINDOW_SPEC}) AS following",
            f"datediff(day, lag(day) OVER ({_DAILY_WINDOW_SPEC})) AS days_apart",
        )
        .selectExpr(
            "*",
            "previous / close AS overnight",
            "coalesce(earlier, previous) / coalesce(following, close) AS wider",
            "greatest(previous / close, close / previous) AS factor",
        )
        .withColumn("nearest", F.expr(nearest_ratio))
        .withColumn("ratio", F.expr("IF(overnight >= 1, nearest, 1 / nearest)"))
        .selectExpr(
            *closes_df.columns,
            f"IF({is_split}, earlier IS NOT NULL AND following IS NOT NULL, NULL) AS confirmed",
            f"IF({is_split}, ratio, NULL) AS split_ratio",
        )
        .withColumn(
            "adjusted_close", col("close") / coalesce(adjustment_factor, lit(1.0))
        )
    )


def estimate_monthly_quantiles(quotes_df: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 prices per symbol and month using mergeable sketches."""
    quantiles = (
        f"percentile_approx(price, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY})"
    )
    return (
        quotes_df.groupBy("symbol", trunc(utc_day("timestamp"), "month").alias("month"))
        .agg(count("*").alias("n_quotes"), F.expr(f"{quantiles} AS p"))
        .selectExpr(
            "symbol", "month", "n_quotes", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95"
        )
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's closes with daily and cumulative returns."""
    return compute_cumulative_returns(
        get_daily_closes(Snapshot(spark, data_dir).quotes())
    )


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily closes for detected stock splits so that charts show no false price drops."""
    return adjust_for_splits(get_daily_closes(Snapshot(spark, data_dir).quotes()))


def moving_averages(
    spark: SparkSession, data_dir: str, short: int = 5, long: int = 20
) -> DataFrame:
    """Return moving averages of closes (5/20 days by default), Bollinger bands and crossovers."""
    return compute_ma_crossovers(
        get_daily_closes(Snapshot(spark, data_dir).quotes()), short, long
    )


def relative_strength(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Return Wilder's RSI over daily closes, from 0 (only losses) to 100 (only gains)."""
    return compute_rsi(get_daily_closes(Snapshot(spark, data_dir).quotes()), days)


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate 5th, 50th and 95th price percentiles per ticker and month."""
    return estimate_monthly_quantiles(Snapshot(spark, data_dir).quotes())
