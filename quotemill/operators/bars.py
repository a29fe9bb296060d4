"""Price bars, daily closes and daily returns.

Quotes are pre-aggregated into bars of at most an hour before any shuffle. A symbol's row count then
depends on the time range rather than on how often it was polled, so even the busiest symbol
is safe to process in a single window partition.
"""

from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lag

from quotemill.functions.clock import (
    HOUR,
    MICROSECOND,
    to_micros,
    period_start,
    utc_day,
)


def bar_aggregates(
    quotes: DataFrame, time_expr: str, period: timedelta
) -> list[Column]:
    """Return OHLC and count aggregates over valid `quotes` in one `period`.

    `time_expr` is in microseconds. Only `price` is used, since a quote's other numeric fields cover
    the whole day. On timestamp ties, the lowest price is the open and the highest is the close.
    """
    use_packed_key = not HOUR % period and ("price", "float") in quotes.dtypes
    sort_key = (
        _packed_sort_key(time_expr) if use_packed_key else f"struct({time_expr}, price)"
    )
    return [
        expr(f"min_by(price, {sort_key}) AS bar_open"),
        expr("max(price) AS bar_high"),
        expr("min(price) AS bar_low"),
        expr(f"max_by(price, {sort_key}) AS bar_close"),
        expr("count(*) AS n_quotes"),
    ]


def _packed_sort_key(time_expr: str) -> str:
    """Build a BIGINT sort key that orders quotes within a clock hour by time, then price.

    A struct key forces a sort aggregate, whereas this allows a hash aggregate. Adjacent 32-bit
    prices are over 2^-24 apart in log2, and their scaled logarithms span less than 5e9.
    """
    mid_hour_offset = f"pmod({time_expr}, {to_micros(HOUR)}) - {to_micros(HOUR / 2)}"
    return f"({mid_hour_offset}) * 5000000000 + floor(log2(price) * {2**24})"


def build_price_bars(quotes: DataFrame, period: timedelta) -> DataFrame:
    """Aggregate valid quotes into OHLC bars with a count and `last_time`, per symbol and period."""
    base_period = gcd(to_micros(period), to_micros(HOUR)) * MICROSECOND
    base_bars = quotes.groupBy(
        "symbol", period_start("timestamp", base_period).alias("period_start")
    ).agg(
        *bar_aggregates(quotes, "unix_micros(timestamp)", base_period),
        expr("max(timestamp) AS last_time"),
    )
    return (
        base_bars
        if base_period == period
        else merge_bars(base_bars, period_start("period_start", period))
    )


def merge_bars(bars: DataFrame, start: Column, *keys: str) -> DataFrame:
    """Roll up bars into longer ones that begin at `start`, grouped by symbol and any extra `keys`."""
    return bars.groupBy(*keys, "symbol", start.alias("period_start")).agg(
        expr("min_by(bar_open, period_start) AS bar_open"),
        expr("max(bar_high) AS bar_high"),
        expr("min(bar_low) AS bar_low"),
        expr("max_by(bar_close, period_start) AS bar_close"),
        expr("sum(n_quotes) AS n_quotes"),
        expr("max(last_time) AS last_time"),
    )


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return each symbol's last price per day, partitioned by symbol for downstream steps."""
    return (
        build_price_bars(quotes, HOUR)
        .repartition("symbol")
        .groupBy("symbol", utc_day("period_start").alias("day"))
        .agg(expr("max_by(bar_close, period_start) AS close"))
    )


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add the return since the symbol's previous close, regardless of gaps; null on its first day."""
    previous_close = lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    return closes.withColumn("day_return", expr("double(close)") / previous_close - 1)


def close_returns(quotes: DataFrame) -> DataFrame:
    """Return `symbol`, `day`, `close` and `day_return`, excluding each symbol's first day."""
    return with_daily_return(get_daily_closes(quotes)).filter("day_return IS NOT NULL")


def compute_clipped_returns(quotes: DataFrame, limit: float = 0.2) -> DataFrame:
    """Clip `close_returns` to +/- `limit`, so stock splits and bad ticks do not dominate."""
    clipped = expr(f"greatest(-{limit}D, least({limit}D, day_return))")
    return close_returns(quotes).withColumn("day_return", clipped)


def build_return_series(returns: DataFrame, min_days: int) -> DataFrame:
    """Collect `days` and `returns` arrays for each symbol with at least `min_days` returns.

    The arrays are sorted by date, with at most one entry per day. Days count from the Unix epoch.
    """
    series_expr = (
        "sort_array(collect_list(struct(unix_date(day) AS day, day_return))) AS series"
    )
    return (
        returns.groupBy("symbol")
        .agg(expr(series_expr))
        .filter(f"size(series) >= {min_days}")
        .selectExpr("symbol", "series.day AS days", "series.day_return AS returns")
    )
