"""Resample each ticker's prices to five-minute slots and compute indicators from them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quotemill.functions.clock import CYCLE, to_micros, utc_day
from quotemill.operators.bars import build_price_bars
from quotemill.operators.smoothing import span_to_alpha, with_exponential_averages
from quotemill.sources.snapshot import Snapshot

_INTRADAY_WINDOW = "OVER (PARTITION BY symbol, day ORDER BY period_start)"


def forward_fill_slots(quotes_df: DataFrame, slot: timedelta = CYCLE) -> DataFrame:
    """Forward-fill prices for every slot from a symbol's first to last quote of each day."""
    start_micros = "unix_micros(period_start)"
    end_micros = (
        f"coalesce(lead({start_micros}) {_INTRADAY_WINDOW} - 1, {start_micros})"
    )
    return (
        build_price_bars(quotes_df, slot)
        .withColumn("day", utc_day("period_start"))
        .withColumn("until", expr(end_micros))
        .withColumn(
            "slot",
            expr(f"explode(sequence({start_micros}, until, {to_micros(slot)}L))"),
        )
        .selectExpr(
            "symbol",
            "timestamp_micros(slot) AS slot_start",
            "bar_close AS price",
            "last_time AS quoted_at",
            f"slot > {start_micros} AS filled",
        )
    )


def compute_intraday_volatility(
    quotes_df: DataFrame, slot: timedelta = CYCLE
) -> DataFrame:
    """Compute realized volatility from slot log returns, and the log range, per symbol and day."""
    log_return = f"ln(double(bar_close) / lag(bar_close) {_INTRADAY_WINDOW})"
    return (
        build_price_bars(quotes_df, slot)
        .withColumn("day", utc_day("period_start"))
        .withColumn("step", expr(log_return))
        .groupBy("symbol", "day")
        .agg(
            expr("int(count(step)) AS n_steps"),
            expr("sqrt(sum(step * step)) AS volatility"),
            expr("ln(double(max(bar_high)) / min(bar_low)) AS log_range"),
        )
    )


def compute_macd(quotes_df: DataFrame, slot: timedelta = CYCLE) -> DataFrame:
    """Compute the 12- and 26-period EMAs, MACD and 9-period signal line over slot closes."""
    closes_df = build_price_bars(quotes_df, slot).selectExpr(
        "symbol", "period_start AS slot_start", "bar_close AS close"
    )
    ema_specs = {
        "ema_12": ("close", span_to_alpha(12)),
        "ema_26": ("close", span_to_alpha(26)),
        "smoothed_12": ("ema_12", span_to_alpha(9)),
        "smoothed_26": ("ema_26", span_to_alpha(9)),
    }
    return with_exponential_averages(
        closes_df, "symbol", "slot_start", ema_specs
    ).selectExpr(
        *closes_df.columns,
        "ema_12",
        "ema_26",
        "ema_12 - ema_26 AS macd",
        "smoothed_12 - smoothed_26 AS signal_line",
    )


def price_grid_fill(
    spark: SparkSession, data_dir: str, slot: timedelta = CYCLE
) -> DataFrame:
    """Return a price per ticker and five-minute slot; `filled` flags forward-filled rows."""
    return forward_fill_slots(Snapshot(spark, data_dir).quotes(), slot)


def realized_volatility(
    spark: SparkSession, data_dir: str, slot: timedelta = CYCLE
) -> DataFrame:
    """Return the realized volatility of five-minute closes and the log range per ticker and day."""
    return compute_intraday_volatility(Snapshot(spark, data_dir).quotes(), slot)


def ema_trend(spark: SparkSession, data_dir: str, slot: timedelta = CYCLE) -> DataFrame:
    """Return MACD and its signal line over each ticker's five-minute closes."""
    return compute_macd(Snapshot(spark, data_dir).quotes(), slot)
