"""Tick-level analytics on each ticker's price series."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lead,
    least,
    lit,
    sort_array,
    unix_micros,
)

from quotemill.functions.clock import CYCLE, DAY, HOUR, SECOND, to_micros, utc_day
from quotemill.operators.bars import build_price_bars
from quotemill.operators.overlap import filter_quotes_in_periods
from quotemill.operators.quotes import ticks
from quotemill.operators.series import Series
from quotemill.operators.simplify import LineSimplifier
from quotemill.sources.snapshot import Snapshot

_PRICE_SERIES = Series.by_time(["symbol"], "timestamp")


def find_constant_price_runs(
    quotes_df: DataFrame, min_frozen_ticks: int = 10
) -> DataFrame:
    """Find each symbol's runs of ticks at the same price, each valid until the next run begins.

    Runs are computed within each time slice. Only a slice's first and last runs can cross its
    boundaries, so only those are merged across slices.
    """
    sliced_df = _PRICE_SERIES.shuffled(_PRICE_SERIES.sliced(ticks(quotes_df)))
    segments_df = sliced_df.selectExpr(
        "symbol",
        "slice",
        "price",
        "timestamp AS valid_from",
        "timestamp AS last_seen",
        "1L AS n_ticks",
        "timestamp(NULL) AS valid_to",
    )
    runs_df = _merge_adjacent_runs(segments_df, ["slice", "symbol"])
    is_boundary = expr("is_first OR valid_to IS NULL")
    merged_df = _merge_adjacent_runs(runs_df.filter(is_boundary), ["symbol"])
    return merged_df.unionByName(runs_df.filter(~is_boundary).drop("slice")).selectExpr(
        "symbol",
        "valid_from",
        "valid_to",
        "last_seen",
        "price",
        "n_ticks",
        f"n_ticks >= {min_frozen_ticks} AS frozen",
    )


def _merge_adjacent_runs(segments_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive segments with the same price; a non-null `valid_to` always ends a run."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY valid_from)"
    flagged_df = segments_df.selectExpr(
        "*",
        f"NOT price <=> lag(price) {window} OR lag(valid_to) {window} IS NOT NULL AS begins",
        f"NOT price <=> lead(price) {window} OR valid_to IS NOT NULL AS ends",
        f"lead(valid_from) {window} AS next_from",
        f"sum(n_ticks) {window} AS ticks_so_far",
    )
    return (
        flagged_df.filter("begins OR ends")
        .withColumn("since", expr(f"IF(begins, valid_from, lag(valid_from) {window})"))
        .filter("ends")
        .selectExpr(
            *keys,
            "price",
            "since AS valid_from",
            "last_seen",
            f"ticks_so_far - lag(ticks_so_far, 1, 0) {window} AS n_ticks",
            "coalesce(valid_to, next_from) AS valid_to",
            f"lag(since) {window} IS NULL AS is_first",
        )
    )


def find_spikes(
    quotes_df: DataFrame, radius: int = 5, min_ticks: int = 5, tolerance: float = 0.25
) -> DataFrame:
    """Find ticks that deviate from the centred rolling median by more than `tolerance`.

    The window covers the tick itself and `radius` ticks on each side. Only days whose relative
    price range exceeds `tolerance` can contain a spike, so only those are sorted.
    """
    candidate_days_df = build_price_bars(quotes_df, DAY).filter(
        f"double(bar_high) - bar_low > {tolerance}D * bar_low"
    )
    neighbours_df = Series.by_time(["symbol", "day"], "timestamp").neighbours(
        ticks(filter_quotes_in_periods(quotes_df, candidate_days_df, DAY)).withColumn(
            "day", utc_day("timestamp")
        ),
        radius,
        lambda window: {
            "nearby": collect_list("price").over(window.rowsBetween(-radius, radius))
        },
    )
    middle_sum = (
        "double(nearby[int((size(nearby) - 1) / 2)]) + nearby[int(size(nearby) / 2)]"
    )
    return (
        neighbours_df.filter(f"size(nearby) >= {min_ticks}")
        .withColumn("nearby", sort_array("nearby"))
        .withColumn("local_median", expr(f"({middle_sum}) / 2"))
        .filter(f"abs(price - local_median) > {tolerance}D * local_median")
        .selectExpr(
            "symbol",
            "timestamp",
            "price",
            "local_median",
            "price / local_median - 1 AS deviation",
        )
    )


def compute_rolling_price_stats(
    quotes_df: DataFrame, span: timedelta = HOUR
) -> DataFrame:
    """Compute each symbol's rolling tick count and mean, min and max price over the last `span`."""
    aggregates = {
        "n_ticks": ("sum", "1L"),
        "total": ("sum", "double(price)"),
        "min_price": ("min", "price"),
        "max_price": ("max", "price"),
    }
    rolling_df = Series.by_time(["symbol"], "timestamp", span).trailing(
        ticks(quotes_df), aggregates
    )
    return rolling_df.selectExpr(
        "symbol",
        "timestamp",
        "price",
        "n_ticks",
        "total / n_ticks AS mean_price",
        "min_price",
        "max_price",
    )


def compute_twap(quotes_df: DataFrame, max_weight: timedelta = CYCLE) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and day.

    A tick's weight is the time until the next tick or midnight, capped at `max_weight`. Weights
    are computed within each time slice, except the last tick's, which depends on the next slice.
    """
    max_micros = to_micros(max_weight)
    duration = lead("position").over(_PRICE_SERIES.within_slice()) - col("position")
    slices_df = (
        _PRICE_SERIES.sliced(ticks(quotes_df))
        .withColumn("weight", least(coalesce(duration, lit(0)), lit(max_micros)))
        .groupBy("symbol", "slice", utc_day("timestamp").alias("day"))
        .agg(
            expr("count(*) AS n_ticks"),
            expr("sum(weight) AS weight"),
            expr("sum(double(price) * weight) AS weighted"),
            expr("min(position) AS first"),
            expr("max(position) AS last"),
            expr("double(max_by(price, position)) AS last_price"),
            expr("min(price) AS lowest"),
            expr("max(price) AS highest"),
        )
    )
    time_to_next = "lead(first) OVER (PARTITION BY symbol, day ORDER BY slice) - last"
    time_to_midnight = f"{to_micros(DAY)} - pmod(last, {to_micros(DAY)})"
    total_weight = "sum(weight + last_weight)"
    weighted_mean = f"sum(weighted + last_price * last_weight) / {total_weight}"
    return (
        slices_df.withColumn(
            "last_weight",
            expr(f"least({time_to_next}, {time_to_midnight}, {max_micros})"),
        )
        .groupBy("symbol", "day")
        .agg(
            expr("sum(n_ticks) AS n_ticks"),
            expr(f"{total_weight} / {to_micros(SECOND)} AS covered_s"),
            expr(
                f"greatest(min(lowest), least(max(highest), {weighted_mean})) AS twap"
            ),
        )
    )


def compute_max_drawdowns(quotes_df: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery timestamp.

    A drawdown ends at the next tick that reaches the running peak. That tick is taken from the
    trough's own slice, falling back to the earliest such tick in later slices.
    """
    peak_agg = {"peak": ("max", "struct(price, -position AS earliness, timestamp)")}
    desc_tick_window = _PRICE_SERIES.within_slice().orderBy(desc("position"))
    next_peak_time = expr("min(IF(price = peak.price, timestamp, NULL))").over(
        desc_tick_window
    )
    slices_df = (
        _PRICE_SERIES.running(
            ticks(
                filter_quotes_in_periods(
                    quotes_df, _find_drawdown_candidate_hours(quotes_df), HOUR
                )
            ),
            peak_agg,
        )
        .withColumn("at_peak", next_peak_time)
        .withColumn("drawdown", expr("1 - double(price) / peak.price"))
        .groupBy("symbol", "slice")
        .agg(
            expr(
                "max(struct(drawdown, -position, timestamp, price, peak, at_peak)) AS trough"
            ),
            expr("min(at_peak) AS first_at_peak"),
        )
    )
    desc_slice_window = Window.partitionBy("symbol").orderBy(desc("slice"))
    later_peak_time = F.min("first_at_peak").over(
        desc_slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slices_df.withColumn(
            "recovered_at", coalesce("trough.at_peak", later_peak_time)
        )
        .groupBy("symbol")
        .agg(
            expr("max(trough) AS worst"),
            expr("max_by(recovered_at, trough) AS recovered_at"),
        )
        .selectExpr(
            "symbol",
            "worst.drawdown",
            "worst.peak.timestamp AS peak_at",
            "worst.peak.price AS peak_price",
            "worst.timestamp AS trough_at",
            "worst.price AS trough_price",
            "IF(worst.drawdown > 0, recovered_at, NULL) AS recovered_at",
        )
    )


def _find_drawdown_candidate_hours(quotes_df: DataFrame) -> DataFrame:
    """Find hours that reach the running peak or could match the worst drawdown at an hourly close.

    Other hours cannot contain the peak, trough or recovery, so they can be pruned.
    """
    symbol_window = Window.partitionBy("symbol")
    return (
        build_price_bars(quotes_df, HOUR)
        .withColumn(
            "peak", F.max("bar_high").over(symbol_window.orderBy("period_start"))
        )
        .withColumn(
            "certain", expr("max(1 - double(bar_close) / peak)").over(symbol_window)
        )
        .filter("bar_high = peak OR 1 - double(bar_low) / peak >= certain")
    )


def downsample_ticks(quotes_df: DataFrame, simplifier: LineSimplifier) -> DataFrame:
    """Downsample each symbol's intraday price series using `simplifier`."""
    points_df = ticks(quotes_df).withColumns(
        {"day": utc_day("timestamp"), "time": unix_micros("timestamp")}
    )
    simplified_df = simplifier.simplify(points_df)
    return simplified_df.selectExpr(
        "symbol", "timestamp_micros(time) AS timestamp", "price"
    )


def price_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per constant-price interval, with its `valid_from` and `valid_to`.

    A price that is unchanged for ten or more ticks is flagged as frozen.
    """
    return find_constant_price_runs(Snapshot(spark, data_dir).quotes())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks more than 25% from their local median, which are likely bad prints."""
    return find_spikes(Snapshot(spark, data_dir).quotes())


def trailing_price_stats(
    spark: SparkSession, data_dir: str, span: timedelta = HOUR
) -> DataFrame:
    """Return each tick with its ticker's rolling count, mean, min and max over the last `span`."""
    return compute_rolling_price_stats(Snapshot(spark, data_dir).quotes(), span)


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily average prices weighted by tick duration rather than polling frequency."""
    return compute_twap(Snapshot(spark, data_dir).quotes())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's maximum peak-to-trough drawdown and recovery timestamp."""
    return compute_max_drawdowns(Snapshot(spark, data_dir).quotes())


def chart_downsample(
    spark: SparkSession, data_dir: str, tolerance: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Downsample each day's ticks for charting, to within `tolerance` (0.1% by default)."""
    simplifier = LineSimplifier(["symbol", "day"], tolerance)
    return downsample_ticks(Snapshot(spark, data_dir).quotes(), simplifier)
