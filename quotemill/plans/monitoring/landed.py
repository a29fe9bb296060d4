"""Data quality, completeness and coverage checks for the landed table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lag, unix_micros, when

from quotemill.functions.clock import CYCLE, DAY, SECOND, to_micros, utc_day
from quotemill.functions.numbers import all_finite
from quotemill.functions.text import normalize_full_width, ticker
from quotemill.operators.quotes import clean_quotes, defect, with_parsed_timestamp
from quotemill.operators.series import Series
from quotemill.schemas import PRICE_FIELDS, QUOTE_FIELDS
from quotemill.sources.snapshot import Snapshot
from quotemill.workspace import materialize_measured

_DEFECT_TYPES = ("blank", "no_symbol", "bad_time", "bad_price")

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def classify_rows(landed: DataFrame) -> DataFrame:
    """Count invalid rows by first defect, and valid rows as distinct or duplicate, per symbol."""
    is_blank = " AND ".join(f"{name} IS NULL" for name in (*PRICE_FIELDS, "timestamp"))
    defect_type = when(col("is_blank"), "blank").otherwise(defect())
    return (
        with_parsed_timestamp(landed.withColumn("is_blank", expr(is_blank)))
        .groupBy(*QUOTE_FIELDS, "is_blank")
        .agg(count("*").alias("copies"))
        .withColumn("fault", defect_type)
        .groupBy("symbol")
        .agg(
            expr("sum(copies) AS n_rows"),
            *(
                expr(f"sum(IF(fault = '{name}', copies, 0)) AS n_{name}")
                for name in _DEFECT_TYPES
            ),
            expr("sum(IF(fault IS NULL, copies - 1, 0)) AS n_repeats"),
            expr("count_if(fault IS NULL) AS n_clean"),
        )
    )


def compute_cycle_completeness(
    quotes: DataFrame, expected_polls: int = 10
) -> DataFrame:
    """Count full, partial and empty cycles between each symbol's first and last quote of a day."""
    cycle = expr(f"floor(unix_seconds(timestamp) / {CYCLE // SECOND}) AS cycle")
    previous_cycle = lag("cycle").over(
        Window.partitionBy("symbol", "day").orderBy("cycle")
    )
    n_cycles = "max(cycle) - min(cycle) + 1"
    return (
        quotes.select("symbol", "timestamp")
        .distinct()
        .groupBy("symbol", utc_day("timestamp").alias("day"), cycle)
        .agg(count("*").alias("polls"))
        .withColumn("previous", previous_cycle)
        .groupBy("symbol", "day")
        .agg(
            expr(f"int({n_cycles}) AS n_cycles"),
            expr(f"int(count_if(polls >= {expected_polls})) AS n_full"),
            expr(f"int(count_if(polls < {expected_polls})) AS n_short"),
            expr(f"int({n_cycles} - count(*)) AS n_empty"),
            expr("int(coalesce(max(cycle - previous - 1), 0)) AS longest_gap"),
        )
    )


def find_range_inconsistencies(landed: DataFrame) -> DataFrame:
    """Find symbol-days whose reported high, low and open contradict the prices or each other."""
    quotes = clean_quotes(landed.filter(all_finite("high", "low", "open")))
    running_extremes = Series.by_time(["symbol", "day"], "timestamp", CYCLE).running(
        quotes.withColumn("day", utc_day("timestamp")),
        {"earlier_high": ("max", "high"), "earlier_low": ("min", "low")},
        strictly_before=True,
    )
    return (
        running_extremes.groupBy("symbol", "day")
        .agg(
            expr("count(*) AS n_quotes"),
            expr("count_if(high < low) AS n_inverted"),
            expr("count_if(price > high OR price < low) AS n_outside"),
            expr("count_if(high < earlier_high) AS n_high_fell"),
            expr("count_if(low > earlier_low) AS n_low_rose"),
            expr("count(DISTINCT open) AS n_opens"),
        )
        .filter("n_inverted + n_outside + n_high_fell + n_low_rose > 0 OR n_opens > 1")
    )


def classify_ticker_coverage(
    watchlist: DataFrame, quotes: DataFrame, stale_after: timedelta = DAY
) -> DataFrame:
    """Classify each watched or quoted ticker as 'fresh', 'stale', 'never' quoted or 'unlisted'."""
    combined = watchlist.select("symbol").unionByName(
        quotes.select("symbol", "timestamp"), allowMissingColumns=True
    )
    symbol_stats = combined.groupBy("symbol").agg(
        expr("count_if(timestamp IS NULL) AS n_entries"),
        expr("count(timestamp) AS n_quotes"),
        expr("max(timestamp) AS last_time"),
    )
    ticker_stats = symbol_stats.groupBy(ticker("symbol").alias("ticker")).agg(
        expr("sum(n_entries) AS n_entries"),
        expr("sum(n_quotes) AS n_quotes"),
        expr("max(last_time) AS last_time"),
    )
    latest_time_expr = expr("unix_micros(max(IF(ticker <> '', last_time, NULL)))")
    tickers, latest_micros = materialize_measured(
        ticker_stats, "tickers", latest_time_expr
    )
    state = (
        when(expr("n_entries = 0"), "unlisted")
        .when(expr("n_quotes = 0"), "never")
        .when(
            unix_micros("last_time") + to_micros(stale_after) < latest_micros, "stale"
        )
        .otherwise("fresh")
    )
    return tickers.filter("ticker <> ''").withColumn("state", state)


def find_symbol_variants(quotes: DataFrame) -> DataFrame:
    """Count quotes for symbols differing from a ticker only in case, padding or character width."""
    symbol_stats = (
        quotes.groupBy("symbol")
        .agg(expr("count(*) AS n_quotes"), expr("max(timestamp) AS last_time"))
        .withColumn("ticker", normalize_full_width("symbol"))
        .withColumn("ticker", ticker("ticker"))
    )
    n_correct = (
        "sum(IF(symbol = ticker, n_quotes, 0)) OVER (PARTITION BY ticker) AS n_correct"
    )
    counts = symbol_stats.selectExpr(
        "symbol", "ticker", "n_quotes", n_correct, "last_time"
    )
    return counts.filter("symbol <> ticker")


def estimate_distinct_counts(quotes: DataFrame) -> DataFrame:
    """Estimate distinct symbols and polls per day and trailing week from daily HLL sketches."""
    sketches = quotes.groupBy(utc_day("timestamp").alias("quoted_on")).agg(
        expr("count(*) AS n_rows"),
        expr(f"hll_sketch_agg(xxhash64(symbol), {_SKETCH_BITS}) AS symbols"),
        expr(f"hll_sketch_agg(xxhash64(symbol, timestamp), {_SKETCH_BITS}) AS polls"),
    )
    return (
        sketches.withColumn("age", expr("explode(sequence(0, 6))"))
        .groupBy(expr("date_add(quoted_on, age) AS day"))
        .agg(
            expr("max(IF(age = 0, n_rows, NULL)) AS n_rows"),
            expr("max(IF(age = 0, hll_sketch_estimate(symbols), NULL)) AS symbols_day"),
            expr("max(IF(age = 0, hll_sketch_estimate(polls), NULL)) AS polls_day"),
            expr("hll_sketch_estimate(hll_union_agg(symbols)) AS symbols_week"),
            expr("hll_sketch_estimate(hll_union_agg(polls)) AS polls_week"),
        )
        .filter("n_rows IS NOT NULL")
    )


def landed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows per ticker as clean, duplicate or one of four defect types."""
    return classify_rows(Snapshot(spark, data_dir).landed())


def cycle_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count full (ten polls), partial and empty polling cycles per ticker and day."""
    return compute_cycle_completeness(Snapshot(spark, data_dir).quotes())


def day_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticker-days with an inconsistent high, low or open, such as a decreasing high."""
    return find_range_inconsistencies(Snapshot(spark, data_dir).landed())


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify tickers as fresh, stale, never quoted or not watched, ignoring case and padding."""
    snapshot = Snapshot(spark, data_dir)
    return classify_ticker_coverage(snapshot.watchlist(), snapshot.quotes())


def symbol_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report symbol variants that split a ticker's history, each with its canonical ticker."""
    return find_symbol_variants(Snapshot(spark, data_dir).quotes())


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct ticker and poll counts per day and trailing seven-day window."""
    return estimate_distinct_counts(Snapshot(spark, data_dir).quotes())
