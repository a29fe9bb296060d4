"""Error, outage and load monitoring for requests to the quote service."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from quotemill.functions.clock import HOUR, MINUTE, period_start, seconds_between
from quotemill.functions.numbers import is_valid_price
from quotemill.functions.text import failure_signature
from quotemill.operators.numbering import build_sorted_series
from quotemill.operators.responses import validate_responses
from quotemill.operators.series import Series, as_of_join
from quotemill.sources.snapshot import Snapshot
from quotemill.workspace import materialize


def count_hourly_outcomes(responses: DataFrame) -> DataFrame:
    """Compute request counts, distinct symbols and share of requests per hour and outcome."""
    outcome = expr("""CASE WHEN failure IS NOT NULL THEN 'transport'
            WHEN status IS NULL THEN 'no_status'
            WHEN status <> 200 THEN concat('http_', status)
            WHEN good THEN 'ok' ELSE 'bad_body' END AS outcome""")
    hour_total = F.sum("n_requests").over(Window.partitionBy("hour_start"))
    return (
        validate_responses(responses)
        .groupBy(period_start("fetched_at", HOUR).alias("hour_start"), outcome)
        .agg(
            count("*").alias("n_requests"), count_distinct("symbol").alias("n_symbols")
        )
        .withColumn("share", col("n_requests") / hour_total)
    )


def group_failures_by_signature(responses: DataFrame) -> DataFrame:
    """Group failed requests by the signature of their error message."""
    return (
        responses.filter("failure IS NOT NULL")
        .groupBy(failure_signature("failure").alias("signature"))
        .agg(
            expr("count(*) AS n_failures"),
            expr("count(DISTINCT symbol) AS n_symbols"),
            expr("min(fetched_at) AS first_seen"),
            expr("max(fetched_at) AS last_seen"),
            expr("min(request_id) AS example_id"),
        )
    )


def find_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of at least `min_failures` consecutive failed responses per symbol.

    Failures belong to the same run if they share the same next successful response.
    """
    validated = validate_responses(responses.filter("symbol IS NOT NULL"))
    rows, time_desc_series = build_sorted_series(
        validated.select("symbol", "fetched_at", "request_id", "good"),
        ["symbol"],
        [desc("fetched_at"), desc("request_id")],
    )
    next_success_aggs = {
        "run": ("max", "IF(good, position, NULL)"),
        "recovered_at": ("min", "IF(good, fetched_at, NULL)"),
    }
    return (
        time_desc_series.running(rows, next_success_aggs)
        .filter("NOT good")
        .groupBy("symbol", "run", "recovered_at")
        .agg(
            expr("max_by(request_id, position) AS first_request_id"),
            expr("min(fetched_at) AS started_at"),
            expr("max(fetched_at) AS ended_at"),
            expr("count(*) AS n_failures"),
        )
        .filter(f"n_failures >= {min_failures}")
        .select(
            "first_request_id",
            "symbol",
            "started_at",
            "ended_at",
            "n_failures",
            "recovered_at",
        )
    )


def compute_hourly_peak_load(
    responses: DataFrame, window_size: timedelta = MINUTE
) -> DataFrame:
    """Compute each hour's peak request count over a sliding window and when it first occurred."""
    request_counts = responses.groupBy(
        "fetched_at", expr("status <=> 429 AS throttled")
    ).agg(count("*").alias("n_requests"))
    timeline = Series.by_time([], "fetched_at", window_size)
    loads = timeline.trailing(request_counts, {"load": ("sum", "n_requests")})
    return loads.groupBy(period_start("fetched_at", HOUR).alias("hour_start")).agg(
        expr("sum(n_requests) AS n_requests"),
        expr("sum(IF(throttled, n_requests, 0)) AS n_throttled"),
        expr("max(load) AS peak_load"),
        expr("max_by(fetched_at, struct(load, -position)) AS peak_at"),
    )


def get_last_known_prices(responses: DataFrame) -> DataFrame:
    """Return each failed response with its symbol's last valid price and that price's age."""
    validated = materialize(
        validate_responses(responses).select(
            "request_id", "symbol", "fetched_at", "good", "price"
        ),
        "responses",
    )
    return as_of_join(
        validated.filter("NOT good"),
        validated.filter(is_valid_price("price")),
        ["symbol"],
        "fetched_at",
        {"fallback": ("max", "struct(fetched_at, request_id, price)")},
    ).select(
        "request_id",
        "symbol",
        "fetched_at",
        expr("fallback.request_id AS fallback_id"),
        "fallback.price",
        seconds_between("fallback.fetched_at", "fetched_at").alias("age_s"),
    )


def api_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly requests by outcome: ok, bad body, HTTP status, no status or transport error."""
    return count_hourly_outcomes(Snapshot(spark, data_dir).responses())


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed requests by error message, with numbers and URL parameters masked."""
    return group_failures_by_signature(Snapshot(spark, data_dir).responses())


def feed_outages(
    spark: SparkSession, data_dir: str, min_failures: int = 3
) -> DataFrame:
    """Report runs of at least `min_failures` failed requests per ticker, with recovery times."""
    return find_outages(Snapshot(spark, data_dir).responses(), min_failures)


def request_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hour's peak 60-second request count and total number of throttled requests."""
    return compute_hourly_peak_load(Snapshot(spark, data_dir).responses())


def failed_poll_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fallback price a dashboard could show for each failed request, and its age."""
    return get_last_known_prices(Snapshot(spark, data_dir).responses())
