"""Delivery and latency monitoring for quotes, from producer to topic to landed table."""

from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    timestamp_micros,
    when,
)

from quotemill.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    period_start,
    utc_day,
)
from quotemill.functions.numbers import is_valid_price
from quotemill.operators.joins import join_lookup
from quotemill.operators.messages import parse_messages, parse_valid_quote_messages
from quotemill.operators.percentiles import exact_percentiles
from quotemill.operators.quotes import defect
from quotemill.operators.responses import validate_responses
from quotemill.operators.series import Series, as_of_join
from quotemill.sources.snapshot import Snapshot
from quotemill.workspace import materialize, materialize_measured

_PARTITION_KEYS = ["topic", "msg_partition"]
_OFFSET_DESC_SERIES = Series(_PARTITION_KEYS, "-msg_offset", slice_width=2**16)


def audit_deliveries(
    responses: DataFrame, messages: DataFrame, timeout: timedelta = MINUTE
) -> DataFrame:
    """Match each fetched price to messages with the same symbol and price sent within `timeout`.

    When a price is unchanged, every response matches every nearby message, so matches are counted
    over a merged timeline to avoid a many-to-many join. An unmatched response is 'lost' if the
    topic's latest message time has reached its deadline, and 'pending' otherwise.
    """
    valid_responses = validate_responses(responses.filter("symbol IS NOT NULL")).filter(
        is_valid_price("price")
    )
    fetched, first_fetch_micros = materialize_measured(
        valid_responses.selectExpr(
            "request_id", "symbol", "float(price) AS price", "fetched_at AS time"
        ),
        "fetched",
        expr("unix_micros(min(time))"),
    )
    join_keys = ["symbol", "price", "time"]
    start_time = timestamp_micros(lit(first_fetch_micros))
    sent = parse_messages(messages.filter(col("msg_time") >= start_time))
    timeline = (
        sent.selectExpr("symbol", "price", "msg_time AS time", "true AS is_sent")
        .filter("symbol IS NOT NULL AND price IS NOT NULL")
        .unionByName(fetched.selectExpr(*join_keys, "false AS is_sent"))
        .groupBy(*join_keys, "is_sent")
        .agg(count_if("is_sent").alias("n_sent"))
    )
    time_desc_series = Series(
        ["symbol", "price"], "-unix_micros(time)", to_micros(timeout) + 1
    )
    matches = time_desc_series.trailing(
        timeline,
        {
            "n_matches": ("sum", "n_sent"),
            "first_sent": ("min", "IF(is_sent, time, NULL)"),
        },
    ).filter("NOT is_sent")

    latest_message_micros = messages.selectExpr("unix_micros(max(msg_time))").scalar()
    is_overdue = latest_message_micros >= expr(
        f"unix_micros(time) + {to_micros(timeout)}"
    )
    state = (
        when(expr("n_matches > 0"), "delivered")
        .when(is_overdue, "lost")
        .otherwise("pending")
    )
    return join_lookup(fetched, matches, join_keys).select(
        "request_id", "symbol", "n_matches", "first_sent", state.alias("state")
    )


def compute_consumer_lag(progress: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the head offset, consumer lag and change in committed offset at each commit."""
    commits = Series.by_time(_PARTITION_KEYS, "committed_at", DAY).neighbours(
        progress,
        reach=1,
        columns=lambda window: {
            "advance": col("end_offset") - lag("end_offset").over(window)
        },
        then_by=["batch_id"],
    )
    sent = messages.withColumnRenamed("msg_time", "committed_at")
    head_offset_agg = {"head_offset": ("max", "msg_offset + 1")}
    return as_of_join(
        commits, sent, _PARTITION_KEYS, "committed_at", head_offset_agg
    ).selectExpr(
        "batch_id",
        *_PARTITION_KEYS,
        "head_offset",
        "IF(head_offset < end_offset, 0, head_offset - end_offset) AS lag",
        "advance",
        "coalesce(advance < 0, false) AS rewound",
    )


def compute_message_latencies(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Add `latency`: microseconds until the first commit past the offset, or null if uncommitted."""
    commits = progress.groupBy(
        *_PARTITION_KEYS, expr("end_offset - 1 AS msg_offset")
    ).agg(F.min("committed_at").alias("committed_at"))
    merged = messages.select(*_PARTITION_KEYS, "msg_offset", "msg_time").unionByName(
        commits, allowMissingColumns=True
    )
    return (
        _OFFSET_DESC_SERIES.running(merged, {"landed_at": ("min", "committed_at")})
        .filter("msg_time IS NOT NULL")
        .withColumn("latency", expr("unix_micros(landed_at) - unix_micros(msg_time)"))
    )


def compute_hourly_latency(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Compute pending message counts and exact commit latency percentiles per topic and hour."""
    keys = ["topic", "hour_start"]
    latencies = materialize(
        compute_message_latencies(messages, progress).select(
            "topic", period_start("msg_time", HOUR).alias("hour_start"), "latency"
        ),
        "latencies",
    )
    totals = latencies.groupBy(*keys).agg(
        expr("count(*) AS n_messages"),
        expr("count_if(latency IS NULL) AS n_pending"),
        expr("max(latency) AS max"),
    )
    percentiles = exact_percentiles(
        latencies, keys, "latency", [50, 95], to_micros(SECOND)
    )
    seconds_exprs = (
        f"{name} / {to_micros(SECOND)} AS {name}_s" for name in ("p50", "p95", "max")
    )
    return totals.join(percentiles, keys, "left").selectExpr(
        *keys, "n_messages", "n_pending", *seconds_exprs
    )


def count_by_stage(**stages: DataFrame) -> DataFrame:
    """Count distinct valid polls per day in each of `stages`, and those missing from the next.

    Polls are keyed by symbol and timestamp truncated to the second, since that is the only
    identifying information preserved by every stage.
    """
    polls = (
        quotes.filter(isnull(defect()))
        .select("symbol", period_start("timestamp", SECOND).alias("second"))
        .withColumn("stage", lit(stage))
        for stage, quotes in stages.items()
    )
    return (
        reduce(DataFrame.union, polls)
        .groupBy("second", "symbol")
        .agg(*(expr(f"any(stage = '{stage}') AS {stage}") for stage in stages))
        .groupBy(utc_day("second").alias("day"))
        .agg(
            *(expr(f"count_if({stage}) AS n_{stage}") for stage in stages),
            *(
                expr(f"count_if({a} AND NOT {b}) AS n_not_{b}")
                for a, b in pairwise(stages)
            ),
        )
    )


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls per day that reached the topic, the landed table and the serving table."""
    snapshot = Snapshot(spark, data_dir)
    return count_by_stage(
        fetched=validate_responses(snapshot.responses()).withColumnRenamed(
            "fetched_at", "timestamp"
        ),
        published=parse_valid_quote_messages(snapshot.messages()),
        landed=snapshot.quotes(),
        served=snapshot.served(),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify fetched prices as delivered, lost or pending, with a one-minute publish timeout."""
    snapshot = Snapshot(spark, data_dir)
    return audit_deliveries(snapshot.responses(), snapshot.messages())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the head offset, consumer lag and any rewind at each commit of the landing job."""
    snapshot = Snapshot(spark, data_dir)
    return compute_consumer_lag(snapshot.progress(), snapshot.messages())


def landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report p50, p95 and maximum send-to-commit latency per topic and hour."""
    snapshot = Snapshot(spark, data_dir)
    return compute_hourly_latency(snapshot.messages(), snapshot.progress())
