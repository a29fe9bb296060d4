"""Streaming jobs that detect error bursts and track recovery from each error."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, lit, window

from quotemill.functions.clock import CYCLE, to_interval_string, to_micros, utc_day
from quotemill.operators.messages import is_error, parse_messages
from quotemill.operators.quotes import defect, with_parsed_timestamp
from quotemill.operators.series import as_of_join
from quotemill.schemas import POSITION_FIELDS, POSITION_SCHEMA, SEND_ORDER_FIELDS
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.tables import BatchId
from quotemill.sources.topics import Topic
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.replay import replay
from quotemill.streaming.run import StreamRun
from quotemill.workspace import cached

ERROR_WINDOW_SCHEMA = (
    "window_start TIMESTAMP, n_messages BIGINT, n_errors BIGINT, error_share DOUBLE, "
    "incident BOOLEAN, day DATE"
)
_RECOVERY_LOG_SCHEMA = (
    f"{POSITION_SCHEMA}, symbol STRING, msg_time TIMESTAMP, recovered_at TIMESTAMP, "
    "is_error BOOLEAN, is_quote BOOLEAN, state STRING"
)


def count_errors_by_window(
    messages: DataFrame,
    window_duration: timedelta = 3 * CYCLE,
    slide_duration: timedelta = CYCLE,
) -> DataFrame:
    """Count messages and errors per sliding window; `day` is the window's start date."""
    return (
        messages.select("msg_time", is_error().alias("is_error"))
        .groupBy(
            window(
                "msg_time",
                to_interval_string(window_duration),
                to_interval_string(slide_duration),
            )
        )
        .agg(count("*").alias("n_messages"), count_if("is_error").alias("n_errors"))
        .selectExpr("window.start AS window_start", "n_messages", "n_errors")
        .withColumn("day", utc_day("window_start"))
    )


def watch_error_bursts(
    topic: Topic,
    folder: str,
    run: StreamRun,
    min_errors: int = 3,
    min_share: float = 0.25,
) -> DataFrame:
    """Maintain windowed error counts, flagging windows that meet both thresholds as incidents.

    The table, partitioned by day, is the only state. Each batch merges its counts into the
    affected partitions, so all late messages are counted and batch cost does not grow with history.
    """
    table = VersionedTable(topic.spark, folder, ERROR_WINDOW_SCHEMA, partition_by="day")
    is_incident = f"n_errors >= {min_errors} AND n_errors >= {min_share} * n_messages"

    def merge_counts(new: DataFrame, existing: DataFrame) -> DataFrame:
        return (
            new.unionByName(existing.select(*new.columns))
            .groupBy("day", "window_start")
            .agg(
                F.sum("n_messages").alias("n_messages"),
                F.sum("n_errors").alias("n_errors"),
            )
            .selectExpr(
                "*",
                "n_errors / n_messages AS error_share",
                f"{is_incident} AS incident",
            )
        )

    def write_batch(messages: DataFrame, batch_id: BatchId) -> None:
        with cached(count_errors_by_window(messages)) as counts:
            table.rewrite(
                partial(merge_counts, counts), batch_id, table.partitions_of(counts)
            )

    run.each_batch(run.read(topic).select("msg_time", "msg_value"), write_batch)
    return table.read().drop("day")


def track_recoveries(
    topic: Topic,
    folder: str,
    run: StreamRun,
    within: timedelta = 2 * CYCLE,
    lateness: timedelta = 2 * CYCLE,
) -> DataFrame:
    """Match each error to its symbol's next valid quote, if that is at most `within` later.

    A stream-stream join would match every error with every quote in its range, which is
    quadratic for a high-volume symbol. Instead, an as-of join runs over each batch plus the recent
    messages buffered in the log's `open` partition. An error becomes `settled` once no message
    up to `lateness` behind the latest one could change its result.
    """
    log = VersionedTable(
        topic.spark, folder, _RECOVERY_LOG_SCHEMA, partition_by="state"
    )

    def write_batch(events: DataFrame, batch_id: BatchId) -> None:
        with cached(events):
            latest_micros = events.selectExpr("unix_micros(max(msg_time))").first()[0]
            if latest_micros is not None:
                horizon = latest_micros - to_micros(within + lateness)
                log.rewrite(
                    partial(_match_errors_to_recoveries, events, within, horizon),
                    batch_id,
                    partitions=["open"],
                )

    run.each_batch(_extract_errors_and_quotes(run.read(topic)), write_batch)
    errors = log.read().filter("is_error")
    return errors.selectExpr(
        *POSITION_FIELDS, "symbol", "msg_time AS failed_at", "recovered_at"
    )


def _extract_errors_and_quotes(messages: DataFrame) -> DataFrame:
    """Return errors and valid quotes. A valid quote with an `error` key is flagged as both."""
    parsed_df = with_parsed_timestamp(
        parse_messages(messages).filter("symbol IS NOT NULL")
    )
    flag_columns = {"is_error": is_error(), "is_quote": isnull(defect())}
    events = parsed_df.withColumns(flag_columns).filter("is_quote OR is_error")
    return events.select(*SEND_ORDER_FIELDS, "symbol", *flag_columns)


def _match_errors_to_recoveries(
    new: DataFrame, within: timedelta, horizon: int, waiting: DataFrame
) -> DataFrame:
    """Return all errors with recovery times, plus quotes since `horizon` (epoch microseconds)."""
    events = new.unionByName(waiting.select(*new.columns))
    quotes = events.filter("is_quote").select("symbol", "msg_time")
    next_quote_agg = {"next_quote": ("min", "msg_time")}
    errors = as_of_join(
        events.filter("is_error"),
        quotes,
        ["symbol"],
        "msg_time",
        next_quote_agg,
        ahead=True,
    )
    is_recovered = (
        f"unix_micros(next_quote) - unix_micros(msg_time) <= {to_micros(within)}"
    )
    is_open = f"unix_micros(msg_time) >= {horizon}"
    open_quotes = quotes.filter(is_open).distinct().withColumn("is_quote", lit(True))
    return (
        errors.withColumn("recovered_at", expr(f"IF({is_recovered}, next_quote, NULL)"))
        .unionByName(open_quotes, allowMissingColumns=True)
        .withColumn("state", expr(f"IF({is_open}, 'open', 'settled')"))
    )


def error_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and errors in 15-minute windows that slide every five minutes.

    A window is flagged as an incident if it has at least three errors and a 25% error rate or more.
    """
    return replay(Snapshot(spark, data_dir), watch_error_bursts)


def error_recovery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error with the time of its symbol's next valid quote, if within ten minutes."""
    return replay(Snapshot(spark, data_dir), track_recoveries)
