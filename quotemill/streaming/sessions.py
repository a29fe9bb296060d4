"""Sessionize each symbol's quotes by inactivity gap."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_date, when

from quotemill.functions.clock import CYCLE, DAY, to_micros, period_start, utc_day
from quotemill.operators.messages import parse_valid_quote_messages
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.tables import BatchId
from quotemill.sources.topics import Topic
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.replay import replay
from quotemill.streaming.run import StreamRun
from quotemill.workspace import cached

# `ended_on` is null while a session is open.
SESSION_SCHEMA = "symbol STRING, session_start TIMESTAMP, silent_since TIMESTAMP, n_quotes BIGINT, ended_on DATE"
DEFAULT_SESSION_GAP = 2 * CYCLE

_START = "unix_micros(session_start)"
_END = "unix_micros(silent_since)"


def track_sessions(
    topic: Topic, folder: str, run: StreamRun, silence: timedelta = DEFAULT_SESSION_GAP
) -> DataFrame:
    """Maintain a table of sessions per symbol and return those inactive for more than `silence`.

    Event time advances across all symbols, so a symbol that never sends again is still reported.
    Before any shuffle, a batch is pre-aggregated to one partial session per symbol and window of
    length `silence`; these are then merged with the open sessions. Producers set the timestamps,
    so no watermark is used: a late quote updates the closed session it belongs to.
    """
    table = VersionedTable(topic.spark, folder, SESSION_SCHEMA, partition_by="ended_on")

    def write_batch(quotes: DataFrame, batch_id: BatchId) -> None:
        with cached(_pieces(quotes, silence)) as partial_sessions:
            min_start, max_end = partial_sessions.selectExpr(
                f"min({_START})", f"max({_END})"
            ).first()
            if min_start is None:
                return
            (max_event_time,) = (
                table.read(partitions=[None]).selectExpr(f"max({_END})").first()
            )
            max_event_time = min_start if max_event_time is None else max_event_time
            late_df = partial_sessions.filter(f"{_START} < {max_event_time}")
            affected_days = (
                _find_affected_days(table, late_df, min_start, silence)
                if min_start < max_event_time
                else []
            )
            merge_sessions = partial(
                _merged, partial_sessions, max(max_event_time, max_end), silence
            )
            table.rewrite(merge_sessions, batch_id, partitions=[None, *affected_days])

    run.each_batch(
        parse_valid_quote_messages(run.read(topic)).select("symbol", "msg_time"),
        write_batch,
    )
    return table.read().filter("ended_on IS NOT NULL").drop("ended_on")


def _pieces(quotes: DataFrame, silence: timedelta) -> DataFrame:
    grouped_quotes = quotes.groupBy(
        "symbol", period_start("msg_time", silence).alias("span")
    )
    return grouped_quotes.agg(
        expr("min(msg_time) AS session_start"),
        expr("max(msg_time) AS silent_since"),
        expr("count(*) AS n_quotes"),
    ).drop("span")


def _find_affected_days(
    table: VersionedTable, late_df: DataFrame, min_start: int, silence: timedelta
) -> list:
    """Return the days with a closed session within `silence` of a late partial session.

    Partitions before the day of `min_start` minus `silence` are skipped.
    """
    gap_micros = to_micros(silence)
    candidate_days = table.partitions_where(
        unix_date("ended_on") >= (min_start - gap_micros) // to_micros(DAY)
    )
    combined_df = table.read(partitions=candidate_days).unionByName(
        late_df, allowMissingColumns=True
    )
    has_late = expr("any(ended_on IS NULL) OVER (PARTITION BY symbol, session)")
    sessionized_df = _assign_session_ids(combined_df, gap_micros).withColumn(
        "has_late", has_late
    )
    return table.partitions_of(
        sessionized_df.filter("has_late AND ended_on IS NOT NULL")
    )


def _merged(
    pieces: DataFrame, clock: int, silence: timedelta, stored: DataFrame
) -> DataFrame:
    has_ended = expr(f"{_END} < {clock - to_micros(silence)}")
    return (
        _assign_session_ids(
            pieces.unionByName(stored.drop("ended_on")), to_micros(silence)
        )
        .groupBy("symbol", "session")
        .agg(
            expr("min(session_start) AS session_start"),
            expr("max(silent_since) AS silent_since"),
            expr("sum(n_quotes) AS n_quotes"),
        )
        .withColumn("ended_on", when(has_ended, utc_day("silent_since")))
    )


def _assign_session_ids(pieces: DataFrame, gap_micros: int) -> DataFrame:
    """Assign session IDs per symbol, starting a new session after a gap above `gap_micros`."""
    window_spec = "PARTITION BY symbol ORDER BY session_start"
    previous_max_end = f"max({_END}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = pieces.withColumn(
        "begins", expr(f"{_START} - {gap_micros} > {previous_max_end}")
    )
    return flagged_df.withColumn(
        "session", expr(f"count_if(begins) OVER ({window_spec})")
    )


def feed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's closed sessions, using a ten-minute inactivity gap."""
    return replay(Snapshot(spark, data_dir), track_sessions)
