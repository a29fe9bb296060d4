"""Streaming price bars, each appended once when its window closes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window, window_time

from quotemill.functions.clock import CYCLE, to_interval_string, to_micros
from quotemill.operators.bars import bar_aggregates
from quotemill.operators.messages import parse_valid_quote_messages
from quotemill.schemas import BAR_FIELDS, PRICE_FIELDS, QUOTE_FIELDS
from quotemill.session import stateful_stream_settings
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.topics import Topic
from quotemill.streaming.replay import replay
from quotemill.streaming.run import StreamRun

DEFAULT_WATERMARK_DELAY = 2 * CYCLE

# Use RocksDB: the state holds every distinct quote in a batch, too many for the heap after an outage.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def filter_on_time_quotes(messages: DataFrame, patience: timedelta) -> DataFrame:
    """Return valid quotes sent within the watermark delay `patience` of their event time.

    Future-dated quotes are also dropped, since one skewed clock would close every window early.
    """
    delay = "unix_micros(msg_time) - unix_micros(timestamp)"
    on_time_df = parse_valid_quote_messages(messages).filter(
        f"{delay} >= 0 AND {delay} < {to_micros(patience)}"
    )
    return on_time_df.select(*QUOTE_FIELDS).withWatermark(
        "timestamp", to_interval_string(patience)
    )


def build_finalized_bars(
    messages: DataFrame,
    period: timedelta = CYCLE,
    patience: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate deduplicated on-time quotes into bars, evicting a window's state when it closes.

    Deduplication uses an aggregation, which unlike `dropDuplicates` combines duplicates before the
    shuffle. In shuffle data and state, a window is keyed by its last instant only, and a quote's
    time is stored as an offset from the window start.
    """
    deduplicated_df = (
        filter_on_time_quotes(messages, patience)
        .withColumn("window", window("timestamp", to_interval_string(period)))
        .select(
            "symbol",
            window_time("window").alias("last_instant"),
            expr("unix_micros(timestamp) - unix_micros(window.start) AS elapsed"),
            *PRICE_FIELDS,
        )
        .groupBy("symbol", "last_instant", "elapsed", *PRICE_FIELDS)
        .count()
    )
    window_start = (
        f"timestamp_micros(unix_micros(last_instant) + 1 - {to_micros(period)})"
    )
    return (
        deduplicated_df.groupBy("symbol", "last_instant")
        .agg(*bar_aggregates(deduplicated_df, "elapsed", period))
        .select("symbol", expr(f"{window_start} AS period_start"), *BAR_FIELDS)
    )


def stream_bars(
    topic: Topic,
    folder: str,
    run: StreamRun,
    period: timedelta = CYCLE,
    patience: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Append the topic's finalized bars to `folder`."""
    with stateful_stream_settings(topic.spark, _ROCKSDB_STATE_SETTINGS):
        return run.append_to(
            folder, build_finalized_bars(run.read(topic), period, patience)
        )


def quote_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute bars a live chart would have received by the end of the topic.

    A bar is emitted once a quote ten minutes past its window end has been seen.
    """
    bars = replay(Snapshot(spark, data_dir), stream_bars)
    return bars.withColumnRenamed("period_start", "window_start")
