"""Inspect the parsed stream through per-batch console output and a queryable preview."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from quotemill.operators.messages import parse_messages
from quotemill.schemas import (
    MESSAGE_SCHEMA,
    POSITION_FIELDS,
    QUOTE_FIELDS,
    SEND_ORDER_FIELDS,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.tables import BatchId
from quotemill.sources.topics import Topic
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.replay import replay
from quotemill.streaming.run import StreamRun
from quotemill.workspace import cached


def watch(
    topic: Topic,
    folder: str,
    run: StreamRun,
    size: int = 20,
    view: str = "quote_preview",
) -> DataFrame:
    """Print each batch's latest `size` messages and expose the latest overall as temp view `view`.

    Spark's console and memory sinks collect whole batches on the driver. Here each task keeps
    only its local top N, and only the global top N are parsed.
    """
    preview = VersionedTable(topic.spark, folder, MESSAGE_SCHEMA)
    latest_first = [desc(name) for name in SEND_ORDER_FIELDS]
    rank = row_number().over(Window.orderBy(*latest_first)).alias("rank")

    def get_latest_messages(messages: DataFrame) -> DataFrame:
        return messages.orderBy(*latest_first).limit(size)

    def parse_and_rank(messages: DataFrame) -> DataFrame:
        return parse_messages(messages).select(rank, *POSITION_FIELDS, *QUOTE_FIELDS)

    def preview_batch(messages: DataFrame, batch_id: BatchId) -> None:
        with cached(get_latest_messages(messages)) as latest_df:
            parse_and_rank(latest_df).show(size)
            preview.rewrite(
                lambda df: get_latest_messages(df.unionByName(latest_df)), batch_id
            )
        parse_and_rank(preview.read()).createOrReplaceTempView(view)

    parse_and_rank(preview.read()).createOrReplaceTempView(view)
    run.each_batch(run.read(topic), preview_batch)
    return topic.spark.table(view)


def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the final preview: the latest 20 messages, ranked."""
    return replay(Snapshot(spark, data_dir), watch)
