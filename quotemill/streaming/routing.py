"""Monitoring consumer that routes each message to exactly one of three outputs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quotemill.operators.messages import route_messages
from quotemill.schemas import (
    LANDED_SCHEMA,
    POSITION_FIELDS,
    POSITION_SCHEMA,
    QUOTE_FIELDS,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.topics import Topic
from quotemill.streaming.replay import replay
from quotemill.streaming.run import StreamRun

ROUTES = ("quote", "error", "malformed")
ROUTED_SCHEMA = (
    f"{POSITION_SCHEMA}, {LANDED_SCHEMA}, error STRING, msg_value BINARY, route STRING"
)


def route(topic: Topic, folder: str, run: StreamRun) -> DataFrame:
    """Write quotes, errors and malformed messages to separate partitions of `folder`.

    Errors and malformed messages keep their raw bytes. The three outputs share one pass over
    the topic and one commit, so they always reflect the same consumed offsets.
    """
    run.require_own_output(topic.spark, folder)
    routed_df = route_messages(run.read(topic)).select(
        *POSITION_FIELDS,
        *QUOTE_FIELDS,
        "error",
        expr("IF(route = 'quote', NULL, msg_value) AS msg_value"),
        "route",
    )
    run.write(
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", folder)
    )
    return reduce(
        DataFrame.union, (read_route(topic.spark, folder, name) for name in ROUTES)
    )


def read_route(spark: SparkSession, folder: str, route_name: str) -> DataFrame:
    """Read the committed messages for one route; partition pruning skips the other routes."""
    return (
        spark.read.schema(ROUTED_SCHEMA)
        .parquet(folder)
        .filter(col("route") == route_name)
    )


def error_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's route (quote, error or malformed), read from the three outputs."""
    return replay(Snapshot(spark, data_dir), route).select(
        *POSITION_FIELDS, "route", "symbol", "error"
    )
