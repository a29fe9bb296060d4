"""Rewrite the topic to mask leaked access tokens or rekey messages by ticker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from quotemill.functions.text import count_tokens_in_bytes, mask_tokens_in_bytes
from quotemill.operators.messages import parse_valid_quote_messages
from quotemill.operators.numbering import with_row_numbers
from quotemill.schemas import (
    MESSAGE_SCHEMA,
    POSITION_FIELDS,
    POSITION_SCHEMA,
    SEND_ORDER_FIELDS,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.topics import DEFAULT_PARTITIONS, FolderTopic
from quotemill.workspace import create_temp_folder

SCRUBBED_SCHEMA = f"{MESSAGE_SCHEMA}, n_masked INT"
REKEYED_SCHEMA = f"{MESSAGE_SCHEMA}, seq BIGINT, origin STRUCT<{POSITION_SCHEMA}>"


def scrub_tokens(messages_df: DataFrame) -> DataFrame:
    """Mask access tokens in message values and record the count per message in `n_masked`."""
    masked_value = when(expr("n_masked > 0"), mask_tokens_in_bytes("msg_value"))
    counted_df = messages_df.withColumn("n_masked", count_tokens_in_bytes("msg_value"))
    return counted_df.withColumn("msg_value", masked_value.otherwise(col("msg_value")))


def rekey(messages_df: DataFrame, topic_name: str, partitions: int) -> DataFrame:
    """Rekey valid quotes for a new topic, with each symbol in one partition in timestamp order.

    Message values are unchanged. `origin` holds the source position and `seq` the sequence number
    within the symbol. The range-partitioned sort distributes large symbols and topic partitions
    across as many tasks as their size requires.
    """
    sorted_df = (
        parse_valid_quote_messages(messages_df)
        .selectExpr(
            *SEND_ORDER_FIELDS,
            "msg_time_type",
            "msg_value",
            "symbol",
            "timestamp",
            f"pmod(xxhash64(binary(symbol)), {partitions}) AS new_partition",
        )
        .orderBy("new_partition", "symbol", "timestamp", *SEND_ORDER_FIELDS)
    )
    return with_row_numbers(
        sorted_df, {"new_offset": "new_partition", "earlier": "symbol"}
    ).select(
        lit(topic_name).alias("topic"),
        expr("new_partition AS msg_partition"),
        expr("new_offset AS msg_offset"),
        "msg_time",
        "msg_time_type",
        expr("binary(symbol) AS msg_key"),
        "msg_value",
        expr("earlier + 1 AS seq"),
        struct(*POSITION_FIELDS).alias("origin"),
    )


def error_token_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a scrubbed copy of the topic and return the messages whose tokens were masked."""
    topic = FolderTopic(
        spark, create_temp_folder(spark, "scrubbed"), schema=SCRUBBED_SCHEMA
    )
    topic.deliver(scrub_tokens(Snapshot(spark, data_dir).messages()), "scrubbed")
    return (
        topic.read()
        .filter("n_masked > 0")
        .select(*POSITION_FIELDS, "n_masked", "msg_value")
    )


def topic_rekey(
    spark: SparkSession, data_dir: str, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Write a copy of the topic keyed by ticker and return each quote's old and new position."""
    topic = FolderTopic(
        spark,
        create_temp_folder(spark, "keyed"),
        "quotes-by-symbol",
        partitions,
        REKEYED_SCHEMA,
    )
    topic.deliver(
        rekey(Snapshot(spark, data_dir).messages(), topic.name, partitions), "rekeyed"
    )
    return topic.read().selectExpr(
        "origin.*",
        "string(msg_key) AS symbol",
        "seq",
        "int(msg_partition) AS new_partition",
        "msg_offset AS new_offset",
    )
