"""The producer: query the quote service and publish each response as a quote or an error."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quotemill.functions.json_text import count_keys
from quotemill.operators.messages import MESSAGE_TEXT_EXPR, parse_messages
from quotemill.operators.responses import encode_records, to_records
from quotemill.schemas import QUOTE_FIELDS, RESPONSE_SCHEMA
from quotemill.sources.files import HadoopPath
from quotemill.sources.quote_service import QuoteService, replay_latest
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.topics import FolderTopic, KafkaTopic, Topic
from quotemill.workspace import create_temp_folder


def fetch(watchlist: DataFrame, service: QuoteService, path: str) -> DataFrame:
    """Request each watchlist symbol once, write the responses to `path` and read them back.

    Existing responses at `path` are reused, so a retried run sees the same prices.
    """
    spark = watchlist.sparkSession
    output_path = HadoopPath(spark, path)
    if not output_path.exists():
        output_path.create_parquet(service.ask(watchlist))
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def publish(responses: DataFrame, topic: Topic, delivery_id: str) -> None:
    """Publish one JSON message per response, keyed by symbol, under `delivery_id`."""
    topic.publish(encode_records(to_records(responses)), delivery_id)


def quote_fetch(spark: SparkSession, data_dir: str, parallelism: int = 8) -> DataFrame:
    """Fetch and store one response per watchlist symbol by replaying recorded responses.

    Symbols with no recorded response get status 404.
    """
    snapshot = Snapshot(spark, data_dir)
    service = QuoteService(replay_latest(snapshot.responses()), parallelism=parallelism)
    responses = fetch(
        snapshot.watchlist(), service, f"{create_temp_folder(spark, 'fetch')}/answers"
    )
    return responses.drop("request_id")


def kafka_sink(
    spark: SparkSession, data_dir: str, brokers: str = "", topic: str = FolderTopic.name
) -> DataFrame:
    """Publish all recorded responses and read back each sent message's key, value and timestamp.

    Messages go to `topic` on the Kafka `brokers`, or to a new `FolderTopic` if no brokers are set.
    """
    topic_cls, location = (
        (KafkaTopic, brokers)
        if brokers
        else (FolderTopic, create_temp_folder(spark, "topic"))
    )
    target = topic_cls(spark, location, topic)
    delivery_id = uuid4().hex
    publish(Snapshot(spark, data_dir).responses(), target, delivery_id)
    return target.sent(delivery_id)


def publish_quotes(
    spark: SparkSession, data_dir: str, brokers: str = "", topic: str = FolderTopic.name
) -> DataFrame:
    """Publish the recorded responses, then read the messages back from the topic and decode them.

    `n_keys` is 6 for a quote and 2 for an error record. The topic is chosen as in `kafka_sink`.
    """
    return parse_messages(
        kafka_sink(spark, data_dir, brokers, topic), number_type="DOUBLE"
    ).select(
        expr("string(msg_key) AS msg_key"),
        *QUOTE_FIELDS,
        "error",
        count_keys(MESSAGE_TEXT_EXPR).alias("n_keys"),
    )
