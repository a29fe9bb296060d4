"""Price alerts, deduplicated by ticker, day and direction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from quotemill.functions.numbers import is_valid_price
from quotemill.operators.messages import parse_valid_quote_messages
from quotemill.operators.quotes import enrich_quotes
from quotemill.schemas import SEND_ORDER_FIELDS
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.tables import BatchId
from quotemill.sources.topics import Topic
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.replay import replay
from quotemill.streaming.run import StreamRun
from quotemill.workspace import cached

ALERT_SCHEMA = (
    "symbol STRING, day DATE, side STRING, alerted_at TIMESTAMP, price FLOAT, change_pct DOUBLE, "
    "month DATE"
)
_ALERT_KEY = ["symbol", "day", "side"]


def raise_alerts(
    topic: Topic, folder: str, run: StreamRun, threshold_pct: float = 1.0
) -> DataFrame:
    """Record the first move of at least `threshold_pct` from the open per ticker, day and side.

    Late quotes count toward their event date however old they are, so deduplication state can
    never expire. Batches are anti-joined against the alert table to avoid unbounded stream state.
    """
    alert_table = VersionedTable(
        topic.spark, folder, ALERT_SCHEMA, partition_by="month"
    )
    breaches = (
        enrich_quotes(
            parse_valid_quote_messages(run.read(topic)).filter(is_valid_price("open"))
        )
        .filter(F.abs("change_pct") >= threshold_pct)
        .withColumn("side", expr("IF(change_pct >= 0, 'up', 'down')"))
        .select(
            *_ALERT_KEY,
            struct(*SEND_ORDER_FIELDS, "price", "change_pct").alias("message"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        candidates = (
            batch_df.groupBy(*_ALERT_KEY)
            .agg(F.min("message").alias("message"))
            .selectExpr(
                *_ALERT_KEY,
                "message.msg_time AS alerted_at",
                "message.price",
                "message.change_pct",
                "trunc(day, 'month') AS month",
            )
        )
        with cached(candidates):
            existing_alerts = alert_table.read(
                partitions=alert_table.partitions_of(candidates)
            )
            alert_table.append(
                candidates.join(existing_alerts, _ALERT_KEY, "left_anti"), batch_id
            )

    run.each_batch(breaches, write_batch)
    return alert_table.read().drop("month")


def price_alerts_stream(
    spark: SparkSession, data_dir: str, threshold_pct: float = 1.0
) -> DataFrame:
    """Replay a snapshot and return the first threshold breach per ticker, day and direction."""
    return replay(Snapshot(spark, data_dir), raise_alerts, threshold_pct=threshold_pct)
