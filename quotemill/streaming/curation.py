"""Streaming jobs that maintain curated tables: deduplicated quotes and the latest per ticker."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, when

from quotemill.functions.clock import utc_day
from quotemill.operators.messages import (
    is_error,
    parse_messages,
    parse_valid_quote_messages,
)
from quotemill.operators.overlap import find_new_quotes
from quotemill.operators.quotes import (
    defect,
    enrich_quotes,
    get_latest_quotes,
    with_parsed_timestamp,
)
from quotemill.schemas import (
    POSITION_SCHEMA,
    QUOTE_FIELDS,
    QUOTE_SCHEMA,
    SEND_ORDER_FIELDS,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.tables import BatchId
from quotemill.sources.topics import Topic
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.replay import replay
from quotemill.streaming.run import StreamRun
from quotemill.workspace import cached

CURATED_SCHEMA = (
    f"{QUOTE_SCHEMA}, day DATE, change DOUBLE, change_pct DOUBLE, day_range DOUBLE"
)
QUARANTINE_SCHEMA = (
    f"{POSITION_SCHEMA}, msg_time TIMESTAMP, msg_value BINARY, reason STRING"
)
LATEST_QUOTE_SCHEMA = f"{QUOTE_SCHEMA}, source STRING"


def refine(topic: Topic, folder: str, run: StreamRun) -> DataFrame:
    """Append new valid quotes, enriched, to `folder`/curated and rejects to `folder`/quarantine.

    Duplicates can arrive months late, beyond any practical watermark. Each batch is instead
    deduplicated against the curated table, reading only the day partitions present in the batch.
    """
    curated = VersionedTable(
        topic.spark, f"{folder}/curated", CURATED_SCHEMA, partition_by="day"
    )
    quarantine = VersionedTable(topic.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            quotes = batch_df.filter("reason IS NULL")
            days = curated.partitions_of(quotes.withColumn("day", utc_day("timestamp")))
            curated.append(
                enrich_quotes(find_new_quotes(quotes, curated.read(partitions=days))),
                batch_id,
            )
            quarantine.append(batch_df.filter("reason IS NOT NULL"), batch_id)

    run.each_batch(_with_rejection_reason(run.read(topic)), write_batch)
    return curated.read()


def _with_rejection_reason(messages: DataFrame) -> DataFrame:
    reason = (
        when(isnull("defect"), None)
        .when(is_error(), "error")
        .when(expr("NOT well_formed"), "malformed")
        .otherwise(expr("defect"))
    )
    return (
        with_parsed_timestamp(parse_messages(messages))
        .withColumn("defect", defect())
        .select(
            *SEND_ORDER_FIELDS,
            *QUOTE_FIELDS,
            reason.alias("reason"),
            expr("IF(defect IS NULL, NULL, msg_value) AS msg_value"),
        )
    )


def track_current(
    topic: Topic, folder: str, run: StreamRun, landed_quotes: DataFrame | None = None
) -> DataFrame:
    """Maintain a table of the latest quote per symbol; late data never overwrites a newer quote.

    A new table is first backfilled from the valid `landed_quotes`, if given.
    """
    table = VersionedTable(topic.spark, folder, LATEST_QUOTE_SCHEMA)
    if landed_quotes is not None and not table.versions():
        table.rewrite(partial(_upsert_latest_quotes, landed_quotes, "landed"))
    run.each_batch(
        parse_valid_quote_messages(run.read(topic)).select(*QUOTE_FIELDS),
        lambda quotes, batch_id: table.rewrite(
            partial(_upsert_latest_quotes, quotes, "topic"), batch_id
        ),
    )
    return table.read()


def _upsert_latest_quotes(
    quotes: DataFrame, source: str, stored: DataFrame
) -> DataFrame:
    """Upsert `quotes` into `stored` by symbol, replacing a row only with a strictly newer quote."""
    incoming = quotes.selectExpr(
        *QUOTE_FIELDS, f"'{source}' AS source", "false AS stored"
    )
    candidates = stored.withColumn("stored", lit(True)).unionByName(incoming)
    return get_latest_quotes(candidates, ["symbol"], then_by=["stored", "source"])


def refine_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a snapshot and return the curated table of valid, deduplicated, enriched quotes."""
    return replay(Snapshot(spark, data_dir), refine)


def latest_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote per ticker; `source` indicates whether it was landed or streamed."""
    snapshot = Snapshot(spark, data_dir)
    return replay(snapshot, track_current, landed_quotes=snapshot.quotes())
