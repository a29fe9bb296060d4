"""Ingest a topic with missing offsets and report the gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lag, lead

from quotemill.operators.messages import parse_messages
from quotemill.operators.series import Series
from quotemill.schemas import (
    LANDED_SCHEMA,
    POSITION_SCHEMA,
    QUOTE_FIELDS,
    SEND_ORDER_FIELDS,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.tables import BatchId
from quotemill.sources.topics import ReadOptions, Topic
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.replay import replay
from quotemill.streaming.run import StreamRun

TRACED_SCHEMA = f"msg_time TIMESTAMP, {POSITION_SCHEMA}, {LANDED_SCHEMA}"
LOSS_REPORT_SCHEMA = (
    "topic STRING, msg_partition BIGINT, first_missing BIGINT, last_missing BIGINT, "
    "n_missing BIGINT, time_before TIMESTAMP, time_after TIMESTAMP"
)
_RANGE_BOUNDARY_SCHEMA = (
    f"msg_time TIMESTAMP, {POSITION_SCHEMA}, begins BOOLEAN, ends BOOLEAN, next_offset BIGINT, "
    "next_time TIMESTAMP"
)
_OFFSET_SERIES = Series(["topic", "msg_partition"], "msg_offset", slice_width=2**16)


class DataLossError(RuntimeError):
    """Raised when offsets are missing and `fail_on_data_loss` is enabled."""


def land_and_report_loss(topic: Topic, folder: str, run: StreamRun) -> DataFrame:
    """Write all available messages to `folder`/landed and the offset gaps to `folder`/report.

    The state holds only the boundaries of contiguous offset ranges, so the cost of a batch is
    independent of the landed table's size, and a late offset shrinks or closes its gap.
    With `fail_on_data_loss`, a gap raises `DataLossError` as soon as the stream has caught up with
    the topic, since only then is it certain that no pending message fills it.
    """
    landed_table = VersionedTable(topic.spark, f"{folder}/landed", TRACED_SCHEMA)
    boundary_table = VersionedTable(
        topic.spark, f"{folder}/edges", _RANGE_BOUNDARY_SCHEMA
    )
    report_table = VersionedTable(topic.spark, f"{folder}/report", LOSS_REPORT_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        landed_table.append(batch_df, batch_id)
        boundary_table.rewrite(
            lambda df: _merge_range_boundaries(df, landed_table.last_added()), batch_id
        )
        report_table.rewrite(
            lambda _: _find_offset_gaps(boundary_table.read()), batch_id
        )

    def fail_on_gaps() -> None:
        if (
            gap := report_table.read()
            .orderBy("topic", "msg_partition", "first_missing")
            .first()
        ):
            raise DataLossError(
                f"Offsets {gap.first_missing} to {gap.last_missing} are missing from partition "
                f"{gap.msg_partition} of {gap.topic}"
            )

    parsed_df = parse_messages(run.read(topic)).select(
        *SEND_ORDER_FIELDS, *QUOTE_FIELDS
    )
    run.each_batch(
        parsed_df, write_batch, fail_on_gaps if run.reading.fail_on_data_loss else None
    )
    return report_table.read()


def _merge_range_boundaries(boundaries: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `messages` as single-offset ranges and drop the boundaries between adjacent ranges."""
    new_ranges = messages.selectExpr(
        *SEND_ORDER_FIELDS, "true AS begins", "true AS ends"
    )
    neighbours_df = _OFFSET_SERIES.neighbours(
        new_ranges.unionByName(boundaries.select(*new_ranges.columns)),
        reach=1,
        columns=lambda window: {
            "previous_offset": lag("msg_offset").over(window),
            "next_offset": lead("msg_offset").over(window),
            "next_time": lead("msg_time").over(window),
        },
    )
    return neighbours_df.withColumns(
        {
            "begins": expr("begins AND NOT previous_offset <=> msg_offset - 1"),
            "ends": expr("ends AND NOT next_offset <=> msg_offset + 1"),
        }
    ).filter("begins OR ends")


def _find_offset_gaps(boundaries: DataFrame) -> DataFrame:
    return boundaries.filter("ends AND next_offset > msg_offset").selectExpr(
        "topic",
        "msg_partition",
        "msg_offset + 1 AS first_missing",
        "next_offset - 1 AS last_missing",
        "next_offset - msg_offset - 1 AS n_missing",
        "msg_time AS time_before",
        "next_time AS time_after",
    )


def data_loss_policy(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the offset ranges missing at ingestion, with the message times before and after each.

    With `strict`, the first missing range fails the job instead.
    """
    read_options = ReadOptions(fail_on_data_loss=strict)
    return replay(Snapshot(spark, data_dir), land_and_report_loss, read_options)
