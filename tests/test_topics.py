"""Tests for FolderTopic publishing and for how KafkaTopic uses the Kafka connector."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from unittest.mock import Mock, call

import pytest

from quotemill.plans.ingest.producer import kafka_sink, publish
from quotemill.plans.ingest.stages import json_encode
from quotemill.schemas import MESSAGE_SCHEMA, PROGRESS_SCHEMA
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    ReadOptions,
    get_committed_offsets,
    from_kafka_columns,
    to_kafka_columns,
    deduplicate_resends,
)
from quotemill.streaming.run import StreamRun
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql

NOON = datetime(2025, 1, 20, 12)
OUTGOING_SCHEMA = (
    "msg_key BINARY, msg_value BINARY, msg_time TIMESTAMP, request_id BIGINT"
)


def assert_valid_keyed_log(messages, n_messages: int) -> None:
    rows = collect_sorted_rows(
        messages.select("msg_partition", "msg_offset", "msg_key")
    )
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for partition, offset, key in rows:
        offsets_by_partition[partition].append(offset)
        partitions_by_key[key].add(partition)
    assert len(rows) == n_messages
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(
        len(partitions) == 1
        for key, partitions in partitions_by_key.items()
        if key is not None
    )


def test_publish_assigns_partition_and_offset_to_every_response(
    spark, sample_dir, tmp_path
):
    n_responses = len(run_sql(sample_dir, "SELECT 1 FROM api_responses"))
    topic = FolderTopic(spark, str(tmp_path))
    publish(Snapshot(spark, sample_dir).responses().repartition(5), topic, "recorded")
    assert_valid_keyed_log(topic.read(), n_responses)


def test_kafka_sink_returns_published_messages(spark, awkward_dir):
    encoded = json_encode(spark, awkward_dir).drop("request_id")
    assert_rows_equal(
        kafka_sink(spark, awkward_dir).drop("msg_time"), collect_sorted_rows(encoded)
    )


def test_publish_does_not_read_topic_or_leave_offset_gaps_after_failure(
    spark, frame, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path))
    messages = frame(OUTGOING_SCHEMA, [(b"A", b"v", NOON)] * 2)
    topic.publish(messages, "first")
    with monkeypatch.context() as read_patch:
        read_patch.setattr(FolderTopic, "read", None)
        with monkeypatch.context() as deliver_patch, pytest.raises(OSError):
            deliver_patch.setattr(FolderTopic, "deliver", Mock(side_effect=OSError))
            topic.publish(messages, "failed")
        topic.publish(messages, "second")
    assert_valid_keyed_log(topic.read(), 4)


def test_publish_keeps_offsets_contiguous_and_skips_duplicate_delivery(
    spark, frame, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    keys = [b"A", b"B", b"C", b"D", None] * 6
    messages = frame(
        OUTGOING_SCHEMA, [(key, bytes([i]), NOON) for i, key in enumerate(keys)]
    )
    for delivery_id in "first", "second", "first":
        topic.publish(messages, delivery_id)
    assert_valid_keyed_log(topic.read(), 2 * len(keys))


def test_committed_offset_is_latest_not_highest(frame):
    commits = [(1, "t", 0, 900, NOON), (2, "t", 0, 15, NOON), (1, "t", 1, 7, NOON)]
    assert get_committed_offsets(frame(PROGRESS_SCHEMA, commits)) == {
        "t": {0: 15, 1: 7}
    }


def test_kafka_reads_from_earliest_and_tolerates_data_loss_by_default(spark):
    topic = KafkaTopic(spark, "broker:9092", "quotes", {"minPartitions": "64"})
    assert topic.stream_options(ReadOptions()) == {
        "kafka.bootstrap.servers": "broker:9092",
        "minPartitions": "64",
        "maxRecordsPerPartition": "1000000",
        "subscribe": "quotes",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    strict_options = topic.stream_options(
        ReadOptions({"quotes": {0: 15}}, True, batch_limit=1000)
    )
    assert json.loads(strict_options["startingOffsets"]) == {"quotes": {"0": 15}}
    assert (
        strict_options["failOnDataLoss"],
        strict_options["maxOffsetsPerTrigger"],
    ) == ("true", "1000")


def test_kafka_publish_writes_keys_values_and_headers(spark, frame, monkeypatch):
    messages = frame(OUTGOING_SCHEMA, [(b"k", b"v", NOON, 7)])
    writer = Mock()
    written_dfs = []
    spy = property(lambda df: written_dfs.append(df) or writer)
    monkeypatch.setattr(type(messages), "write", spy)
    KafkaTopic(spark, "broker:9092", "quotes").publish(messages, "first")

    record_id = b"7:6B:1737374400000000"
    headers = [
        {"key": "delivery", "value": b"first"},
        {"key": "record", "value": record_id},
    ]
    assert written_dfs[0].toArrow().to_pylist() == [
        {"key": b"k", "value": b"v", "headers": headers}
    ]
    options = {"kafka.bootstrap.servers": "broker:9092", "topic": "quotes"}
    assert (
        writer.mock_calls == call.format("kafka").options(**options).save().call_list()
    )


def test_resent_kafka_delivery_is_deduplicated(spark, frame, tmp_path):
    same_value_messages = frame(
        OUTGOING_SCHEMA, [(b"A", b"v", NOON, 1), (b"A", b"v", NOON, 2), (b"B", b"v")]
    )
    log_path = str(tmp_path / "log")
    run = StreamRun(str(tmp_path / "progress"))

    def send_and_read(offset: int, records) -> int:
        position_exprs = (
            "'quotes' AS topic",
            f"{offset} + monotonically_increasing_id() AS offset",
        )
        records = records.selectExpr("*", "0 AS partition", *position_exprs)
        records.write.parquet(log_path, mode="append")
        stream = deduplicate_resends(
            spark.readStream.load(log_path, schema=records.schema), timedelta(1)
        )
        return run.append_to(str(tmp_path / "read"), stream).count()

    first_batch = to_kafka_columns(same_value_messages, "cycle-1")
    assert send_and_read(0, first_batch.limit(2)) == 2
    assert send_and_read(10, first_batch.union(first_batch)) == 3
    headerless_records = first_batch.selectExpr(
        "key", "value", "IF(false, headers, NULL) AS headers"
    )
    assert (
        send_and_read(
            20,
            to_kafka_columns(same_value_messages, "cycle-2").union(headerless_records),
        )
        == 9
    )
    read_options = ReadOptions(retry_horizon=timedelta(1))
    assert KafkaTopic(spark, "broker:9092", "quotes").stream_options(read_options)[
        "includeHeaders"
    ]


def test_kafka_records_are_mapped_to_message_schema(frame):
    records = frame(
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT",
        [(b"k", b"v", "quotes", 2, 7, NOON, 0)],
    )
    expected = frame(MESSAGE_SCHEMA, [("quotes", 2, 7, NOON, 0, b"k", b"v")])
    assert from_kafka_columns(records).toArrow() == expected.toArrow()


def test_unknown_starting_offset_is_rejected():
    with pytest.raises(ValueError, match="newest"):
        ReadOptions("newest")
