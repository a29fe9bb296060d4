"""Message topics backed by Kafka, or by a Parquet directory when no broker is available.

Both implementations return the same seven columns, so jobs can use them interchangeably.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
    try_element_at,
    unix_micros,
)

from quotemill.functions.clock import to_interval_string
from quotemill.schemas import MESSAGE_SCHEMA
from quotemill.sources.files import HadoopPath, SequentialLog
from quotemill.workspace import cached

DEFAULT_PARTITIONS = 3

# A Kafka partition with a larger backlog, e.g. from a hot key, is split across parallel tasks.
_MESSAGES_PER_TASK = 1_000_000

_PRODUCER_FIELDS = ("msg_key", "msg_value", "msg_time")

# Topic -> partition -> the next offset to read.
Offsets = Mapping[str, Mapping[int, int]]


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a topic as a stream.

    `start` applies only when there is no checkpoint; for Kafka, explicit offsets must cover every
    partition. `fail_on_data_loss` fails the stream if messages are deleted before they are read.
    `batch_limit` caps the number of messages per micro-batch. If `retry_horizon` is set, messages
    resent by a retried delivery within that window are deduplicated.
    """

    start: Literal["earliest", "latest"] | Offsets = "earliest"
    fail_on_data_loss: bool = False
    batch_limit: int | None = None
    retry_horizon: timedelta | None = None

    def __post_init__(self):
        if isinstance(self.start, str) and self.start not in ("earliest", "latest"):
            raise ValueError(f"Unknown start position {self.start!r}")


class Topic(Protocol):
    """A message log that supports publishing, batch reads and streaming reads."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self, checkpoint: str, options: ReadOptions) -> DataFrame:
        """Return a message stream for the consumer whose checkpoint location is `checkpoint`."""

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish rows of `msg_key`, `msg_value` and `msg_time` under `delivery_id`.

        Within a delivery, `request_id`, key and time together uniquely identify a message.
        """

    def sent(self, delivery_id: str) -> DataFrame:
        """Read the key, value and time of each message published under `delivery_id`."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which `options` are passed through."""

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self._subscription)
        return from_kafka_columns(reader.load())

    def stream(self, checkpoint: str, options: ReadOptions) -> DataFrame:
        records = self.spark.readStream.load(
            format="kafka", **self.stream_options(options)
        )
        if options.retry_horizon:
            records = deduplicate_resends(records, options.retry_horizon)
        return from_kafka_columns(records)

    def stream_options(self, options: ReadOptions) -> dict[str, str]:
        """Convert `options` to Kafka connector options."""
        start = options.start
        limit = (
            {"maxOffsetsPerTrigger": str(options.batch_limit)}
            if options.batch_limit
            else {}
        )
        headers = {"includeHeaders": "true"} if options.retry_horizon else {}
        return {
            **self._subscription,
            "startingOffsets": start if isinstance(start, str) else json.dumps(start),
            "failOnDataLoss": str(options.fail_on_data_loss).lower(),
            **limit,
            **headers,
        }

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish at least once, with headers that let consumers deduplicate retries."""
        writer = to_kafka_columns(messages, delivery_id).write.format("kafka")
        writer.options(**self._connection, topic=self.name).save()

    def sent(self, delivery_id: str) -> DataFrame:
        records = self.spark.read.load(
            format="kafka", includeHeaders=True, **self._subscription
        )
        delivered = records.filter(_get_header("delivery") == delivery_id).withColumn(
            "id", _get_header("record")
        )
        return from_kafka_columns(delivered.dropDuplicates(["id"])).select(
            *_PRODUCER_FIELDS
        )

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}

    @property
    def _subscription(self) -> dict[str, str]:
        read_options = {
            "subscribe": self.name,
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        return read_options | self._connection


def to_kafka_columns(messages: DataFrame, delivery_id: str) -> DataFrame:
    """Build Kafka records with `delivery` and `record` headers that are stable across retries."""
    record_id = concat_ws(":", "request_id", F.hex("msg_key"), unix_micros("msg_time"))
    headers = (
        struct(lit(name).alias("key"), value.cast("binary").alias("value"))
        for name, value in {"delivery": lit(delivery_id), "record": record_id}.items()
    )
    with_headers = messages.withColumn("headers", array(*headers))
    return with_headers.selectExpr("msg_key AS key", "msg_value AS value", "headers")


def deduplicate_resends(records: DataFrame, watermark_delay: timedelta) -> DataFrame:
    """Deduplicate a Kafka stream by its `delivery` and `record` headers within `watermark_delay`.

    The watermark uses processing time, so no record is dropped as late. Records without these
    headers are always kept.
    """
    message_id = concat(_get_header("delivery"), lit("/"), _get_header("record"))
    dedup_key = coalesce(message_id, concat_ws(":", "topic", "partition", "offset"))
    return (
        records.withColumns({"identity": dedup_key, "read_at": current_timestamp()})
        .withWatermark("read_at", to_interval_string(watermark_delay))
        .dropDuplicatesWithinWatermark(["identity"])
        .drop("identity", "read_at")
    )


def _get_header(name: str) -> Column:
    return expr(
        f"string(get(filter(headers, header -> header.key = '{name}'), 0).value)"
    )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns, avoiding a collision with a quote's `timestamp`."""
    return records.selectExpr(
        "topic",
        "bigint(partition) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_time",
        "timestampType AS msg_time_type",
        "key AS msg_key",
        "value AS msg_value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, for an archived log or a single producer at a time.

    Each file is written with at most `segment_size` messages. Streams read whole files, so they
    fail to start if any file exceeds the batch limit.
    """

    spark: SparkSession
    path: str
    name: str = "quotes"
    partitions: int = DEFAULT_PARTITIONS
    schema: str = MESSAGE_SCHEMA
    segment_size: int = 5_000_000

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, checkpoint: str, options: ReadOptions) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, ignoreMissingFiles=not options.fail_on_data_loss
        )
        if options.batch_limit:
            reader = reader.option(
                "maxFilesPerTrigger", self._files_within(options.batch_limit)
            )
        messages = reader.parquet(self.path)
        offsets_file = HadoopPath(self.spark, f"{checkpoint}/start-offsets.json")
        start = json.loads(
            offsets_file.remember(lambda: json.dumps(self._resolve(options.start)))
        )
        if not start:
            return messages
        return messages.filter(
            col("msg_offset") >= coalesce(_lookup_offset(start), "msg_offset")
        )

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish exactly once, partitioning by key and assigning consecutive offsets.

        A delivery that already exists is skipped. Offsets are recorded in a write-ahead log to
        avoid scanning earlier deliveries.
        """
        if self._location(delivery_id).exists():
            return
        log = SequentialLog(self._location("_offsets"))
        latest = log.last_number()
        starts = (
            self._offsets_after(log.read(latest))
            if latest >= 0
            else self._found_offsets()
        )
        with cached(self._placed(messages)) as partitioned:
            offset, ends = _assign_offsets(starts, partitioned)
            log.create(
                latest + 1, {"delivery": delivery_id, "starts": starts, "ends": ends}
            )
            self.deliver(
                partitioned.withColumn("msg_offset", offset).drop("run", "row_id"),
                delivery_id,
            )

    def sent(self, delivery_id: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.path}/{delivery_id}")
            .select(*_PRODUCER_FIELDS)
        )

    def deliver(self, messages: DataFrame, delivery_id: str) -> None:
        """Write messages with preassigned partitions and offsets, atomically and idempotently.

        Once `publish` has been used on the topic, later offsets do not account for these messages.
        """
        target = self._location(delivery_id)
        if not target.exists():
            target.create_parquet(messages, maxRecordsPerFile=self.segment_size)

    def end_offsets(self) -> Offsets:
        """Return the exclusive end offset of each non-empty partition."""
        if not HadoopPath(self.spark, self.path).names():
            return {}
        ranges = get_offset_ranges(self.read())
        return _collect_offsets(
            ranges.selectExpr("topic", "msg_partition", "last_offset + 1")
        )

    def largest_file(self) -> int:
        """Return the maximum message count per file, without reading any data columns."""
        row_counts = self.read().groupBy("_metadata.file_path").count()
        return row_counts.agg(F.max("count")).first()[0] or 0

    def _files_within(self, batch_limit: int) -> int:
        max_rows = self.largest_file()
        if max_rows > batch_limit:
            raise ValueError(
                f"A file in {self.path} has {max_rows} messages, over the batch limit"
            )
        return batch_limit // (max_rows or batch_limit)

    def _placed(self, messages: DataFrame) -> DataFrame:
        """Assign topic partitions. A `run` is one task's contiguous rows for one partition."""
        hash_expr = (
            "IF(msg_key IS NULL, xxhash64(msg_value, msg_time), xxhash64(msg_key))"
        )
        return (
            messages.selectExpr(
                *_PRODUCER_FIELDS,
                f"pmod({hash_expr}, {self.partitions}) AS msg_partition",
            )
            .sortWithinPartitions("msg_partition", "msg_time")
            .withColumns({"topic": lit(self.name), "msg_time_type": lit(0)})
            .withColumn(
                "run", expr(f"spark_partition_id() * {self.partitions} + msg_partition")
            )
            .withColumn("row_id", monotonically_increasing_id())
        )

    def _offsets_after(self, entry: dict) -> list[int]:
        return entry["ends" if self._location(entry["delivery"]).exists() else "starts"]

    def _found_offsets(self) -> list[int]:
        offsets = self.end_offsets().get(self.name, {})
        return [offsets.get(partition, 0) for partition in range(self.partitions)]

    def _resolve(self, start: str | Offsets) -> Offsets:
        if start == "earliest":
            return {}
        return self.end_offsets() if start == "latest" else start

    def _location(self, delivery_id: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{delivery_id}")


def _assign_offsets(
    starts: list[int], partitioned: DataFrame
) -> tuple[Column, list[int]]:
    """Compute the offset column and each partition's end offset from per-run row counts."""
    runs = sorted(partitioned.groupBy("run").agg(F.min("row_id"), count("*")).collect())
    ends = list(starts)
    deltas = [0] * (runs[-1].run + 1 if runs else 0)
    for run, first_row_id, n_rows in runs:
        deltas[run] = ends[run % len(ends)] - first_row_id
        ends[run % len(ends)] += n_rows
    delta = from_json(lit(json.dumps(deltas)), "ARRAY<BIGINT>")[expr("int(run)")]
    return col("row_id") + delta, ends


def get_offset_ranges(messages: DataFrame, *keys: str) -> DataFrame:
    """Return the message count and offset range, grouped by `keys`, topic and partition."""
    return messages.groupBy(*keys, "topic", "msg_partition").agg(
        expr("count(*) AS n_messages"),
        expr("min(msg_offset) AS first_offset"),
        expr("max(msg_offset) AS last_offset"),
    )


def get_committed_offsets(progress: DataFrame) -> Offsets:
    """Return a consumer's last committed offsets, usable as starting offsets for a new one."""
    latest_offset = expr("max_by(end_offset, struct(committed_at, batch_id))")
    return _collect_offsets(
        progress.groupBy("topic", "msg_partition").agg(latest_offset)
    )


def _collect_offsets(partition_offsets: DataFrame) -> Offsets:
    offsets = defaultdict(dict)
    for topic, partition, offset in partition_offsets.collect():
        offsets[topic][partition] = offset
    return dict(offsets)


def _lookup_offset(offsets: Offsets) -> Column:
    """Look up the offset for each row's topic and partition, returning null if it is missing."""
    offset_map = from_json(lit(json.dumps(offsets)), "MAP<STRING, MAP<STRING, BIGINT>>")
    topic_offsets = try_element_at(offset_map, col("topic"))
    return try_element_at(topic_offsets, expr("string(msg_partition)"))
