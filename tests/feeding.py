"""Helpers for publishing test messages and running streaming consumers."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import MESSAGE_SCHEMA
from quotemill.sources.topics import FolderTopic
from quotemill.streaming.replay import Consumer
from quotemill.streaming.run import StreamRun
from tests.snapshots import make_arrow_table, make_partition_messages


class Feed:
    """A file-backed topic with output and checkpoint directories for one consumer."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.topic = FolderTopic(spark, str(folder / "topic"))
        self.output = str(folder / "output")
        self.run = StreamRun(str(folder / "progress"))
        self._sent = 0
        Path(self.topic.path).mkdir(parents=True)

    def deliver(self, messages: list[tuple]) -> None:
        """Append complete message rows to the topic as one Parquet file."""
        pq.write_table(
            make_arrow_table(MESSAGE_SCHEMA, messages),
            f"{self.topic.path}/{self._sent}.parquet",
        )
        self._sent += len(messages)

    def send(self, records: Iterable[tuple[datetime, bytes]]) -> None:
        """Append (timestamp, value) pairs as one file, starting at the next offset."""
        self.deliver(make_partition_messages(records, self._sent))

    def consume(self, consumer: Consumer, **kwargs) -> DataFrame:
        """Run `consumer` until it has processed all available messages."""
        return consumer(self.topic, self.output, self.run, **kwargs)


def drop_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash after the last write and force a batch replay."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in f"{last_batch_id}", f".{last_batch_id}.crc":
        (commits_dir / name).unlink(missing_ok=True)
