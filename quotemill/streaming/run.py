"""Streaming query execution: checkpointing, read options and stop conditions."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from math import inf
from time import monotonic
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.functions.clock import to_interval_string
from quotemill.sources.files import HadoopPath
from quotemill.sources.tables import BatchId
from quotemill.sources.topics import ReadOptions, Topic
from quotemill.workspace import short_lived

_POLL_INTERVAL_SECONDS = 0.05


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming job.

    By default it processes the backlog and stops. With `follow_every` it keeps polling for new
    messages at that trigger interval. With `time_limit` it stops after the batch in progress when
    the limit expires. The next run with the same `checkpoint` resumes where this one stopped.
    """

    checkpoint: str
    reading: ReadOptions = ReadOptions()
    time_limit: timedelta | None = None
    follow_every: timedelta | None = None

    def read(self, topic: Topic) -> DataFrame:
        """Read `topic` as a streaming DataFrame."""
        return topic.stream(self.checkpoint, self.reading)

    def write(
        self, writer: DataStreamWriter, on_caught_up: Callable[[], None] | None = None
    ) -> bool:
        """Run `writer`; return True if it drained the backlog, False if it hit the time limit.

        `on_caught_up` is called whenever the stream has caught up with its source, and can stop
        the query by raising an exception.
        """
        if self.follow_every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=to_interval_string(self.follow_every)
            )
        query = writer.option("checkpointLocation", self.checkpoint).start()
        try:
            drained = self._await(query, on_caught_up)
        finally:
            query.stop()
        if drained and on_caught_up:
            on_caught_up()
        return drained

    def require_own_output(self, spark: SparkSession, folder: str) -> None:
        """Raise if the checkpoint is new but `folder` already holds another stream's output.

        Spark would treat the first batches as already committed and silently skip them.
        """
        is_new_checkpoint = not HadoopPath(spark, f"{self.checkpoint}/offsets").exists()
        if is_new_checkpoint and HadoopPath(spark, f"{folder}/_spark_metadata").names():
            raise ValueError(
                f"{folder} was not written with the progress in {self.checkpoint}"
            )

    def append_to(self, folder: str, stream: DataFrame) -> DataFrame:
        """Append `stream` to a Parquet folder exactly once and return the folder's contents."""
        self.require_own_output(stream.sparkSession, folder)
        self.write(stream.writeStream.format("parquet").option("path", folder))
        return stream.sparkSession.read.schema(stream.schema).parquet(folder)

    def each_batch(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, BatchId], None],
        on_caught_up: Callable[[], None] | None = None,
    ) -> bool:
        """Call `batch_handler` on every micro-batch, with a batch ID for idempotent table writes.

        The ID is scoped to the checkpoint, so a new checkpoint's batch 0 is not seen as a replay.
        """
        writer_id_path = HadoopPath(stream.sparkSession, f"{self.checkpoint}/writer-id")
        writer_id = writer_id_path.remember(lambda: uuid4().hex)

        @short_lived()
        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(batch_df, BatchId(writer_id, batch_id))

        return self.write(stream.writeStream.foreachBatch(on_batch), on_caught_up)

    def _await(
        self, query: StreamingQuery, on_caught_up: Callable[[], None] | None
    ) -> bool:
        deadline = (
            inf
            if self.time_limit is None
            else monotonic() + self.time_limit.total_seconds()
        )
        last_checked_id = None
        while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            if (
                on_caught_up
                and (batch_id := _get_last_batch_id(query)) != last_checked_id
                and self._has_caught_up(query)
            ):
                last_checked_id = batch_id
                on_caught_up()
            if monotonic() >= deadline:
                return _await_current_batch(query)
        return True

    def _has_caught_up(self, query: StreamingQuery) -> bool:
        """Return True if batch size is unlimited, the stream is idle or Kafka reports zero lag."""
        if not self.reading.batch_limit or not query.status["isDataAvailable"]:
            return True
        sources = query.lastProgress.sources
        return all(
            source.metrics.get("maxOffsetsBehindLatest") == "0" for source in sources
        )


def _await_current_batch(query: StreamingQuery) -> bool:
    """Wait for the batch in progress, so that even a slow batch advances the checkpoint."""
    last_completed_id = _get_last_batch_id(query)
    while _get_last_batch_id(query) == last_completed_id:
        if last_completed_id is not None and not query.status["isDataAvailable"]:
            break
        if query.awaitTermination(_POLL_INTERVAL_SECONDS):
            return True
    return False


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return None if progress is None else progress.batchId
