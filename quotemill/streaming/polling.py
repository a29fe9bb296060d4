"""Poll the quote service for the watchlist at a fixed interval and publish the responses."""

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quotemill.functions.clock import SECOND, to_interval_string
from quotemill.operators.responses import encode_records, to_records
from quotemill.sources.files import HadoopPath
from quotemill.sources.quote_service import (
    POLL_RESPONSE_SCHEMA,
    QuoteService,
    replay_in_order,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.topics import FolderTopic, Topic
from quotemill.workspace import create_temp_folder

# One polling cycle: ten rounds, five seconds apart.
DEFAULT_ROUNDS = 10
DEFAULT_PAUSE = timedelta(seconds=5)

_POLL_INTERVAL_SECONDS = 0.05


class Poller:
    """Polls each watchlist symbol once per round and checkpoints its progress in `folder`.

    Responses are persisted before they are published, so a restart never refetches prices that
    have since changed: it publishes the stored responses and continues with the next round.
    """

    def __init__(
        self, watchlist: DataFrame, service: QuoteService, topic: Topic, folder: str
    ):
        self._watchlist = watchlist
        self._service = service
        self._topic = topic
        self._spark = watchlist.sparkSession
        self._answers = HadoopPath(self._spark, f"{folder}/answers")
        self._receipts = HadoopPath(self._spark, f"{folder}/published")
        self._stored = _get_last_round(self._answers)
        self._published = _get_last_round(self._receipts)

    def run(
        self, rounds: int | None = DEFAULT_ROUNDS, pause: timedelta = DEFAULT_PAUSE
    ) -> None:
        """Poll every `pause` until round `rounds` is published, or until stopped if it is None."""

        def is_finished() -> bool:
            return rounds is not None and self._published >= rounds

        def on_tick(batch_df: DataFrame, batch_id: int) -> None:
            if not is_finished():
                self._next_round()

        timer = self._spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        query = (
            timer.writeStream.foreachBatch(on_tick)
            .trigger(processingTime=to_interval_string(pause))
            .start(checkpointLocation=create_temp_folder(self._spark, "timer"))
        )
        try:
            while not is_finished():
                if query.awaitTermination(_POLL_INTERVAL_SECONDS):
                    break
        finally:
            query.stop()

    def records(self) -> DataFrame:
        """Return the quote and error records from all stored rounds."""
        return self._records_in(self._answers)

    def _next_round(self) -> None:
        if self._stored == self._published:
            responses = self._service.ask(self._watchlist, self._stored + 1)
            (self._answers / str(self._stored + 1)).create_parquet(responses)
            self._stored += 1
        round_id = str(self._stored)
        poller_id = (self._receipts / "_poller-id").remember(lambda: uuid4().hex)
        messages = encode_records(self._records_in(self._answers / round_id))
        self._topic.publish(messages, f"poll-{poller_id}-{round_id}")
        (self._receipts / round_id).create_text("")
        self._published = self._stored

    def _records_in(self, folder: HadoopPath) -> DataFrame:
        reader = self._spark.read.schema(POLL_RESPONSE_SCHEMA)
        return to_records(reader.parquet(folder.path, recursiveFileLookup=True))


def _get_last_round(folder: HadoopPath) -> int:
    return max(map(int, folder.names()), default=0)


def quote_poll(
    spark: SparkSession,
    data_dir: str,
    rounds: int = DEFAULT_ROUNDS,
    pause: timedelta = DEFAULT_PAUSE,
) -> DataFrame:
    """Replay one polling cycle from recorded responses and return records per symbol and round.

    The replay does not wait between rounds; `due_s` is each round's scheduled start in seconds.
    """
    snapshot = Snapshot(spark, data_dir)
    folder = create_temp_folder(spark, "polling")
    service = QuoteService(replay_in_order(snapshot.responses(), rounds))
    poller = Poller(
        snapshot.watchlist(), service, FolderTopic(spark, f"{folder}/topic"), folder
    )
    poller.run(rounds, pause=timedelta(0))
    return poller.records().select(
        "symbol",
        "round_no",
        expr(f"(round_no - 1) * {pause // SECOND} AS due_s"),
        "request_id",
        expr("IF(good, 'quote', 'error') AS kind"),
        "price",
    )
