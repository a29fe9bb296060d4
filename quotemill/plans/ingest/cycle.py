"""The scheduled ingestion cycle: publish, land and export each response exactly once."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame

from quotemill.functions.clock import DAY
from quotemill.plans.ingest.export import export_new
from quotemill.plans.ingest.producer import publish
from quotemill.sources.files import HadoopPath
from quotemill.sources.quote_service import QuoteService
from quotemill.sources.tables import Table
from quotemill.sources.topics import ReadOptions, Topic
from quotemill.streaming.landing import LandedTable, land
from quotemill.streaming.polling import DEFAULT_PAUSE, DEFAULT_ROUNDS, Poller
from quotemill.streaming.run import StreamRun


@dataclass(frozen=True)
class IngestionPipeline:
    """The feed's topic, landed table and serving table, plus their checkpoint directory.

    Any scheduler can call `run_cycle`. A failed stage raises, which stops the downstream stages;
    rerunning the cycle skips completed work. An interruption while publishing to Kafka produces
    duplicate messages, but these are deduplicated on landing if resent within
    `reading.retry_horizon` (one day by default).
    """

    topic: Topic
    landed: LandedTable
    serving: Table
    progress: str
    reading: ReadOptions = ReadOptions()

    def run_cycle(self, cycle: int, responses: DataFrame) -> None:
        """Publish `responses` as cycle number `cycle`, then land and export all new records."""
        success_marker = HadoopPath(
            self.topic.spark, f"{self.progress}/published/{cycle}"
        )
        if not success_marker.exists():
            publish(responses, self.topic, f"cycle-{cycle}")
            success_marker.create_text("")
        self.land()
        self.export(cycle)

    def poll_cycle(
        self,
        cycle: int,
        watchlist: DataFrame,
        service: QuoteService,
        rounds: int = DEFAULT_ROUNDS,
        pause: timedelta = DEFAULT_PAUSE,
    ) -> None:
        """Like `run_cycle`, but fetch the responses by polling `service`."""
        Poller(watchlist, service, self.topic, f"{self.progress}/polls/{cycle}").run(
            rounds, pause
        )
        self.land()
        self.export(cycle)

    def land(self) -> None:
        """Write new messages from the topic to the landed table."""
        read_options = replace(
            self.reading, retry_horizon=self.reading.retry_horizon or DAY
        )
        land(
            self.topic, self.landed, StreamRun(f"{self.progress}/landing", read_options)
        )

    def export(self, cycle: int) -> None:
        """Export new rows from the landed table to the serving table."""
        export_new(
            self.landed, self.serving, StreamRun(f"{self.progress}/export"), cycle
        )
