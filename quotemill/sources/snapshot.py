"""Reader for a snapshot directory that stores the feed's six tables as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.operators.quotes import valid_quotes
from quotemill.sources.topics import FolderTopic
from quotemill.sources.versioned import VersionedTable
from quotemill.workspace import create_temp_folder


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the tables, with their declared schemas."""

    spark: SparkSession
    folder: str

    def watchlist(self) -> DataFrame:
        """Read the tickers to poll."""
        return self._read("watchlist", schemas.WATCHLIST_SCHEMA)

    def responses(self) -> DataFrame:
        """Read the quote service responses, one row per request."""
        return self._read("api_responses", schemas.RESPONSE_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the broker's message log."""
        return self._read("topic_messages", schemas.MESSAGE_SCHEMA)

    def topic(self) -> FolderTopic:
        """Return the broker's message log as a topic for streaming reads."""
        return FolderTopic(self.spark, self.path("topic_messages"))

    def progress(self) -> DataFrame:
        """Read the offsets committed by the landing job."""
        return self._read("stream_progress", schemas.PROGRESS_SCHEMA)

    def landed(self) -> DataFrame:
        """Read the parsed messages, unfiltered."""
        return self._read("landed_quotes", schemas.LANDED_SCHEMA)

    def quotes(self) -> DataFrame:
        """Read the valid landed quotes, including duplicates."""
        return valid_quotes(self.landed())

    def served(self) -> DataFrame:
        """Read the serving table."""
        return self._read("served_quotes", schemas.SERVING_SCHEMA)

    def working_copy(self, table_name: str, schema: str) -> VersionedTable:
        """Create a temporary shallow clone of a table; writes leave the snapshot unchanged."""
        clone = VersionedTable(
            self.spark, create_temp_folder(self.spark, table_name), schema
        )
        return clone.start_from(self.path(table_name))

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
