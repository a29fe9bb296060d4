"""Ingest the topic unfiltered: one row per message, parsed against the quote schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from quotemill.operators.messages import parse_messages
from quotemill.operators.quotes import with_day
from quotemill.schemas import (
    LANDED_SCHEMA,
    LANDED_BY_DAY_SCHEMA,
    POSITION_FIELDS,
    POSITION_SCHEMA,
    QUOTE_FIELDS,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.tables import Table
from quotemill.sources.topics import ReadOptions, Topic
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.replay import replay
from quotemill.streaming.run import StreamRun
from quotemill.workspace import create_temp_folder

DEFAULT_TIME_LIMIT = timedelta(seconds=15)
_DEFAULT_BATCH_LIMIT = 1_000_000


@dataclass(frozen=True)
class LandedTable:
    """The append-only sink of an ingestion stream. It must stay paired with its checkpoint.

    `file_format` may be "delta" if that connector is installed. `by_day` partitions the files by
    quote date. `number_type` DOUBLE stores prices in 64 bits. `extra_schema` declares columns
    written in addition to the six quote fields. `max_writers` limits the tasks, and therefore
    the files, per batch, to avoid small files on a low-volume feed.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    by_day: bool = False
    number_type: str = "FLOAT"
    extra_schema: str = ""
    max_writers: int | None = None

    @property
    def schema(self) -> str:
        quote_schema = LANDED_SCHEMA.replace("FLOAT", self.number_type)
        day_schema = "day DATE" if self.by_day else ""
        return ", ".join(
            part for part in (self.extra_schema, quote_schema, day_schema) if part
        )

    def read(self) -> DataFrame:
        """Read the committed rows, ignoring orphan files from failed batches."""
        return self.spark.read.load(self.path, self.file_format, self._declared_schema)

    def stream(self) -> DataFrame:
        """Read the committed rows as a stream for downstream jobs."""
        return self.spark.readStream.load(
            self.path, self.file_format, self._declared_schema
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the streaming `df` to this table."""
        if self.max_writers:
            df = df.coalesce(self.max_writers)
        writer = (
            with_day(df).writeStream.partitionBy("day")
            if self.by_day
            else df.writeStream
        )
        return writer.format(self.file_format).option("path", self.path)

    @property
    def _declared_schema(self) -> str | None:
        """The read schema, or None for Delta, which stores its own and rejects an explicit one."""
        return None if self.file_format == "delta" else self.schema


def land(
    topic: Topic, table: LandedTable, run: StreamRun, extra: Sequence[Column | str] = ()
) -> bool:
    """Append new messages to `table` exactly once; return True if the backlog was drained.

    `extra` supplies the columns in the table's `extra_schema`, such as the message position.
    """
    run.require_own_output(table.spark, table.path)
    parsed_df = parse_messages(run.read(topic), table.number_type)
    return run.write(table.writer(parsed_df.select(*extra, *QUOTE_FIELDS)))


def open_versioned_landed_table(
    spark: SparkSession, path: str, by_day: bool = False
) -> VersionedTable:
    """Open a landed table that, unlike `LandedTable`, also supports batch appends and rewrites."""
    if by_day:
        return VersionedTable(spark, path, LANDED_BY_DAY_SCHEMA, partition_by="day")
    return VersionedTable(spark, path, LANDED_SCHEMA)


def land_versions(topic: Topic, table: Table, run: StreamRun) -> bool:
    """Ingest the topic into a transactional table, committing one version per micro-batch."""
    parsed_df = parse_messages(run.read(topic)).select(*QUOTE_FIELDS)
    return run.each_batch(
        parsed_df, lambda df, batch_id: table.append(with_day(df), batch_id)
    )


def count_rows_by_version(table: VersionedTable) -> DataFrame:
    """Count the rows and non-null prices per symbol in each version of `table`."""
    window_spec = "OVER (PARTITION BY symbol ORDER BY version)"
    return (
        table.changes()
        .groupBy("version", "symbol")
        .agg(
            expr("sum(sign) AS n_rows"),
            expr("sum(IF(price IS NULL, 0, sign)) AS n_priced"),
        )
        .withColumns(
            {
                name: expr(f"sum({name}) {window_spec}")
                for name in ("n_rows", "n_priced")
            }
        )
        .withColumn(
            "next_change",
            expr(f"lead(version, 1, {len(table.versions())}) {window_spec}"),
        )
        .filter("n_rows > 0")
        .withColumn("version", expr("explode(sequence(version, next_change - 1))"))
        .drop("next_change")
    )


def archive(topic: Topic, folder: str, run: StreamRun) -> DataFrame:
    """Append new raw messages to `folder`, including the broker metadata columns."""
    return run.append_to(folder, run.read(topic))


def kafka_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return the raw messages."""
    return replay(Snapshot(spark, data_dir), archive)


def land_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic and return the landed table, with six quote fields per message."""
    folder = create_temp_folder(spark, "landing")
    table = LandedTable(spark, f"{folder}/landed")
    land(Snapshot(spark, data_dir).topic(), table, StreamRun(f"{folder}/progress"))
    return table.read()


def parquet_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into Parquet partitioned by day, including each message's position."""
    folder = create_temp_folder(spark, "landing")
    table = LandedTable(
        spark, f"{folder}/landed", by_day=True, extra_schema=POSITION_SCHEMA
    )
    land(
        Snapshot(spark, data_dir).topic(),
        table,
        StreamRun(f"{folder}/progress"),
        POSITION_FIELDS,
    )
    return table.read()


def delta_stream_sink(
    spark: SparkSession, data_dir: str, table_format: str = "versioned"
) -> DataFrame:
    """Ingest the topic into a transactional table; `table_format` is "versioned" or "delta".

    The "delta" format fails unless the session has the Delta Lake connector.
    """
    folder = create_temp_folder(spark, "landing")
    topic = Snapshot(spark, data_dir).topic()
    run = StreamRun(f"{folder}/progress")
    if table_format == "delta":
        table = LandedTable(spark, f"{folder}/landed", file_format="delta")
        land(topic, table, run)
    elif table_format == "versioned":
        table = open_versioned_landed_table(spark, f"{folder}/landed")
        land_versions(topic, table, run)
    else:
        raise ValueError(f"Unknown table format {table_format!r}")
    return table.read()


def bounded_run(
    spark: SparkSession,
    data_dir: str,
    time_limit: timedelta = DEFAULT_TIME_LIMIT,
    batch_limit: int = 0,
    folder: str = "",
) -> DataFrame:
    """Ingest until the backlog is drained or `time_limit` expires; return rows with positions.

    Calling again with the same `folder` resumes from the checkpoint. `batch_limit` defaults to a
    million messages or the message count of the log's largest file, whichever is greater.
    """
    topic = Snapshot(spark, data_dir).topic()
    folder = folder or create_temp_folder(spark, "landing")
    read_options = ReadOptions(
        batch_limit=batch_limit or max(_DEFAULT_BATCH_LIMIT, topic.largest_file())
    )
    table = LandedTable(spark, f"{folder}/landed", extra_schema=POSITION_SCHEMA)
    land(
        topic,
        table,
        StreamRun(f"{folder}/progress", read_options, time_limit),
        POSITION_FIELDS,
    )
    return table.read()
