"""Backfill, compaction and retention for the landed table."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, isnull, struct

from quotemill.functions.clock import CYCLE, as_utc, timestamp_literal, period_start
from quotemill.operators.messages import parse_messages
from quotemill.operators.overlap import find_overlapping_quotes
from quotemill.operators.quotes import (
    get_latest_quotes,
    valid_quotes,
    with_day,
    with_parsed_timestamp,
)
from quotemill.schemas import (
    LANDED_SCHEMA,
    LANDED_BY_DAY_SCHEMA,
    PRICE_FIELDS,
    POSITION_FIELDS,
    QUOTE_FIELDS,
    SEND_ORDER_FIELDS,
)
from quotemill.session import settings_applied
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.tables import Table
from quotemill.sources.versioned import VersionedTable
from quotemill.workspace import materialize, create_temp_folder

DEFAULT_FILE_BYTES = 256 * 2**20
DEFAULT_CUTOFF = datetime(2024, 12, 23, tzinfo=timezone.utc)

# Approximate size of a landed row in a large Parquet file.
_BYTES_PER_ROW = 16


class RowMismatchError(RuntimeError):
    """Raised when a rewritten table's rows do not match its source."""


def backfill(messages: DataFrame, landed: Table) -> DataFrame:
    """Append the deduplicated valid quotes in `messages` that are missing from `landed`.

    Returns the appended quotes, each with the position of the first message that contained it. Only
    landed rows in cycles that overlap the messages are shuffled for the comparison.
    """
    incoming = valid_quotes(_preserve_raw_timestamp(parse_messages(messages))).select(
        *QUOTE_FIELDS, struct(*SEND_ORDER_FIELDS, "time_text").alias("message")
    )
    incoming = materialize(incoming, "carried")
    deduplicated = incoming.groupBy(*QUOTE_FIELDS).agg(
        F.min("message").alias("message")
    )
    existing = (
        find_overlapping_quotes(valid_quotes(landed.read()), incoming)
        .select(*QUOTE_FIELDS)
        .distinct()
    )
    join_condition = expr(
        " AND ".join(f"new.{name} <=> known.{name}" for name in QUOTE_FIELDS)
    )
    unmatched = deduplicated.alias("new").join(
        existing.alias("known"), join_condition, "left_anti"
    )
    missing = materialize(unmatched.select("message.*", *QUOTE_FIELDS), "backfill")
    landed.append(with_day(_restore_raw_timestamp(missing)))
    return missing.select(*POSITION_FIELDS, *QUOTE_FIELDS)


def compact(
    landed: DataFrame, path: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> VersionedTable:
    """Rewrite `landed` to `path`, partitioned by day, in files of up to roughly `file_bytes`.

    The new files become visible to readers only after their rows are validated against the source.
    """
    spark = landed.sparkSession
    write_options = {"maxRecordsPerFile": max(1, file_bytes // _BYTES_PER_ROW)}
    table = VersionedTable(spark, path, LANDED_BY_DAY_SCHEMA, "day", write_options)
    aqe_settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes)}
    with settings_applied(spark, aqe_settings):
        table.rewrite(
            lambda _: with_day(landed), verify=partial(_validate_rows_match, landed)
        )
    return table


def _validate_rows_match(source: DataFrame, written: DataFrame) -> None:
    """Compare row counts and sums of row hashes, which avoids shuffling the rows."""
    row_hash = (
        f"CAST(xxhash64({', '.join(QUOTE_FIELDS)}) AS DECIMAL(20, 0)) AS row_hash"
    )
    signed_hashes = source.selectExpr(row_hash, "1 AS sign").union(
        written.selectExpr(row_hash, "-1")
    )
    count_diff, checksum_diff = signed_hashes.selectExpr(
        "sum(sign)", "sum(sign * row_hash)"
    ).first()
    if count_diff or checksum_diff:
        raise RowMismatchError(
            f"The new files differ from their source and hold {count_diff} rows fewer"
        )


def summarize_daily_partitions(compacted: DataFrame) -> DataFrame:
    """Return the time range and row, symbol and file counts per day of a table from `compact`."""
    per_file = (
        with_parsed_timestamp(compacted.withColumn("file", input_file_name()))
        .groupBy("day", "file", "symbol")
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(timestamp) AS first_time"),
            expr("max(timestamp) AS last_time"),
        )
    )
    return per_file.groupBy("day").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("count(DISTINCT symbol) AS n_symbols"),
        expr("min(first_time) AS first_time"),
        expr("max(last_time) AS last_time"),
        expr("count(DISTINCT file) AS n_files"),
    )


def downsample_old_quotes(landed: DataFrame, cutoff: datetime) -> DataFrame:
    """Downsample rows before `cutoff` to the latest valid quote per symbol and cycle.

    Newer rows and rows with a missing or unparseable timestamp are left unchanged.
    """
    is_old = col("timestamp") < timestamp_literal(cutoff)
    df = _preserve_raw_timestamp(landed)
    recent = with_parsed_timestamp(df).filter(isnull("timestamp") | ~is_old)
    old = (
        valid_quotes(df)
        .filter(is_old)
        .withColumn("cycle", period_start("timestamp", CYCLE))
    )
    downsampled = get_latest_quotes(old, ["cycle", "symbol"], then_by=["time_text"])
    return _restore_raw_timestamp(recent).union(_restore_raw_timestamp(downsampled))


def apply_retention(landed: VersionedTable, cutoff: datetime) -> None:
    """Apply `downsample_old_quotes` atomically; if partitioned by day, rewrite only old days."""
    is_old = col("day") <= as_utc(cutoff).date()
    landed.rewrite(
        lambda df: with_day(downsample_old_quotes(df, cutoff)),
        partitions=landed.partitions_where(is_old) if landed.partition_by else None,
    )


def _preserve_raw_timestamp(landed: DataFrame) -> DataFrame:
    return landed.withColumn("time_text", col("timestamp"))


def _restore_raw_timestamp(quotes: DataFrame) -> DataFrame:
    return quotes.selectExpr("symbol", *PRICE_FIELDS, "time_text AS timestamp")


def topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the landed table from the topic and return the appended quotes."""
    snapshot = Snapshot(spark, data_dir)
    return backfill(
        snapshot.messages(), snapshot.working_copy("landed_quotes", LANDED_SCHEMA)
    )


def landed_compaction(
    spark: SparkSession, data_dir: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact the landed table and return each day's time range and row, ticker and file counts."""
    table = compact(
        Snapshot(spark, data_dir).landed(),
        create_temp_folder(spark, "compacted"),
        file_bytes,
    )
    return summarize_daily_partitions(table.read())


def landed_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a copy of the landed table with one quote per ticker and cycle before `cutoff`."""
    landed = Snapshot(spark, data_dir).working_copy("landed_quotes", LANDED_SCHEMA)
    apply_retention(landed, cutoff)
    return with_parsed_timestamp(landed.read())
