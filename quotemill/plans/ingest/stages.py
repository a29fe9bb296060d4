"""Each ingestion stage as a standalone job, for inspecting its output when tracing a bad row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quotemill.functions.clock import parse_timestamp
from quotemill.operators.json_objects import explode_members
from quotemill.operators.messages import MESSAGE_TEXT_EXPR, parse_messages
from quotemill.operators.responses import encode_records, validate_responses, to_records
from quotemill.schemas import PRICE_FIELDS, POSITION_FIELDS, QUOTE_FIELDS
from quotemill.sources.snapshot import Snapshot
from quotemill.streaming.landing import LandedTable


def quote_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price, high, low and open from each valid response."""
    validated = validate_responses(Snapshot(spark, data_dir).responses())
    return validated.filter("good").select("request_id", "symbol", *PRICE_FIELDS)


def status_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error records for requests that completed with a non-200 status."""
    http_errors = (
        Snapshot(spark, data_dir)
        .responses()
        .filter("failure IS NULL AND NOT status <=> 200")
    )
    return to_records(http_errors).select("request_id", "symbol", "status", "error")


def transport_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error records for transport failures, with access tokens masked."""
    failures = Snapshot(spark, data_dir).responses().filter("failure IS NOT NULL")
    return to_records(failures).select("request_id", "symbol", "error")


def ingest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll timestamp assigned to each response's record; null for errors."""
    records = to_records(Snapshot(spark, data_dir).responses())
    return records.select("request_id", "fetched_at", "timestamp")


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each response to its message key and UTF-8 JSON value."""
    records = to_records(Snapshot(spark, data_dir).responses())
    return encode_records(records).select("request_id", "msg_key", "msg_value")


def value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message value as UTF-8; invalid bytes become replacement characters."""
    return (
        Snapshot(spark, data_dir)
        .messages()
        .selectExpr(
            *POSITION_FIELDS,
            f"make_valid_utf8({MESSAGE_TEXT_EXPR}) AS text",
            f"is_valid_utf8({MESSAGE_TEXT_EXPR}) AS is_utf8",
        )
    )


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message against the quote schema and flag whether it conforms."""
    parsed = parse_messages(Snapshot(spark, data_dir).messages())
    return parsed.select(*POSITION_FIELDS, *QUOTE_FIELDS, "well_formed")


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that landing would write: the six parsed fields without broker metadata."""
    return parse_messages(Snapshot(spark, data_dir).messages()).select(*QUOTE_FIELDS)


def json_parse_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per top-level key of each message, to inspect fields outside the quote schema.

    `path` is `$.key`, or `$` for a message that is not an object with keys.
    """
    return explode_members(
        Snapshot(spark, data_dir).messages(), MESSAGE_TEXT_EXPR
    ).select(
        *POSITION_FIELDS,
        expr("concat_ws('.', '$', field) AS path"),
        "kind",
        "text_value",
        "number_value",
        "n_children",
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committed rows of the landed table, as read by the export."""
    return LandedTable(spark, Snapshot(spark, data_dir).path("landed_quotes")).read()


def timestamp_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed row with its raw timestamp and the parsed value (null if unparseable)."""
    landed = (
        Snapshot(spark, data_dir).landed().withColumnRenamed("timestamp", "time_text")
    )
    return landed.withColumn("timestamp", parse_timestamp("time_text"))
