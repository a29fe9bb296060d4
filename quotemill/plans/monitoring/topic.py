"""Topic monitoring: throughput, schema drift, message ordering and producer clock offsets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from quotemill.functions.clock import (
    CYCLE,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    period_start,
    utc_day,
)
from quotemill.functions.numbers import is_valid_price
from quotemill.operators.json_objects import explode_members
from quotemill.operators.messages import (
    MESSAGE_TEXT_EXPR,
    parse_messages,
    parse_valid_quote_messages,
)
from quotemill.operators.numbering import build_sorted_series
from quotemill.schemas import (
    PRICE_FIELDS,
    POSITION_FIELDS,
    QUOTE_FIELDS,
    SEND_ORDER_FIELDS,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.workspace import materialize_measured

_TEXT_FIELDS = ("symbol", "timestamp", "error")

# Time zone offsets are multiples of 15 minutes, from UTC-12 to UTC+14.
_ZONE_STEP_MINUTES = 15
_ZONE_RANGE_MINUTES = (-12 * 60, 14 * 60)


def compute_hourly_throughput(messages: DataFrame) -> DataFrame:
    """Compute hourly message and byte counts per partition, with its share of topic messages."""
    topic_total = F.sum("n_messages").over(Window.partitionBy("topic", "hour_start"))
    return (
        messages.withColumn(
            "size", expr("bigint(coalesce(octet_length(msg_value), 0))")
        )
        .groupBy(
            "topic", "msg_partition", period_start("msg_time", HOUR).alias("hour_start")
        )
        .agg(
            expr("count(*) AS n_messages"),
            expr("count_if(msg_key IS NULL) AS n_keyless"),
            expr("sum(size) AS n_bytes"),
            expr("max(size) AS max_bytes"),
        )
        .withColumn("share", col("n_messages") / topic_total)
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Profile each JSON field and type: frequency, first and last seen, and schema conformance."""
    field_stats = (
        explode_members(messages, MESSAGE_TEXT_EXPR)
        .groupBy("field", "kind")
        .agg(
            expr("count(*) AS n_messages"),
            expr(
                "count_if(IF(field IS NULL, kind = 'object', field_no = 0)) AS n_objects_begun"
            ),
            expr("min(msg_time) AS first_seen"),
            expr("max(msg_time) AS last_seen"),
        )
    )
    profile, n_objects = materialize_measured(
        field_stats, "fields", F.sum("n_objects_begun")
    )
    field, json_type = col("field"), col("kind")
    is_expected_text = field.isin(*_TEXT_FIELDS) & json_type.isin("string", "null")
    is_expected_number = field.isin(*PRICE_FIELDS) & json_type.isin("number", "null")
    return profile.filter("field IS NOT NULL").select(
        "field",
        "kind",
        "n_messages",
        (col("n_messages") / n_objects).alias("share"),
        "first_seen",
        "last_seen",
        (is_expected_text | is_expected_number).alias("expected"),
    )


def measure_event_lateness(
    messages: DataFrame, watermark_delay: timedelta = 2 * CYCLE
) -> DataFrame:
    """Measure how far quotes lag behind the maximum event time sent so far, per symbol."""
    quotes = parse_valid_quote_messages(messages).select(
        "symbol", "timestamp", *SEND_ORDER_FIELDS
    )
    rows, send_order_series = build_sorted_series(quotes, ["symbol"], SEND_ORDER_FIELDS)
    return (
        send_order_series.running(rows, {"latest": ("max", "timestamp")})
        .withColumn("behind", expr("unix_micros(latest) - unix_micros(timestamp)"))
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_quotes"),
            expr("count_if(behind > 0) AS n_behind"),
            expr(f"count_if(behind > {to_micros(watermark_delay)}) AS n_too_late"),
            expr(f"max(behind) / {to_micros(SECOND)} AS max_behind_s"),
        )
    )


def measure_resends(
    messages: DataFrame, dedup_window: timedelta = 2 * CYCLE
) -> DataFrame:
    """Count resent quotes and measure resend delay, grouped by the day they were first sent."""
    return (
        parse_valid_quote_messages(messages)
        .groupBy(*QUOTE_FIELDS)
        .agg(
            expr("count(*) AS copies"),
            expr("min(msg_time) AS first_sent"),
            expr("unix_micros(max(msg_time)) - unix_micros(min(msg_time)) AS delay"),
        )
        .groupBy(utc_day("first_sent").alias("day"))
        .agg(
            expr("count(*) AS n_quotes"),
            expr("count_if(copies > 1) AS n_resent"),
            expr(f"count_if(delay > {to_micros(dedup_window)}) AS n_resent_late"),
            expr("sum(copies - 1) AS n_surplus"),
            expr(f"max(delay) / {to_micros(SECOND)} AS max_delay_s"),
        )
    )


def find_timezone_shifted_quotes(
    messages: DataFrame, tolerance: timedelta = 5 * SECOND
) -> DataFrame:
    """Find quotes whose event and send times differ by a time zone offset, within `tolerance`."""
    skew = "(unix_micros(timestamp) - unix_micros(msg_time))"
    minute_micros = f"{to_micros(MINUTE)}L"
    nearest_offset = f"rint({skew} / ({_ZONE_STEP_MINUTES} * {minute_micros})) * {_ZONE_STEP_MINUTES}"
    min_offset, max_offset = _ZONE_RANGE_MINUTES
    return (
        parse_valid_quote_messages(messages)
        .withColumn("zone", expr(f"bigint({nearest_offset})"))
        .filter(f"zone <> 0 AND zone BETWEEN {min_offset} AND {max_offset}")
        .filter(f"abs({skew} - zone * {minute_micros}) <= {to_micros(tolerance)}")
        .selectExpr(
            *POSITION_FIELDS,
            "symbol",
            "int(zone) AS offset_minutes",
            "timestamp AS quote_time",
            f"timestamp_micros(unix_micros(timestamp) - zone * {minute_micros}) AS corrected_time",
        )
    )


def measure_precision_loss(messages: DataFrame) -> DataFrame:
    """Measure the rounding error from storing prices as 32-bit floats, per symbol."""
    return (
        parse_messages(messages, number_type="DOUBLE")
        .filter(isnotnull("symbol") & is_valid_price("float(price)"))
        .withColumn("loss", expr("abs(price - float(price))"))
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_prices"),
            expr("count_if(loss > 0) AS n_changed"),
            expr("count_if(loss >= 0.005D) AS n_half_cent"),
            expr("max(loss) AS max_loss"),
        )
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput per partition and hour; a skewed `share` indicates a hot partition."""
    return compute_hourly_throughput(Snapshot(spark, data_dir).messages())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message fields and their JSON types, flagging those outside the quote schema."""
    return profile_message_fields(Snapshot(spark, data_dir).messages())


def out_of_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order quotes per ticker, to help tune watermark delays."""
    return measure_event_lateness(Snapshot(spark, data_dir).messages())


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and delay of quote resends, to help size the deduplication window."""
    return measure_resends(Snapshot(spark, data_dir).messages())


def producer_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quotes shifted from their send time by a time zone offset, with corrected UTC times."""
    return find_timezone_shifted_quotes(Snapshot(spark, data_dir).messages())


def precision_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prices per ticker that lose precision as FLOAT, and those off by half a cent or more."""
    return measure_precision_loss(Snapshot(spark, data_dir).messages())
