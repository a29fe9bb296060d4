"""Cast, clean and enrich landed quote records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, isnull, struct, when

from quotemill.functions.clock import (
    CYCLE,
    to_interval_string,
    parse_timestamp,
    utc_day,
)
from quotemill.functions.numbers import is_valid_price
from quotemill.operators.columns import with_columns_evaluated_once
from quotemill.schemas import PRICE_FIELDS, QUOTE_FIELDS


def with_parsed_timestamp(landed: DataFrame) -> DataFrame:
    """Parse the `timestamp` string column, setting unparseable values to null."""
    return with_columns_evaluated_once(
        landed, {"timestamp": parse_timestamp("timestamp")}
    )


def with_day(landed: DataFrame) -> DataFrame:
    """Derive the UTC `day` partition column from the `timestamp` string."""
    return landed.withColumn("day", parse_timestamp("timestamp")).withColumn(
        "day", utc_day("day")
    )


def defect() -> Column:
    """Return the rejection reason for a row from `with_parsed_timestamp`, or null if valid."""
    return (
        when(isnull("symbol"), "no_symbol")
        .when(isnull("timestamp"), "bad_time")
        .when(~is_valid_price("price"), "bad_price")
    )


def valid_quotes(landed: DataFrame) -> DataFrame:
    """Parse timestamps and keep rows with a symbol, valid timestamp and finite positive price."""
    filtered_df = landed.filter(isnotnull("symbol") & is_valid_price("price"))
    return with_parsed_timestamp(filtered_df).filter("timestamp IS NOT NULL")


def clean_quotes(
    landed: DataFrame, watermark_delay: timedelta = 2 * CYCLE
) -> DataFrame:
    """Return the valid quotes, deduplicated.

    For streaming input, state is evicted and late quotes are dropped once they are more than
    `watermark_delay` behind the latest event time.
    """
    df = valid_quotes(landed).select(*QUOTE_FIELDS)
    if df.isStreaming:
        # The state store compares bytes, so add zero to normalize -0.0 to 0.0.
        df = df.withColumns({name: expr(f"{name} + 0F") for name in PRICE_FIELDS})
        df = df.withWatermark("timestamp", to_interval_string(watermark_delay))
    return df.distinct()


def enrich_quotes(df: DataFrame) -> DataFrame:
    """Add the day, the change since the open and the day's range, using double precision."""
    change_expr = "(double(price) - double(open))"
    return df.withColumns(
        {
            "day": utc_day("timestamp"),
            "change": expr(change_expr),
            "change_pct": expr(f"try_divide(100 * {change_expr}, double(open))"),
            "day_range": expr("double(high) - double(low)"),
        }
    )


def to_serving_schema(landed: DataFrame) -> DataFrame:
    """Cast all landed rows to the serving schema, with DOUBLE prices and a parsed timestamp."""
    price_casts = (f"double({name}) AS {name}" for name in PRICE_FIELDS)
    return with_parsed_timestamp(landed).selectExpr("symbol", *price_casts, "timestamp")


def ticks(df: DataFrame) -> DataFrame:
    """Return the highest price for each symbol and timestamp."""
    return df.groupBy("symbol", "timestamp").agg(F.max("price").alias("price"))


def get_latest_quotes(
    df: DataFrame, keys: Sequence[str], then_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest quote per key, breaking ties by highest prices, then highest `then_by`."""
    latest = F.max(struct("timestamp", *PRICE_FIELDS, *then_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")
