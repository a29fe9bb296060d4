"""Parse and route topic messages, and extract valid quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from quotemill.functions.json_text import has_keys
from quotemill.operators.json_objects import with_json_fields
from quotemill.operators.quotes import valid_quotes
from quotemill.schemas import PRICE_FIELDS

MESSAGE_TEXT_EXPR = "string(msg_value)"


def parse_messages(messages_df: DataFrame, number_type: str = "FLOAT") -> DataFrame:
    """Add the six quote fields, `error` and `well_formed` without dropping any messages.

    Prices are parsed as 32-bit floats unless `number_type` is DOUBLE.
    """
    price_types = dict.fromkeys(PRICE_FIELDS, number_type)
    fields = {
        "symbol": "STRING",
        **price_types,
        "timestamp": "STRING",
        "error": "STRING",
    }
    return with_json_fields(messages_df, MESSAGE_TEXT_EXPR, fields)


def is_error() -> Column:
    """Check whether a message has a top-level `error` key, even if its value is null."""
    return has_keys(MESSAGE_TEXT_EXPR, "error")


def route_messages(messages_df: DataFrame) -> DataFrame:
    """Parse messages and add `route`: 'error', else 'quote' if well formed, else 'malformed'."""
    route = (
        when(is_error(), "error")
        .when(expr("well_formed"), "quote")
        .otherwise("malformed")
    )
    return parse_messages(messages_df).withColumn("route", route)


def parse_valid_quote_messages(messages_df: DataFrame) -> DataFrame:
    """Return the messages that contain a valid quote, with parsed fields and timestamp."""
    return valid_quotes(parse_messages(messages_df))
