"""Convert raw quote API responses into records and messages for publishing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from quotemill.functions.clock import format_timestamp
from quotemill.functions.json_text import has_keys, to_json_object
from quotemill.functions.text import mask_tokens
from quotemill.operators.json_objects import with_json_fields
from quotemill.schemas import PRICE_FIELDS, QUOTE_FIELDS

# Maps response body keys to quote column names.
BODY_KEY_TO_COLUMN = {"c": "price", "h": "high", "l": "low", "o": "open"}

# Error message published when a request completes without a valid response.
INVALID_RESPONSE = "Invalid API response"


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add the `good` validity flag and the four price columns (null for invalid responses).

    A response is valid if the request completed with status 200 and its body is a JSON object
    with all four keys, each set to a number or null.
    """
    parsed_df = with_json_fields(
        responses_df, "body", dict.fromkeys(BODY_KEY_TO_COLUMN, "DOUBLE")
    )
    is_success = expr("failure IS NULL AND status <=> 200 AND well_formed")
    all_non_null = expr(
        " AND ".join(f"{key} IS NOT NULL" for key in BODY_KEY_TO_COLUMN)
    )
    return (
        parsed_df.withColumn(
            "good", is_success & (all_non_null | has_keys("body", *BODY_KEY_TO_COLUMN))
        )
        .withColumns(
            {
                name: expr(f"IF(good, {key}, NULL)")
                for key, name in BODY_KEY_TO_COLUMN.items()
            }
        )
        .drop("well_formed", *BODY_KEY_TO_COLUMN)
    )


def to_records(responses_df: DataFrame) -> DataFrame:
    """Convert each response to a quote with its fetch time, or an `error` with tokens redacted."""
    error = coalesce(mask_tokens("failure"), lit(INVALID_RESPONSE))
    return validate_responses(responses_df).withColumns(
        {
            "timestamp": when(expr("good"), format_timestamp("fetched_at")),
            "error": when(expr("NOT good"), error),
        }
    )


def encode_records(records_df: DataFrame) -> DataFrame:
    """Serialize each record, adding `msg_key` (symbol), `msg_value` (UTF-8 JSON) and `msg_time`."""
    quote_json = to_json_object(*QUOTE_FIELDS, numbers=PRICE_FIELDS)
    payload = when(expr("good"), quote_json).otherwise(
        to_json_object("symbol", "error")
    )
    return records_df.withColumns(
        {
            "msg_key": expr("binary(symbol)"),
            "msg_value": payload.cast("binary"),
            "msg_time": expr("coalesce(fetched_at, current_timestamp())"),
        }
    )
