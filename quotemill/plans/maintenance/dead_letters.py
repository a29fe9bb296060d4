"""Recovery of quotes from dead-letter messages that fail validation only on formatting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnotnull, isnull, when

from quotemill.functions import json_text
from quotemill.functions.clock import format_precise_timestamp, parse_timestamp
from quotemill.operators.messages import MESSAGE_TEXT_EXPR, is_error, parse_messages
from quotemill.operators.quotes import defect, with_parsed_timestamp
from quotemill.schemas import (
    LANDED_SCHEMA,
    PRICE_FIELDS,
    POSITION_FIELDS,
    POSITION_SCHEMA,
    QUOTE_FIELDS,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.versioned import VersionedTable
from quotemill.workspace import materialize, create_temp_folder

DEAD_LETTER_SCHEMA = f"{POSITION_SCHEMA}, msg_value BINARY"


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages that are neither a valid quote nor an error record."""
    rejected = with_parsed_timestamp(parse_messages(messages)).filter(
        isnotnull(defect()) & ~is_error()
    )
    return rejected.select(*POSITION_FIELDS, "msg_value")


def repair_dead_letters(rejected: DataFrame) -> DataFrame:
    """Parse `rejected` leniently, adding a `repaired` flag and, where true, the six quote fields.

    Accepts a single object wrapped in an array, case-insensitive keys, quoted decimal numbers
    and timestamps in epoch seconds. Malformed JSON is not repaired.
    """
    tokens = {
        name: json_text.member("members", name, ignore_case=True)
        for name in QUOTE_FIELDS
    }
    return (
        rejected.withColumn(
            "unwrapped", json_text.unwrap_singleton_array(MESSAGE_TEXT_EXPR)
        )
        .withColumn("members", json_text.members("unwrapped"))
        .withColumns(tokens)
        .withColumns(
            {name: json_text.token_text(name) for name in ("symbol", "timestamp")}
        )
        .withColumns({name: _parse_number_lenient(name) for name in PRICE_FIELDS})
        .withColumn("timestamp", _parse_timestamp_lenient("timestamp"))
        .withColumn("repaired", isnull(defect()))
        .withColumns(
            {name: expr(f"IF(repaired, {name}, NULL)") for name in QUOTE_FIELDS}
        )
        .drop("unwrapped", "members")
    )


def _parse_number_lenient(token_col: str) -> Column:
    text = json_text.token_text(token_col)
    decimal = when(text.rlike(r"\A-?[0-9]+([.][0-9]+)?\z"), text).try_cast("float")
    return coalesce(decimal, json_text.token_number(token_col).cast("float"))


def _parse_timestamp_lenient(text_col: str) -> Column:
    from_epoch = rf"timestamp_seconds(bigint(IF({text_col} RLIKE r'\A[0-9]{{10}}\z', {text_col}, NULL)))"
    return coalesce(expr(from_epoch), parse_timestamp(text_col))


def repair(messages: DataFrame, output_dir: str) -> DataFrame:
    """Attempt to repair all dead letters and return the outcome for each.

    Repaired quotes are written to `output_dir`/recovered as landed rows, and the rest to
    `output_dir`/quarantine with their raw bytes. Both are overwritten, so reruns are idempotent.
    """
    spark = messages.sparkSession
    attempts = materialize(repair_dead_letters(dead_letters(messages)), "repairs")
    recovered = attempts.filter("repaired").withColumn(
        "timestamp", format_precise_timestamp("timestamp")
    )
    quarantined = attempts.filter("NOT repaired")
    VersionedTable(spark, f"{output_dir}/recovered", LANDED_SCHEMA).rewrite(
        lambda _: recovered
    )
    VersionedTable(spark, f"{output_dir}/quarantine", DEAD_LETTER_SCHEMA).rewrite(
        lambda _: quarantined
    )
    return attempts.select(*POSITION_FIELDS, "repaired", *QUOTE_FIELDS)


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected message with the quote recovered by lenient parsing, if any."""
    return repair(
        Snapshot(spark, data_dir).messages(), create_temp_folder(spark, "dead-letters")
    )
