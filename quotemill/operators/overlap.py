"""Compare a batch of quotes with a much larger table without shuffling that table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.clock import CYCLE, period_start
from quotemill.operators.joins import join_lookup
from quotemill.schemas import QUOTE_FIELDS


def filter_quotes_in_periods(
    quotes_df: DataFrame, periods_df: DataFrame, period: timedelta
) -> DataFrame:
    """Return quotes in the (`symbol`, `period_start`) buckets of `periods_df`.

    `period` is the duration of each bucket.
    """
    keys = ["symbol", "period_start"]
    keyed_df = quotes_df.withColumn("period_start", period_start("timestamp", period))
    return join_lookup(keyed_df, periods_df.select(*keys), keys, "left_semi").select(
        *quotes_df.columns
    )


def find_overlapping_quotes(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return existing quotes that share a symbol and cycle with an incoming quote."""
    cycles_df = incoming_df.select(
        "symbol", period_start("timestamp", CYCLE).alias("period_start")
    )
    return filter_quotes_in_periods(existing_df, cycles_df.distinct(), CYCLE)


def find_new_quotes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct quotes in `incoming_df` that are not in `existing_df`.

    A single aggregation over the union replaces a distinct and an anti join, and deduplicates
    before the shuffle. `incoming_df` is read twice.
    """
    if existing_df.isEmpty():
        return incoming_df.select(*QUOTE_FIELDS).distinct()
    return (
        incoming_df.selectExpr(*QUOTE_FIELDS, "false AS seen")
        .unionByName(
            find_overlapping_quotes(existing_df, incoming_df).selectExpr(
                *QUOTE_FIELDS, "true AS seen"
            )
        )
        .groupBy(*QUOTE_FIELDS)
        .agg(F.max("seen").alias("seen"))
        .filter("NOT seen")
        .drop("seen")
    )
