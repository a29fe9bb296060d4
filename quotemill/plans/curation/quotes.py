"""Cleaning and enrichment jobs for the landed table."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.quotes import (
    clean_quotes,
    enrich_quotes,
    with_parsed_timestamp,
)
from quotemill.sources.snapshot import Snapshot


def quote_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid quotes in the landed table, with parsed timestamps."""
    return clean_quotes(Snapshot(spark, data_dir).landed())


def quote_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all landed rows with `day`, `change` and `change_pct` vs. the open, and `day_range`."""
    return enrich_quotes(with_parsed_timestamp(Snapshot(spark, data_dir).landed()))
