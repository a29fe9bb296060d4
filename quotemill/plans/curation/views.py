"""SQL access to the landed table and its history."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.clock import DAY, utc_day
from quotemill.operators.bars import build_price_bars
from quotemill.operators.quotes import clean_quotes, valid_quotes
from quotemill.sources.snapshot import Snapshot

TICKER_OVERVIEW_SQL = """
WITH bars AS (
    SELECT *, lag(bar_close) OVER (PARTITION BY symbol ORDER BY day) AS prev_close
    FROM quote_history
),
summaries AS (
    SELECT symbol, max(day) AS last_day, max_by(bar_close, day) AS last_close,
           max_by(prev_close, day) AS prev_close, max(bar_high) AS top_price,
           min(bar_low) AS bottom_price, count(*) AS n_days
    FROM bars GROUP BY symbol
),
volumes AS (SELECT symbol, count(*) AS n_landed FROM landed_quotes GROUP BY symbol)
SELECT * FROM summaries JOIN volumes USING (symbol)
"""


def register_views(landed: DataFrame) -> None:
    """Register the temp views `landed_quotes`, `clean_quotes` and `quote_history` over `landed`.

    The history view has daily prices but no counts. Duplicates cannot affect those prices, so the
    view skips deduplication and avoids its shuffle.
    """
    landed.createOrReplaceTempView("landed_quotes")
    clean_quotes(landed).createOrReplaceTempView("clean_quotes")
    bars = build_price_bars(valid_quotes(landed), DAY).withColumn(
        "day", utc_day("period_start")
    )
    history = bars.select(
        "symbol", "day", "bar_open", "bar_high", "bar_low", "bar_close"
    )
    history.createOrReplaceTempView("quote_history")


def quote_sql(
    spark: SparkSession, data_dir: str, sql: str = TICKER_OVERVIEW_SQL
) -> DataFrame:
    """Run `sql` against the registered views; by default, return one summary row per ticker."""
    register_views(Snapshot(spark, data_dir).landed())
    return spark.sql(sql)
