"""Price history: building and storing OHLC bars, and upserting late-arriving quotes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, trunc

from quotemill.functions.clock import (
    CYCLE,
    DAY,
    HOUR,
    WEEK,
    month_start,
    period_start,
    utc_day,
)
from quotemill.operators.bars import merge_bars, build_price_bars
from quotemill.operators.joins import join_lookup
from quotemill.operators.messages import parse_valid_quote_messages
from quotemill.operators.overlap import find_new_quotes
from quotemill.operators.quotes import clean_quotes
from quotemill.schemas import BAR_FIELDS, BAR_SCHEMA, QUOTE_FIELDS, QUOTE_SCHEMA
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.tables import Table
from quotemill.sources.versioned import VersionedTable
from quotemill.workspace import cached, create_temp_folder, short_lived

_BAR_KEY = ["symbol", "day"]
_DAILY_BARS_SCHEMA = f"{BAR_SCHEMA}, day DATE, month DATE"
_MERGED_QUOTES_SCHEMA = f"{QUOTE_SCHEMA}, month DATE"


def overwrite_history(landed: DataFrame, table: Table, period: timedelta = DAY) -> None:
    """Overwrite `table` with bars built from all distinct valid quotes."""
    table.rewrite(lambda _: build_price_bars(clean_quotes(landed), period))


class DailyHistory:
    """Daily bars built from `base` quotes, with support for incremental merges.

    A bar's count cannot distinguish duplicates from new quotes, so merged quotes are stored
    alongside the bars. Both tables are partitioned by month, and a merge rewrites only the affected
    months. If `base` comes from a table partitioned by `day`, it also reads only those months.
    """

    def __init__(self, base: DataFrame, folder: str):
        spark = base.sparkSession
        self._base = base
        self._merged = VersionedTable(
            spark, f"{folder}/merged", _MERGED_QUOTES_SCHEMA, "month"
        )
        self.bars = VersionedTable(spark, f"{folder}/bars", _DAILY_BARS_SCHEMA, "month")

    def build(self) -> None:
        """Recompute all bars from scratch."""
        self.bars.rewrite(
            lambda _: _build_daily_bars(_union_quotes(self._base, self._merged.read()))
        )

    @short_lived()
    def merge(self, quotes: DataFrame) -> None:
        """Upsert the bars affected by `quotes`. Idempotent, and safe to retry after a crash."""
        with cached(
            _with_date_columns(quotes.select(*QUOTE_FIELDS), "timestamp")
        ) as incoming:
            months = self.bars.partitions_of(incoming)
            new_quotes = find_new_quotes(incoming, self._merged.read(partitions=months))
            self._merged.append(_with_date_columns(new_quotes, "timestamp"))

            affected_keys = incoming.select(*_BAR_KEY).distinct()
            known_quotes = _with_date_columns(self._known(months), "timestamp")
            recomputed = _build_daily_bars(
                join_lookup(known_quotes, affected_keys, _BAR_KEY, "left_semi")
            )
            self.bars.rewrite(
                lambda existing: existing.join(
                    affected_keys, _BAR_KEY, "left_anti"
                ).unionByName(recomputed),
                partitions=months,
            )

    def changes_since(self, version: int) -> DataFrame:
        """Return all bars, marked 'inserted', 'updated' or 'unchanged' relative to `version`."""
        previous = self.bars.read(version).selectExpr(*_BAR_KEY, "n_quotes AS n_before")
        action = """CASE WHEN n_before IS NULL THEN 'inserted'
            WHEN n_quotes > n_before THEN 'updated' ELSE 'unchanged' END AS action"""
        joined = self.bars.read().join(previous, _BAR_KEY, "left")
        return joined.selectExpr(*_BAR_KEY, *BAR_FIELDS, action)

    def _known(self, months: list[str]) -> DataFrame:
        base = self._base
        if "day" in base.columns:
            base = base.filter(trunc("day", "month").cast("string").isin(months))
        return _union_quotes(base, self._merged.read(partitions=months))


def _union_quotes(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.select(*QUOTE_FIELDS).union(right.select(*QUOTE_FIELDS))


def _with_date_columns(df: DataFrame, time_col: str) -> DataFrame:
    day = utc_day(time_col)
    return df.withColumns({"day": day, "month": trunc(day, "month")})


def _build_daily_bars(quotes: DataFrame) -> DataFrame:
    bars = build_price_bars(quotes.select(*QUOTE_FIELDS).distinct(), DAY)
    return _with_date_columns(bars.drop("last_time"), "period_start")


def build_multi_resolution_bars(quotes: DataFrame) -> DataFrame:
    """Build five-minute bars in one pass over `quotes`, then roll them up to coarser grains."""
    base_bars = build_price_bars(quotes, CYCLE)
    period_starts = {
        "hour": period_start("period_start", HOUR),
        "day": period_start("period_start", DAY),
        "week": period_start("period_start", WEEK),
        "month": month_start("period_start"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("start"))
        for grain, start in period_starts.items()
    )
    rollups = merge_bars(
        base_bars.select("*", inline(array(*periods))), col("start"), "grain"
    )
    bars = base_bars.withColumn("grain", lit("5min")).unionByName(rollups)
    return bars.select("grain", "symbol", "period_start", *BAR_FIELDS)


def quote_history(
    spark: SparkSession, data_dir: str, period: timedelta = DAY
) -> DataFrame:
    """Store and return OHLC prices and quote counts per ticker and `period` (daily by default)."""
    table = VersionedTable(spark, create_temp_folder(spark, "history"), BAR_SCHEMA)
    overwrite_history(Snapshot(spark, data_dir).landed(), table, period)
    period_col = (
        "period_start" if period % DAY else utc_day("period_start").alias("day")
    )
    return table.read().select("symbol", period_col, *BAR_FIELDS)


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's quotes into the daily bars and return each bar with its merge action."""
    snapshot = Snapshot(spark, data_dir)
    history = DailyHistory(snapshot.quotes(), create_temp_folder(spark, "history"))
    history.build()
    history.merge(parse_valid_quote_messages(snapshot.messages()))
    return history.changes_since(0)


def history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute, hourly, daily, weekly and monthly bars for zoomable charts."""
    return build_multi_resolution_bars(clean_quotes(Snapshot(spark, data_dir).landed()))
