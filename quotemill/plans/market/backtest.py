"""Backtest a moving-average crossover strategy on each ticker's history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, expr, first, lag, product, row_number

from quotemill.operators.bars import get_daily_closes
from quotemill.plans.market.daily import adjust_for_splits
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.tables import Table
from quotemill.sources.versioned import VersionedTable
from quotemill.workspace import materialize, create_temp_folder

TRADE_SCHEMA = "symbol STRING, day DATE, action STRING, price DOUBLE"

# The short average must exceed the long one by more than floating-point error, or a flat price
# would trigger trades.
_MIN_CROSSOVER_RATIO = 1.000000001


def backtest_ma_crossover(
    prices_df: DataFrame, short: int = 5, long: int = 20, fee: float = 0.001
) -> DataFrame:
    """Add `action`, `holding`, `equity` and `hold_equity` to rows of `symbol`, `day` and `price`.

    Each symbol starts with 1 in cash and is fully invested while the `short` moving average
    exceeds the `long` one. Trades execute one row after the signal and cost the fraction `fee` of
    equity. The position never depends on the balance, so equity is a cumulative product.
    `hold_equity` is the buy-and-hold benchmark from the first day, without fees.
    """
    window = Window.partitionBy("symbol").orderBy("day")
    short_ma, long_ma = (
        avg("price").over(window.rowsBetween(1 - days, 0)) for days in (short, long)
    )
    signal = (row_number().over(window) >= long) & (
        short_ma > long_ma * _MIN_CROSSOVER_RATIO
    )
    growth = expr(f"IF(held, price / previous, 1) * IF(action IS NULL, 1, {1 - fee}D)")
    return (
        prices_df.withColumns({"signal": signal, "previous": lag("price").over(window)})
        .withColumn("holding", lag("signal", 1, False).over(window))
        .withColumn("held", lag("signal", 2, False).over(window))
        .withColumn(
            "action", expr("IF(holding = held, NULL, IF(holding, 'buy', 'sell'))")
        )
        .withColumn("equity", product(growth).over(window))
        .withColumn("hold_equity", col("price") / first("price").over(window))
        .drop("signal", "previous", "held")
    )


def backtest(
    quotes_df: DataFrame, trades_table: Table, **strategy_params: float
) -> DataFrame:
    """Run `backtest_ma_crossover` on split-adjusted closes and overwrite `trades_table`."""
    closes_df = adjust_for_splits(get_daily_closes(quotes_df))
    prices_df = closes_df.selectExpr("symbol", "day", "adjusted_close AS price")
    results_df = materialize(
        backtest_ma_crossover(prices_df, **strategy_params), "backtest"
    )
    trades_table.rewrite(lambda _: results_df.filter("action IS NOT NULL"))
    return results_df.select(
        "symbol", "day", "action", "holding", "equity", "hold_equity"
    )


def strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    short: int = 5,
    long: int = 20,
    fee: float = 0.001,
    trades: str = "",
) -> DataFrame:
    """Compare a moving-average crossover (5/20 by default) with buy-and-hold per ticker and day.

    Trades are written to a versioned table at `trades`, which defaults to a temporary folder.
    """
    table = VersionedTable(
        spark, trades or create_temp_folder(spark, "trades"), TRADE_SCHEMA
    )
    return backtest(
        Snapshot(spark, data_dir).quotes(), table, short=short, long=long, fee=fee
    )
