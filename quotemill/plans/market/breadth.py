"""Compare tickers with each other and with the overall market."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, product, row_number

from quotemill.operators.bars import close_returns, build_return_series
from quotemill.operators.components import connected_components
from quotemill.operators.correlation import CorrelationSearch
from quotemill.operators.joins import join_lookup
from quotemill.sources.snapshot import Snapshot
from quotemill.workspace import materialize


def rank_movers(returns_df: DataFrame, top: int = 10) -> DataFrame:
    """Rank each day's `top` gainers and losers. Spark limits each task before the shuffle."""
    rank_window = Window.partitionBy("day", "side").orderBy(
        F.abs("day_return").desc(), "symbol"
    )
    return (
        returns_df.filter("day_return <> 0")
        .withColumn("side", expr("IF(day_return > 0, 'gainer', 'loser')"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(f"rank <= {top}")
        .select("day", "side", "rank", "symbol", "close", "day_return")
    )


def compute_equal_weight_index(returns_df: DataFrame, base: float = 100.0) -> DataFrame:
    """Count daily advancers and decliners, and compound the mean return into an index.

    The unpartitioned window only processes one row per day.
    """
    growth = product(expr("1 + mean_return")).over(Window.orderBy("day"))
    return (
        returns_df.groupBy("day")
        .agg(
            expr("count_if(day_return > 0) AS n_up"),
            expr("count_if(day_return < 0) AS n_down"),
            expr("count_if(day_return = 0) AS n_flat"),
            expr("avg(day_return) AS mean_return"),
        )
        .withColumn("index_level", growth * base)
    )


def regress_on_market(returns_df: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on the mean market return."""
    returns_df = materialize(
        returns_df.select("symbol", "day", "day_return"), "returns"
    )
    market_df = returns_df.groupBy("day").agg(avg("day_return").alias("market"))
    market_varies = "min(market) < max(market)"
    both_vary = f"{market_varies} AND min(day_return) < max(day_return)"
    return (
        join_lookup(returns_df, market_df, ["day"])
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_days"),
            expr(f"IF({market_varies}, regr_slope(day_return, market), NULL) AS beta"),
            expr(
                f"IF({market_varies}, regr_intercept(day_return, market), NULL) AS alpha"
            ),
            expr(f"IF({both_vary}, regr_r2(day_return, market), NULL) AS r_squared"),
        )
        .filter(f"n_days >= {min_days}")
    )


def find_correlated_groups(
    returns_df: DataFrame, search: CorrelationSearch
) -> DataFrame:
    """Group correlated symbols into connected components, labelled by first symbol and size."""
    series_df = materialize(build_return_series(returns_df, search.min_days), "series")
    roots_df = connected_components(search.links(series_df)).withColumnRenamed(
        "member", "symbol"
    )
    labelled_df = series_df.join(roots_df, "symbol", "left").selectExpr(
        "symbol", "coalesce(root, symbol) AS root"
    )
    return join_lookup(
        labelled_df, roots_df.groupBy("root").count(), ["root"], "left"
    ).selectExpr(
        "symbol", "root AS group_symbol", "coalesce(count, 0) + 1 AS group_size"
    )


def top_movers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each day's `top` gainers and losers."""
    return rank_movers(close_returns(Snapshot(spark, data_dir).quotes()), top)


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily advance/decline counts and an equal-weight index with a base of 100."""
    return compute_equal_weight_index(close_returns(Snapshot(spark, data_dir).quotes()))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beta, alpha and R squared against the market mean for tickers with 20+ returns."""
    return regress_on_market(close_returns(Snapshot(spark, data_dir).quotes()))


def correlated_pairs(
    spark: SparkSession, data_dir: str, min_days: int = 30, threshold: float = 0.8
) -> DataFrame:
    """Find ticker pairs with return correlation >= `threshold` over >= `min_days` shared days."""
    series_df = build_return_series(
        close_returns(Snapshot(spark, data_dir).quotes()), min_days
    )
    return CorrelationSearch(min_days, threshold).pairs(
        materialize(series_df, "series")
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, min_days: int = 30, threshold: float = 0.8
) -> DataFrame:
    """Return the connected components of correlated pairs, each labelled by its first symbol."""
    returns_df = close_returns(Snapshot(spark, data_dir).quotes())
    return find_correlated_groups(returns_df, CorrelationSearch(min_days, threshold))
