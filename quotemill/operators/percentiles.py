"""Compute exact percentiles for groups that may be too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from quotemill.operators.joins import join_lookup


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    bin_width: int,
) -> DataFrame:
    """Compute nearest-rank percentiles of the integer column `value_col` for each group.

    Each output column `p<percent>` holds the value at rank ceil(percent * n / 100). A histogram
    locates the bin containing each rank, and only the distinct values in those bins (at most
    `bin_width` each) are sorted. Nulls are ignored. `df` is read twice.
    """
    binned_df = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys, value_col, f"{value_col} - pmod({value_col}, {bin_width}) AS bin"
    )
    group_window = Window.partitionBy(*keys)
    target_bins_df = (
        binned_df.groupBy(*keys, "bin")
        .agg(count("*").alias("n_bin"))
        .withColumns(
            {
                "n_group": F.sum("n_bin").over(group_window),
                "n_through": F.sum("n_bin").over(group_window.orderBy("bin")),
            }
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn(
            "rank_in_bin", expr("(percent * n_group + 99) DIV 100 - n_through + n_bin")
        )
        .filter("rank_in_bin BETWEEN 1 AND n_bin")
    )
    value_window = Window.partitionBy(*keys, "percent").orderBy(value_col)
    return (
        join_lookup(binned_df, target_bins_df, [*keys, "bin"])
        .groupBy(*keys, "percent", "rank_in_bin", value_col)
        .agg(count("*").alias("n_equal"))
        .withColumn("n_through", F.sum("n_equal").over(value_window))
        .filter("n_through >= rank_in_bin")
        .groupBy(*keys)
        .agg(
            *(
                expr(f"min(IF(percent = {p}, {value_col}, NULL)) AS p{p}")
                for p in percentiles
            )
        )
    )
