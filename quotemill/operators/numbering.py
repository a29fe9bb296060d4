"""Assign row numbers in any sort order without shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from quotemill.operators.joins import join_lookup
from quotemill.operators.series import Series
from quotemill.workspace import materialize

_ROWS_PER_SLICE = 2**18


def _materialize_row_order(df: DataFrame) -> DataFrame:
    """Add partition and row IDs, and materialize them so task retries cannot change the order."""
    id_columns = {
        "chunk": spark_partition_id(),
        "row_id": monotonically_increasing_id(),
    }
    return materialize(df.withColumns(id_columns), "ordered")


def build_sorted_series(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, Series]:
    """Sort `df` by `keys` and `order_by`, and return it with a matching `Series`.

    Slices are bounded by row count, so they stay small even if most rows share a timestamp.
    The input is materialized first, because sampling for the sort would otherwise compute it twice.
    """
    sorted_df = materialize(df, "unordered").orderBy(*keys, *order_by)
    return _materialize_row_order(sorted_df), Series(keys, "row_id", _ROWS_PER_SLICE)


def with_row_numbers(df: DataFrame, counters: Mapping[str, str]) -> DataFrame:
    """Add consecutive, zero-based row numbers per group, following the current row order.

    `counters` maps each output column to its grouping column. A group may span any number of
    partitions, but its rows must be contiguous within each, as after `orderBy` or
    `sortWithinPartitions`.
    """
    indexed_df = numbered_df = _materialize_row_order(df)
    for name, group_col in counters.items():
        running_count = F.sum("n_rows").over(
            Window.partitionBy(group_col).orderBy("chunk")
        )
        offsets_df = (
            indexed_df.groupBy(group_col, "chunk")
            .agg(expr("count(*) AS n_rows"), expr("max(row_id) AS last_id"))
            .select(
                group_col, "chunk", (running_count - expr("last_id + 1")).alias(name)
            )
        )
        numbered_df = join_lookup(numbered_df, offsets_df, [group_col, "chunk"])
    row_numbers = {name: expr(f"row_id + {name}") for name in counters}
    return numbered_df.withColumns(row_numbers).drop("chunk", "row_id")
