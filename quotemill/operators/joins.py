"""Join a large, skewed fact table to a lookup table with one or a few rows per key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    octet_length,
    struct,
    to_json,
)

from quotemill.workspace import materialize_measured

BROADCAST_LIMIT_BYTES = 32 * 2**20
HOT_KEY_ROW_THRESHOLD = 100_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Perform a skew-aware inner, left, semi or anti join of `fact_df` to `lookup_df`.

    `lookup_df` is materialized, and broadcast if its size is at most `broadcast_limit` bytes.
    Otherwise, fact rows are counted per join key. Keys with at least `hot_rows` rows use a
    broadcast join to avoid a shuffle; the rest use a regular join. Lookup rows are not duplicated.
    """
    keys = list(keys)
    row_bytes = octet_length(to_json(struct(*lookup_df.columns)))
    lookup_df, lookup_bytes = materialize_measured(
        lookup_df, "lookup", F.sum(row_bytes)
    )
    if (lookup_bytes or 0) <= broadcast_limit:
        return fact_df.join(broadcast(lookup_df), keys, how)

    hot, n_hot = materialize_measured(
        _find_hot_keys(fact_df, keys, hot_rows), "hot", count("*")
    )
    if not n_hot:
        return fact_df.join(lookup_df, keys, how)
    hot_fact_df, cold_fact_df = _split_by_hot_keys(fact_df, hot, keys)
    hot_lookup_df, _ = _split_by_hot_keys(lookup_df, hot, keys)
    hot_joined_df = hot_fact_df.join(broadcast(hot_lookup_df), keys, how)
    return hot_joined_df.unionByName(cold_fact_df.join(lookup_df, keys, how))


def _find_hot_keys(fact_df: DataFrame, keys: list[str], hot_rows: int) -> DataFrame:
    """Return the most frequent keys with at least `hot_rows` rows, as a `hot_key` struct."""
    counts_df = fact_df.groupBy(struct(*keys).alias("hot_key")).count()
    hot_keys_df = counts_df.filter(col("count") >= hot_rows).orderBy(desc("count"))
    return hot_keys_df.limit(_MAX_HOT_KEYS).select("hot_key")


def _split_by_hot_keys(
    df: DataFrame, hot: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with and without a hot key, using null-safe key comparison."""
    condition = reduce(and_, (df[key].eqNullSafe(hot["hot_key"][key]) for key in keys))
    return tuple(
        df.join(broadcast(hot), condition, how) for how in ("left_semi", "left_anti")
    )
