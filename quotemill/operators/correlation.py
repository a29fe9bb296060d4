"""Find all highly correlated symbol pairs without materializing a row for every pair.

Each pair is correlated over its own overlapping days, so hashing whole series would miss matches.
Instead, symbols are partitioned into blocks. Each task compares a pair of blocks (a tile) using a
few matrix products and emits only qualifying pairs. Tiles are pruned up front using an exact bound.
If none can be pruned, computation is quadratic in the number of symbols. Memory per task stays
constant, and neither cost depends on the number of quotes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from quotemill.operators.matrices import build_return_matrix, find_shared_days
from quotemill.operators.tiles import assign_tiles

PAIRS_SCHEMA = "symbol_a STRING, symbol_b STRING, n_days BIGINT, correlation DOUBLE"

# Pairs are screened in float32. If at least this fraction of a sum of squares remains after
# centring, the error in the screened correlation is less than the margin times the number of days.
_TRUSTED_SHARE = 0.05
_MARGIN_PER_DAY = 100 * float(np.finfo(np.float32).eps)
_EPSILON = 1e-15
# Screen this many pairs per batch so that the matrices fit in the CPU cache.
_PAIRS_PER_STRIP = 2**17
_VERIFICATION_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CorrelationSearch:
    """Find pairs with at least `min_days` overlapping days and Pearson correlation >= `threshold`.

    The input should be the materialized output of `build_return_series`, because it is counted
    before the search runs.
    """

    min_days: int = 30
    threshold: float = 0.8
    block_size: int = 8192

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def pairs(self, series_df: DataFrame) -> DataFrame:
        """Return all qualifying pairs, with `symbol_a` sorting before `symbol_b`."""
        return self._per_tile(series_df, self._tile_pairs, PAIRS_SCHEMA)

    def links(self, series_df: DataFrame) -> DataFrame:
        """Return a compact `member`-to-`root` edge list with the same connectivity as `pairs`."""
        return self._per_tile(series_df, self._tile_links, "member STRING, root STRING")

    def _per_tile(
        self,
        series_df: DataFrame,
        search_fn: Callable[[pa.Table], Iterator[pa.Table]],
        schema: str,
    ) -> DataFrame:
        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for result in search_fn(pa.Table.from_batches(batches).sort_by("symbol")):
                yield from result.to_batches()

        n_blocks = max(1, ceil(series_df.count() / self.block_size))
        n_tasks = max(n_blocks, series_df.sparkSession.sparkContext.defaultParallelism)
        tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
        return (
            assign_tiles(series_df, self.threshold, self.block_size)
            .withColumns(tile_keys)
            .repartition(min(n_tasks, n_blocks * (n_blocks + 1) // 2), *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(process_tile, schema)
        )

    def _tile_pairs(self, tile: pa.Table) -> Iterator[pa.Table]:
        column_names = ["symbol_a", "symbol_b", "n_days", "correlation"]
        for a, b, *metrics in self._search(tile):
            symbols = (
                tile["symbol"].take(idx) for idx in (np.minimum(a, b), np.maximum(a, b))
            )
            yield pa.table([*symbols, *metrics], column_names)

    def _tile_links(self, tile: pa.Table) -> Iterator[pa.Table]:
        """Link each symbol to the smallest symbol in its connected component within the tile."""
        root = np.arange(len(tile))
        for a, b, _, _ in self._search(tile):
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
        members = np.flatnonzero(root != np.arange(len(tile)))
        symbols = tile["symbol"]
        yield pa.table(
            {"member": symbols.take(members), "root": symbols.take(root[members])}
        )

    def _search(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of row indices, overlapping day counts and correlations for matches."""
        returns = build_return_matrix(tile, find_shared_days(tile), np.nan)
        block = tile["block"].to_numpy()
        other = tile["other"].to_numpy()
        eligible = (~np.isnan(returns)).sum(axis=1) >= self.min_days
        left, right = (
            np.flatnonzero(eligible & side) for side in (block <= other, block >= other)
        )
        for i, j in self._screen(returns[left], returns[right]):
            dedup_mask = (i < j) | (block[0] != other[0])
            candidates = np.column_stack([left[i[dedup_mask]], right[j[dedup_mask]]])
            for start in range(0, len(candidates), _VERIFICATION_BATCH_SIZE):
                a, b = candidates[start : start + _VERIFICATION_BATCH_SIZE].T
                n_days, correlation = _pearson(returns[a], returns[b])
                is_match = correlation >= self.threshold
                yield a[is_match], b[is_match], n_days[is_match], correlation[is_match]

    def _screen(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate pair indices, allowing a margin for rounding error."""
        if not left.size or not right.size:
            return
        y, has_y = (matrix.T.copy() for matrix in _normalize_returns(right))
        y_squared = y**2
        cutoff = self.threshold - _MARGIN_PER_DAY * len(y)
        normalized = _normalize_returns(left)
        batch_size = ceil(_PAIRS_PER_STRIP / len(right))
        for start in range(0, len(left), batch_size):
            x, has_x = (matrix[start : start + batch_size] for matrix in normalized)
            n = has_x @ has_y
            sum_x = x @ has_y
            sum_y = has_x @ y
            sum_sq_x = n * (x**2 @ has_y)
            sum_sq_y = n * (has_x @ y_squared)
            var_x = sum_sq_x - sum_x**2
            var_y = sum_sq_y - sum_y**2
            is_correlated = n * (x @ y) - sum_x * sum_y >= cutoff * np.sqrt(
                np.abs(var_x * var_y)
            )
            is_unstable = var_x <= _TRUSTED_SHARE * sum_sq_x + _EPSILON
            is_unstable |= var_y <= _TRUSTED_SHARE * sum_sq_y + _EPSILON
            i, j = np.nonzero((n >= self.min_days) & (is_correlated | is_unstable))
            yield i + start, j


def _normalize_returns(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return median-centred rows scaled to [-1, 1] with gaps zero-filled, and a validity mask."""
    centred = np.nan_to_num(returns - np.nanmedian(returns, axis=1, keepdims=True))
    scale = np.abs(centred).max(axis=1, keepdims=True)
    scaled = centred / np.where(scale > 0, scale, 1)
    return scaled.astype(np.float32), (~np.isnan(returns)).astype(np.float32)


def _pearson(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise overlapping day counts and correlations (NaN if either row is constant)."""
    overlap = ~np.isnan(x + y)
    n_days = overlap.sum(axis=1)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Shift by an observed value first so that a constant row becomes exactly zero.
        offset = np.take_along_axis(
            values, overlap.argmax(axis=1, keepdims=True), axis=1
        )
        shifted = np.where(overlap, values - offset, 0)
        return np.where(overlap, shifted - (shifted.sum(axis=1) / n_days)[:, None], 0)

    dx, dy = subtract_mean(x), subtract_mean(y)
    with np.errstate(invalid="ignore"):
        corr = (
            (dx * dy).sum(axis=1)
            / np.linalg.norm(dx, axis=1)
            / np.linalg.norm(dy, axis=1)
        )
    return n_days, np.minimum(corr, 1)
