"""Partitioning of return series into tiles (block pairs) so every correlated pair shares a tile.

Series covering the same days become unit vectors once centred and normalized, and their correlation
is their cosine similarity. Series close to a pivot form a cell. By the triangle inequality, a series
far from that pivot cannot correlate with any series in the cell, so it is not replicated there. The
bound does not apply to series covering other days, which are compared against every block.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, desc, explode, lit, xxhash64

from quotemill.operators.matrices import build_return_matrix

# Limits on the data collected for pivot selection. The choice of pivots affects only performance.
_PIVOT_SAMPLE_SIZE = 2048
_MAX_PIVOTS = 256
_ANGLE_TOLERANCE = 1e-6


class _Pivots(NamedTuple):
    """Unit vectors over `days`, each the centre of a cell with angular radius `reach`."""

    days: np.ndarray
    vectors: np.ndarray
    reach: float

    def angles(self, series: pa.RecordBatch) -> np.ndarray:
        """Return each series' angle to each pivot; NaN if it is constant or covers other days."""
        return np.arccos(
            (_to_unit_vectors(series, self.days) @ self.vectors.T).clip(-1, 1)
        )

    def cells(self, angles: np.ndarray) -> np.ndarray:
        """Return the index of the nearest pivot within `reach`, or of the extra catch-all cell."""
        with_catch_all = np.column_stack([angles, np.full(len(angles), self.reach)])
        return np.nanargmin(with_catch_all, axis=1)


def assign_tiles(series: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Add a `block` to the materialized `series`, with one row per `other` block to compare to."""
    n_series = series.count()
    if n_series <= block_size:
        return series.withColumns({"block": lit(0), "other": lit(0)})
    pivots = _choose_pivots(
        series, float(np.arccos(threshold)), n_series // block_size + 1
    )

    cells = series.mapInArrow(partial(_assign_cells, pivots), "cell BIGINT")
    n_blocks = np.zeros(len(pivots.vectors) + 1, np.int64)
    for cell, count in cells.groupBy("cell").count().collect():
        n_blocks[cell] = ceil(count / block_size)
    hashed = series.withColumn("draw", xxhash64("symbol"))
    schema = f"{hashed.schema.toDDL()}, block BIGINT, others ARRAY<BIGINT>"
    assigned = hashed.mapInArrow(partial(_assign_blocks, pivots, n_blocks), schema)
    return assigned.withColumn("other", explode("others")).drop("draw", "others")


def _choose_pivots(series: DataFrame, radius: float, target_count: int) -> _Pivots:
    """Pick pivots by greedy maximum coverage, sampling series with the most common set of days."""
    days, _ = series.groupBy("days").count().orderBy(desc("count"), "days").first()
    has_same_days = array_join("days", ",") == ",".join(map(str, days))
    sample = (
        series.filter(has_same_days)
        .orderBy(xxhash64("symbol"))
        .limit(_PIVOT_SAMPLE_SIZE)
    )
    vectors = _to_unit_vectors(sample.toArrow(), np.array(days))
    in_radius = vectors @ vectors.T >= np.cos(radius)
    pivot_indices = []
    for _ in range(min(target_count, _MAX_PIVOTS)):
        best_idx = in_radius.sum(axis=1).argmax()
        # A cell smaller than a quarter of a block would add more tiles than it prunes.
        if in_radius[best_idx].sum() <= max(1, len(vectors) / target_count / 4):
            break
        pivot_indices.append(best_idx)
        in_radius &= ~in_radius[best_idx]
    return _Pivots(np.array(days), vectors[pivot_indices], radius)


def _to_unit_vectors(series: pa.RecordBatch | pa.Table, days: np.ndarray) -> np.ndarray:
    returns = build_return_matrix(series, days, np.nan)
    returns[pc.list_value_length(series["days"]).to_numpy() != len(days)] = np.nan
    # Subtract the first value before centring to preserve precision for nearly constant series.
    returns -= returns[:, :1]
    returns -= returns.mean(axis=1, keepdims=True)
    with np.errstate(invalid="ignore"):
        return returns / np.linalg.norm(returns, axis=1, keepdims=True)


def _assign_cells(
    pivots: _Pivots, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"cell": pivots.cells(pivots.angles(batch))})


def _assign_blocks(
    pivots: _Pivots, n_blocks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_blocks = np.cumsum(n_blocks) - n_blocks
    for batch in batches:
        angles = pivots.angles(batch)
        cells = pivots.cells(angles)
        blocks = first_blocks[cells] + batch["draw"].to_numpy() % n_blocks[cells]
        is_pruned = angles > 2 * pivots.reach + _ANGLE_TOLERANCE
        is_candidate = np.column_stack([~is_pruned, np.ones(len(batch), bool)]).repeat(
            n_blocks, axis=1
        )
        offsets = np.append(0, is_candidate.sum(axis=1).cumsum())
        other_blocks = pa.ListArray.from_arrays(offsets, is_candidate.nonzero()[1])
        yield batch.append_column("block", pa.array(blocks)).append_column(
            "others", other_blocks
        )
