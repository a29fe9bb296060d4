"""Single-factor model: the common factor that explains the most variation in ticker returns."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from quotemill.operators.bars import compute_clipped_returns, build_return_series
from quotemill.operators.matrices import build_return_matrix
from quotemill.sources.snapshot import Snapshot
from quotemill.workspace import materialize

_TOLERANCE = 1e-11


def compute_leading_factor(
    returns: DataFrame, min_days: int = 20, max_cells: int = 2**20
) -> DataFrame:
    """Compute each symbol's loading on the leading singular vector of the uncentred return matrix.

    Symbols far outnumber days, so the vector is computed along the day dimension and then
    projected onto the symbols. Per-symbol data is never collected to the driver. Each in-memory
    matrix is limited to `max_cells` cells or one column, whichever is larger.
    """
    series = materialize(build_return_series(returns, min_days), "series")
    daily_stats = (
        series.selectExpr("inline(arrays_zip(days, returns))")
        .groupBy("days")
        .agg(expr("sum(returns) AS total"), expr("sum(returns * returns) AS squares"))
        .toArrow()
        .sort_by("days")
    )
    days, totals, sum_squares = (column.to_numpy() for column in daily_stats.columns)
    if not sum_squares.any():
        return series.selectExpr("symbol", "0D AS loading", "0D AS explained").limit(0)

    eigenvalue, eigenvector = _compute_leading_day_vector(series, days, max_cells)
    weights = eigenvector * np.copysign(1 / np.sqrt(eigenvalue), eigenvector @ totals)
    loadings = series.mapInArrow(
        partial(_compute_loadings, days, weights, max_cells),
        "symbol STRING, loading DOUBLE",
    )
    return loadings.withColumn("explained", lit(float(eigenvalue / sum_squares.sum())))


def _compute_leading_day_vector(
    series: DataFrame, days: np.ndarray, max_cells: int
) -> tuple[float, np.ndarray]:
    """Compute the largest squared singular value and its vector by subspace iteration.

    A single pass is exact when the basis spans all days, which holds even for years of history.
    """
    basis_size = min(len(days), max(1, max_cells // len(days)))
    product = np.random.default_rng(0).normal(size=(len(days), basis_size))
    while True:
        basis = np.linalg.qr(product).Q
        multiply = partial(_multiply_gram_matrix, days, basis, max_cells)
        partial_sums = series.mapInArrow(multiply, "cell BIGINT, part DOUBLE")
        sums = partial_sums.groupBy("cell").agg(F.sum("part").alias("total"))
        product = (
            sums.toArrow().sort_by("cell")["total"].to_numpy().reshape(basis.shape)
        )
        eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
        eigval = eigvals[-1]
        eigvec = basis @ eigvecs[:, -1]
        if (
            np.linalg.norm(product @ eigvecs[:, -1] - eigval * eigvec)
            <= _TOLERANCE * eigval
        ):
            return eigval, eigvec


def _iter_matrix_blocks(
    days: np.ndarray, max_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    block_size = max(1, max_cells // len(days))
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = batch.slice(start, block_size)
            yield block["symbol"], build_return_matrix(block, days, missing=0.0)


def _multiply_gram_matrix(
    days: np.ndarray,
    basis: np.ndarray,
    max_cells: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    product = np.zeros(basis.shape)
    for _, matrix in _iter_matrix_blocks(days, max_cells, batches):
        product += matrix.T @ (matrix @ basis)
    yield pa.record_batch({"cell": np.arange(product.size), "part": product.ravel()})


def _compute_loadings(
    days: np.ndarray,
    weights: np.ndarray,
    max_cells: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for symbols, matrix in _iter_matrix_blocks(days, max_cells, batches):
        yield pa.record_batch({"symbol": symbols, "loading": matrix @ weights})


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's loading on the leading factor and the share of variation explained."""
    return compute_leading_factor(
        compute_clipped_returns(Snapshot(spark, data_dir).quotes())
    )
