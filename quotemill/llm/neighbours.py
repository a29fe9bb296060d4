"""Approximate nearest neighbour search with one-bit quantization (Gao and Long, "RaBitQ", 2024).

Each vector is encoded as the sign bits of its normalized, randomly rotated residual from the
centroid, plus two scalars: the residual norm and the cosine similarity between the signs and the
rotated residual. These give an unbiased inner product estimate with an error bound. Exact distances
are computed only for candidates that the bound cannot prune.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, size

from quotemill.llm.batches import (
    Batches,
    ddl_to_arrow_schema,
    map_batches,
    pack_binary_rows,
    build_record_batch,
    share,
    sum_over_partitions,
    utf8_bytes,
)
from quotemill.workspace import materialize, materialize_measured

_PAIRS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
# Maximum number of elements in a task's intermediate matrices.
_MAX_MATRIX_CELLS = 2**20


@dataclass(frozen=True)
class SearchSettings:
    """Settings for vector indexing and search.

    Codes use one bit per dimension and at least `min_bits`, since the error shrinks with the square
    root of the code length. `confidence` is the error bound in standard deviations. Each task
    processes a query block and a code block of about `block_values` vector components each.
    """

    min_bits: int = 256
    confidence: float = 2.5
    block_values: int = 2**19
    seed: int = 0


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer. `centre` is the data centroid; `rotation` maps to one axis per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def random(cls, centroid: np.ndarray, min_bits: int, seed: int):
        n_bits = 8 * ceil(max(min_bits, len(centroid)) / 8)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, len(centroid)))
        )
        return cls(centroid, basis.T.astype(np.float32))

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rotated unit residuals and the distances from the centroid."""
        residuals = vectors - self.centre
        radii = np.linalg.norm(residuals, axis=1)
        unit_vectors = residuals / np.where(radii > 0, radii, 1)[:, None]
        return unit_vectors.astype(np.float32) @ self.rotation, radii

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return packed sign bits, centroid distances, and cosines between signs and directions."""
        directions, radii = self.directions(vectors)
        alignments = np.abs(directions).sum(axis=1, dtype=float) / np.sqrt(
            directions.shape[1]
        )
        return (
            np.packbits(directions > 0, axis=1),
            radii,
            np.where(radii > 0, alignments, 1.0),
        )


class CodeBlock:
    """Estimates squared distances to encoded vectors."""

    def __init__(self, codes: np.ndarray, radii: np.ndarray, alignments: np.ndarray):
        n_bits = 8 * codes.shape[1]
        self._signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        self._radii = radii
        self._scales = 2 * radii / (alignments * np.sqrt(n_bits))
        self._deviations = (
            2 * radii * np.sqrt((alignments**-2 - 1).clip(1e-9) / (n_bits - 1))
        )

    def estimate(
        self, directions: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated squared distances and standard deviation bounds, one row per query."""
        radii = radii[:, None]
        products = directions @ self._signs.T * self._scales
        return radii**2 + self._radii**2 - radii * products, radii * self._deviations


class VectorIndex:
    """Reusable index of materialized `codes` for a DataFrame with `vec_id` and `embedding` columns.

    Vectors and queries are dropped if their id is null, or their embedding is null, all zeros,
    contains a null or non-finite value, or does not have the most common dimension. Rows are
    deduplicated by id, keeping the minimum embedding. All remaining vectors are indexed. Extra
    columns are ignored.
    """

    def __init__(self, vectors: DataFrame, settings: SearchSettings | None = None):
        self._settings = settings = settings or SearchSettings()
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        self._width, _ = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        vectors, n_vectors = self._prepared(vectors)
        centroid = _sum_embeddings(vectors, self._width) / max(n_vectors, 1)
        quantizer = Quantizer.random(centroid, settings.min_bits, settings.seed)
        self._quantizer = share(vectors.sparkSession, quantizer)
        self._n_blocks = self._blocks_for(n_vectors)
        self.codes = materialize(_encode(vectors, self._quantizer), "codes")

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query.

        The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`, the exact
        Euclidean distance in double precision. Ties go to the smaller id, and a query never matches
        its own id. Every query block is cogrouped with every code block, so neither side is
        broadcast. A query with fewer than `k` candidates returns all of them, or no rows if it has
        none.
        """
        quantizer = self._quantizer
        confidence = self._settings.confidence
        schema = ddl_to_arrow_schema(_PAIRS_SCHEMA)

        def search_tile(query_table: pa.Table, code_table: pa.Table) -> pa.Table:
            results = _search_tile(
                query_table, code_table, quantizer.value, k, confidence
            )
            return pa.Table.from_batches(
                (build_record_batch(columns, schema) for columns in results), schema
            )

        queries, n_queries = self._prepared(queries)
        n_blocks = {
            "query_block": self._blocks_for(n_queries),
            "code_block": self._n_blocks,
        }
        query_tiles = _group_into_tiles(queries, "query_block", "code_block", n_blocks)
        code_tiles = _group_into_tiles(
            self.codes, "code_block", "query_block", n_blocks
        )
        rank = (
            "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
        )
        pairs = query_tiles.cogroup(code_tiles).applyInArrow(search_tile, _PAIRS_SCHEMA)
        return pairs.selectExpr("query_id", rank, "vec_id", "score").filter(
            col("rank") <= k
        )

    def _prepared(self, df: DataFrame) -> tuple[DataFrame, int]:
        valid_vectors = _filter_valid_vectors(df).filter(
            size("embedding") == self._width
        )
        deduplicated = valid_vectors.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )
        return materialize_measured(deduplicated, "vectors", count("*"))

    def _blocks_for(self, n_rows: int) -> int:
        return max(1, ceil(n_rows * self._width / self._settings.block_values))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf'))"""
    )


def _sum_embeddings(vectors: DataFrame, n_dims: int) -> np.ndarray:
    def sum_partition(batches: Batches) -> np.ndarray:
        return sum(
            (_to_embedding_matrix(batch).sum(axis=0) for batch in batches),
            np.zeros(n_dims),
        )

    return sum_over_partitions(vectors.select("embedding"), n_dims, sum_partition)


def _encode(vectors: DataFrame, quantizer: Broadcast) -> DataFrame:
    def encode_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            codes, radii, alignments = quantizer.value.encode(
                _to_embedding_matrix(batch)
            )
            offsets = np.arange(len(codes) + 1) * codes.shape[1]
            yield *batch.columns, pack_binary_rows(
                codes.ravel(), offsets
            ), radii, alignments

    schema = f"{vectors.schema.toDDL()}, code BINARY, radius DOUBLE, alignment DOUBLE"
    return map_batches(vectors, schema, encode_batches)


def _group_into_tiles(
    df: DataFrame, block_col: str, other_block_col: str, n_blocks: dict[str, int]
) -> GroupedData:
    """Hash rows into `block_col`, replicate them across `other_block_col`, and group by both."""
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {n_blocks[block_col]})) AS {block_col}",
        f"explode(sequence(0, {n_blocks[other_block_col] - 1})) AS {other_block_col}",
    ).groupBy("query_block", "code_block")


def _to_embedding_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(batch), -1)
    )


def _search_tile(
    query_table: pa.Table,
    code_table: pa.Table,
    quantizer: Quantizer,
    k: int,
    confidence: float,
) -> Iterator[Sequence]:
    """Yield the `_PAIRS_SCHEMA` columns for each query's `k` nearest vectors in this block."""
    if not len(code_table):
        return
    codes, _ = utf8_bytes(code_table["code"].cast(pa.large_binary()).combine_chunks())
    ids, *scalars = (
        code_table[name].to_numpy() for name in ("vec_id", "radius", "alignment")
    )
    block = CodeBlock(codes.reshape(len(ids), -1), *scalars)
    vectors = _to_embedding_matrix(code_table)

    for batch in query_table.combine_chunks().to_batches(
        max(1, _MAX_MATRIX_CELLS // len(ids))
    ):
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_embedding_matrix(batch)
        estimates, deviations = block.estimate(*quantizer.directions(queries))
        estimates[query_ids[:, None] == ids] = np.inf
        lower_bounds = estimates - confidence * deviations
        query_idx, vec_idx = np.nonzero(
            lower_bounds < _compute_distance_bounds(estimates, queries, vectors, k)
        )
        scores = _compute_distances(queries, query_idx, vectors, vec_idx)
        order = np.lexsort((ids[vec_idx], scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield query_ids[query_idx[top_k]], ids[vec_idx[top_k]], scores[top_k]


def _compute_distance_bounds(
    estimates: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return a strict upper bound on each query's squared distances to its estimated top `k`."""
    if len(vectors) <= k:
        return np.full((len(queries), 1), np.inf)
    top_k = np.argpartition(estimates, k - 1, axis=1)[:, :k]
    query_idx = np.repeat(np.arange(len(queries)), k)
    exact_squared = (
        _compute_distances(queries, query_idx, vectors, top_k.ravel()).reshape(-1, k)
        ** 2
    )
    upper_bounds = np.maximum(
        exact_squared, np.take_along_axis(estimates, top_k, axis=1)
    )
    return np.nextafter(upper_bounds.max(axis=1, keepdims=True), np.inf)


def _compute_distances(
    queries: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray, vec_idx: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(query_idx))
    chunk_size = max(1, _MAX_MATRIX_CELLS // vectors.shape[1])
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances[chunk] = np.linalg.norm(
            queries[query_idx[chunk]] - vectors[vec_idx[chunk]], axis=1
        )
    return distances
