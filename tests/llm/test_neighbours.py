"""Test binary quantization against exact distances, and k-NN search against brute force."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quotemill.llm import jobs
from quotemill.llm.neighbours import CodeBlock, Quantizer, SearchSettings, VectorIndex
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import read_rows, make_vector_table
from tests.snapshots import INF, NAN


def brute_force_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        )
        neighbours += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbours


@pytest.fixture
def search(spark):
    def run(rows: list[tuple], k: int, **settings):
        conflicting_columns = dict.fromkeys(
            ["score", "rank", "code", "length"], lit("extra")
        )
        vectors = spark.createDataFrame(make_vector_table(rows)).withColumns(
            conflicting_columns
        )
        return VectorIndex(vectors, SearchSettings(**settings)).search(vectors, k)

    return run


def test_distance_estimates_are_unbiased_bounded_and_prune_most_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(3, 1, size=(5000, 64))
    queries = rng.normal(3, 1, size=(20, 64))
    quantizer = Quantizer.random(vectors.mean(axis=0), 256, seed=0)
    codes, *scalars = quantizer.encode(vectors)
    estimates, deviations = CodeBlock(codes, *scalars).estimate(
        *quantizer.directions(queries)
    )
    exact = ((queries[:, None] - vectors) ** 2).sum(axis=2)
    errors = (estimates - exact) / deviations
    assert codes.shape == (5000, 32) and abs(errors.mean()) < 0.02
    assert errors.std() <= 1 and (errors < 2.5).mean() > 0.99
    assert (estimates - 2.5 * deviations < np.sort(exact)[:, [10]]).mean() < 0.05


def test_recall_on_large_sample(spark, sample_dir):
    corpus_dir = str(Path(sample_dir).with_name("sf0.1"))
    vectors = dict(read_rows(corpus_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 100 == 0], 10)
    actual = collect_sorted_rows(jobs.embedding_neighbours(spark, corpus_dir))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert all(
        distance == pytest.approx(math.dist(vectors[a], vectors[b]))
        for a, _, b, distance in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.99 * len(expected)


def test_multi_block_search_handles_ties_and_duplicate_vectors(search):
    rng = np.random.default_rng(2)
    points = rng.integers(1, 4, size=(90, 6)).astype(float).tolist()
    vectors = {n: points[0 if n % 3 == 0 else n] for n in range(90)}
    actual = search(list(vectors.items()), 5, block_values=200, confidence=5)
    assert_rows_equal(actual, brute_force_neighbours(vectors, list(vectors), 5))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(search):
    valid = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        -3: [2.0**127, -(2.0**127)],
        4: [2.0**-140, 0.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, -INF],
        [1.0, 2.0, 3.0],
    ]
    duplicate_or_null_id_rows = [(1, [1.0, 0.0]), (2, [5.0, 5.0]), (None, [1.0, 1.0])]
    actual = search(
        [*valid.items(), *enumerate(invalid, 10), *duplicate_or_null_id_rows], 10
    )
    assert_rows_equal(actual, brute_force_neighbours(valid, list(valid), 10))


@pytest.mark.parametrize("n_copies", [1, 4])
def test_search_when_all_vectors_equal_centroid(search, n_copies):
    vectors = dict.fromkeys(range(n_copies), [1.0, 2.0])
    assert_rows_equal(
        search(list(vectors.items()), 2),
        brute_force_neighbours(vectors, list(vectors), 2),
    )
