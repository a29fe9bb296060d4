"""Test correlated pair search and grouping when symbols span multiple blocks."""

import random
from itertools import combinations

import numpy as np

from quotemill.operators.bars import close_returns, build_return_series
from quotemill.operators.components import connected_components
from quotemill.operators.correlation import CorrelationSearch
from quotemill.operators.tiles import assign_tiles
from quotemill.plans.market.breadth import (
    comovement_groups,
    correlated_pairs,
    find_correlated_groups,
)
from quotemill.sources.snapshot import Snapshot
from tests.comparing import assert_matches_definition, assert_rows_equal

SERIES_SCHEMA = "symbol STRING, days ARRAY<INT>, returns ARRAY<DOUBLE>"
SMALL_BLOCK_SEARCH = CorrelationSearch(block_size=4)


def test_pairs_are_independent_of_block_size(spark, data_dir):
    series = build_return_series(close_returns(Snapshot(spark, data_dir).quotes()), 30)
    pairs = SMALL_BLOCK_SEARCH.pairs(series).toArrow()
    assert len(pairs) > 0
    assert_matches_definition(pairs, correlated_pairs, data_dir)


def test_groups_are_independent_of_block_size(spark, awkward_dir):
    returns = close_returns(Snapshot(spark, awkward_dir).quotes())
    assert_matches_definition(
        find_correlated_groups(returns, SMALL_BLOCK_SEARCH),
        comovement_groups,
        awkward_dir,
    )


def test_correlation_uses_only_overlapping_days(spark):
    small_returns = [1e-9 * (i % 3) for i in range(30)]
    series = spark.createDataFrame(
        [
            ("early", list(range(30)), small_returns),
            (
                "wild later",
                list(range(90)),
                small_returns + [1e6 + i for i in range(60)],
            ),
            ("flat early", list(range(60)), [0.1] * 30 + [0.3, -0.2] * 15),
        ],
        SERIES_SCHEMA,
    )
    assert_rows_equal(
        CorrelationSearch().pairs(series), [("early", "wild later", 30, 1.0)]
    )


def test_each_long_chain_forms_one_connected_component(frame):
    chains = [
        random.Random(4).sample(range(start, start + 40), 40) for start in (0, 100)
    ]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    components = connected_components(frame("member INT, root INT", edges))
    assert_rows_equal(
        components,
        [(n, min(chain)) for chain in chains for n in chain if n > min(chain)],
    )


def test_float32_prefilter_has_no_false_negatives_across_scales(spark):
    rng = np.random.default_rng(7)
    common_factor, rows = rng.normal(size=50), []
    for i in range(90):
        returns = (common_factor + rng.normal(size=50) / 2) * 10 ** rng.uniform(
            -6, 0
        ) + rng.choice([0, 5])
        if i % 3 == 0:
            returns[rng.integers(50)] = 10 ** rng.uniform(0, 70)
        days = np.flatnonzero(rng.random(50) < 0.85)
        rows.append((f"S{i:02}", days.tolist(), returns[days].tolist()))
    series = spark.createDataFrame(rows, SERIES_SCHEMA)
    assert_rows_equal(
        CorrelationSearch(block_size=40).pairs(series), brute_force_pairs(rows)
    )


def test_prunes_tiles_between_uncorrelated_sectors_without_losing_pairs(spark):
    rng, rows = np.random.default_rng(8), []
    sectors = rng.normal(size=(6, 60))
    for i in range(200):
        factor_returns = sectors[i % 6] + (i >= 180) * rng.uniform(0.3, 1) * sectors[0]
        returns = factor_returns + rng.normal(size=60) * rng.uniform(0.1, 0.6)
        days = np.arange(i % 50 == 0, 60)
        rows.append((f"S{i:03}", days.tolist(), returns[days].tolist()))
    series = spark.createDataFrame(rows, SERIES_SCHEMA).coalesce(2)
    tile_assignments = assign_tiles(series, 0.8, block_size=20).toArrow()
    assert len(tile_assignments) < 0.5 * len(rows) * len(
        tile_assignments["block"].unique()
    )
    assert_rows_equal(
        CorrelationSearch(block_size=20).pairs(series), brute_force_pairs(rows)
    )


def brute_force_pairs(rows: list[tuple]) -> list[tuple]:
    expected = []
    for (a, days_a, returns_a), (b, days_b, returns_b) in combinations(rows, 2):
        days, indices_a, indices_b = np.intersect1d(days_a, days_b, return_indices=True)
        correlation = np.corrcoef(
            np.take(returns_a, indices_a), np.take(returns_b, indices_b)
        )[0, 1]
        if len(days) >= 30 and correlation >= 0.8:
            expected.append((a, b, len(days), correlation))
    return expected
