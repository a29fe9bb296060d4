"""Tests for source mixing: targets against exact arithmetic, and pivotal rounding guarantees."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from quotemill.llm import jobs
from quotemill.llm.corpus import explode_groups
from quotemill.llm.mixing import (
    mix_sources,
    build_mixing_plan,
    named_weights,
    cyclic_weights,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, read_rows

SOURCE_DOC_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
CYCLIC_WEIGHTS = cyclic_weights([5, 2, 1])


def n_words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_exact_targets(sizes: dict, budget: Fraction) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: [5, 2, 1][rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while True:
        total_weight = sum(weights.values())
        allocations = {
            source: remaining_budget * weight / total_weight
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_valid_plan(
    plan: list, rows: list[tuple], budget: Fraction = Fraction(3, 2)
) -> None:
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += n_words(text)
    for unit in plan:
        by_source[unit.source].append(unit)
    actual = Counter((u.doc_id, u.size, u.source) for u in plan)
    assert actual == Counter(
        (doc_id, n_words(text), source) for doc_id, text, source in rows
    )
    for source, target in compute_exact_targets(sizes, budget).items():
        units, rate = by_source[source], target / (sizes[source] or 1)
        assert all(u.source_size == sizes[source] for u in units)
        assert all(u.target == pytest.approx(target) for u in units)
        assert all(
            u.taken in (u.size * math.floor(rate), u.size * math.ceil(rate))
            for u in units
        )
        rounding_error = abs(sum(u.taken for u in units) - target)
        assert rounding_error <= max(u.size for u in units) / 2 + 1e-6


def collect_plan(docs, budget: float = 1.5, seed: int = 0) -> list:
    plan = build_mixing_plan(docs, CYCLIC_WEIGHTS, budget, seed=seed)
    return plan.selectExpr("*", "size * copies AS taken").collect()


def test_plan_is_valid_for_sample_corpus(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_valid_plan(jobs.source_mix(spark, sample_dir).collect(), rows)


@pytest.mark.parametrize("budget", [Fraction(3, 2), Fraction(3)])
def test_plan_is_valid_for_edge_case_rows_and_sources(documents, budget):
    sources = ["blank", "blank", "blank", None, "", "a", "B", "Ａ", "😀"]
    rows = [
        (*row, sources[n] if n < 3 else sources[3 + n % 6])
        for n, row in enumerate(EDGE_CASE_ROWS)
    ]
    assert_valid_plan(
        collect_plan(documents(rows, SOURCE_DOC_SCHEMA), float(budget)), rows, budget
    )


def test_multilevel_rounding_of_skewed_source_is_valid_and_deterministic(documents):
    rng = random.Random(1)
    rows = [(n, "w " * rng.randint(1, 9), rng.choice("abbbbbc")) for n in range(7000)]
    docs = documents(rows, SOURCE_DOC_SCHEMA)
    plan = collect_plan(docs)
    assert_valid_plan(plan, rows)
    assert (
        sorted(collect_plan(docs.repartition(5)))
        == sorted(plan)
        != sorted(collect_plan(docs, seed=1))
    )


def test_sampling_probability_is_independent_of_document_length(documents):
    rows = [(n, "w " * [1, 7, 40][n % 3], "only") for n in range(6000)]
    plan = build_mixing_plan(
        documents(rows, SOURCE_DOC_SCHEMA), named_weights({"only": 1}), budget=0.3
    )
    sampling_rates = [
        rate for _, rate in collect_sorted_rows(plan.groupBy("size").avg("copies"))
    ]
    assert np.allclose(sampling_rates, 0.3, atol=0.03)


@pytest.mark.parametrize("budget", [Fraction(2, 5), Fraction(3, 2)])
def test_source_with_heavily_duplicated_row_meets_target(documents, budget):
    rows = [(n, "a few words", "ab"[n % 2]) for n in range(60)] + [
        (None, "x y z", None)
    ] * 101
    docs = documents(rows, SOURCE_DOC_SCHEMA).selectExpr(
        "*", "'extra' AS chunk", "'extra' AS row"
    )
    plan = collect_plan(docs, float(budget))
    assert_valid_plan(plan, rows, budget)
    mixed = mix_sources(docs, CYCLIC_WEIGHTS, float(budget))
    assert mixed.dtypes == docs.dtypes
    expected = [(u.doc_id, u.source, "extra") for u in plan for _ in range(u.copies)]
    assert_rows_equal(mixed.select("doc_id", "source", "chunk"), expected)


def test_large_group_is_exploded_across_partitions(frame):
    groups = frame("doc_id BIGINT, n_rows BIGINT", [(1, 1), (2, 4), (None, 99)])
    rows = (
        explode_groups(groups, lot_rows=4)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    expected = [(1, 0), *((2, n) for n in range(4)), *((None, n) for n in range(99))]
    assert Counter((row.doc_id, row.repeat) for row in rows) == Counter(expected)
    n_tasks = len({row.task for row in rows if row.doc_id is None})
    assert n_tasks >= min(2, groups.sparkSession.sparkContext.defaultParallelism)


def test_mix_sources_repeats_and_drops_whole_rows(documents):
    rows = [
        (1, "a b", "up"),
        (None, "c d", "up"),
        (3, "e f g h", "out"),
        (4, "i j k l", None),
    ]
    docs = documents(rows, SOURCE_DOC_SCHEMA)
    mixed = mix_sources(docs, named_weights({"up": 2, "out": 0}, default=1))
    assert mixed.columns == docs.columns
    assert_rows_equal(
        mixed.select("doc_id", "copies"), [(n, "extra") for n in (1, 1, None, None, 4)]
    )
