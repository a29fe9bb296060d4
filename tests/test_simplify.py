"""Tests for line simplification against a Douglas-Peucker reference in exact rational arithmetic."""

import random
from fractions import Fraction
from itertools import accumulate, groupby

import pytest

from quotemill.operators.simplify import LineSimplifier
from quotemill.plans.market.intraday import chart_downsample
from tests.comparing import collect_sorted_rows, run_sql

SCHEMA = "line STRING, time BIGINT, price FLOAT"
TOLERANCE = Fraction(1, 1000)


def simplify_line(points: list[tuple]) -> list[tuple]:
    """Return the points retained by Douglas-Peucker. Each tuple must end with (time, price)."""
    abs_tolerance = Fraction(points[0][-1]) * TOLERANCE
    exact_points = [(time, Fraction(price)) for *_, time, price in points]
    retained_indices = {0, len(points) - 1}
    segments = [(0, len(points) - 1)]
    for first, last in segments:
        (t0, p0), (t1, p1) = exact_points[first], exact_points[last]
        deviations = [
            abs(p - p0 - (p1 - p0) * (t - t0) / (t1 - t0))
            for t, p in exact_points[first + 1 : last]
        ]
        if deviations and max(deviations) > abs_tolerance:
            split_index = first + 1 + deviations.index(max(deviations))
            retained_indices.add(split_index)
            segments += [(first, split_index), (split_index, last)]
    return [points[i] for i in sorted(retained_indices)]


def simplify_all_lines(points: list[tuple]) -> list[tuple]:
    lines = groupby(sorted(points), key=lambda point: point[:-2])
    return [point for _, line in lines for point in simplify_line(list(line))]


def test_chart_downsample_matches_reference(spark, data_dir):
    ticks = run_sql(
        data_dir, "SELECT symbol, day, epoch_us(timestamp), price FROM ticks", "ticks"
    )
    expected = [
        (symbol, time, price)
        for symbol, _, time, price in simplify_all_lines(collect_sorted_rows(ticks))
    ]
    simplified = chart_downsample(spark, data_dir).selectExpr(
        "symbol", "unix_micros(timestamp)", "price"
    )
    assert collect_sorted_rows(simplified) == expected


@pytest.mark.parametrize("max_points", [1000, 45], ids=["whole", "split"])
def test_ties_near_ties_and_long_lines_match_reference(frame, max_points):
    rng = random.Random(3)
    end_of_day_micros = 86_399_999_999
    lines = {
        "single": [(0, 5.0)],
        "pair": [(0, 5.0), (1, 9.0)],
        "exactly allowed": [(0, 1000.0), (1, 1001.0), (2, 1000.0)],
        "tie": [(0, 1000.0), (1, 1001.5), (2, 1001.5), (3, 1000.0)],
        "close call": [(0, 1e-20), (1, 3e30), (2, 3e30), (end_of_day_micros, 1e-21)],
        "flat": [(time, 7.0) for time in range(100)],
        "tent": [
            (t, 1000.0 - abs(t - 50) * (t < 75 or 2) + rng.randint(0, 2))
            for t in range(100)
        ],
    }
    points = [(name, *point) for name, line in lines.items() for point in line]
    df = frame(SCHEMA, points)
    simplified = LineSimplifier(["line"], TOLERANCE, max_points).simplify(df)
    assert collect_sorted_rows(simplified) == simplify_all_lines(
        collect_sorted_rows(df)
    )


@pytest.mark.parametrize("n_points", [400, 1601])
def test_long_zigzag_converges_within_four_passes(frame, monkeypatch, n_points):
    passes = []
    original_one_pass = LineSimplifier._one_pass
    monkeypatch.setattr(
        LineSimplifier,
        "_one_pass",
        lambda *args: passes.append(1) or original_one_pass(*args),
    )
    points = [("zigzag", time, 1000.0 + time % 2 * 5) for time in range(n_points)]
    simplified = LineSimplifier(["line"], TOLERANCE, max_points=40).simplify(
        frame(SCHEMA, points)
    )
    assert collect_sorted_rows(simplified) == points and len(passes) <= 4


@pytest.mark.parametrize("max_points", [1000, 120], ids=["whole", "split"])
def test_oscillating_random_walk_and_curved_lines_match_reference(frame, max_points):
    rng = random.Random(4)
    times = list(accumulate(rng.choices([1, 1, 2, 9], k=400)))
    lines = {
        "bouncing": [1000.0 + 2 * rng.randrange(2) for _ in times],
        "wandering": accumulate(rng.choices([-1, 0, 1], k=399), initial=1000.0),
        "curved": [1000.0 + (time - 500) ** 2 / 512 for time in times],
        "short": [1.0, 2.0, 1.0],
    }
    df = frame(
        SCHEMA, [(name, *point) for name in lines for point in zip(times, lines[name])]
    )
    simplified = LineSimplifier(["line"], TOLERANCE, max_points).simplify(df)
    assert collect_sorted_rows(simplified) == simplify_all_lines(
        collect_sorted_rows(df)
    )


def test_convex_line_is_processed_in_bounded_groups(frame, monkeypatch):
    group_sizes = []
    original_thin = LineSimplifier._thin

    def record_group_sizes(self, df, group_cols):
        group_sizes.extend(
            row["count"] for row in df.groupBy(*group_cols).count().collect()
        )
        return original_thin(self, df, group_cols)

    monkeypatch.setattr(LineSimplifier, "_thin", record_group_sizes)
    points = [("bowl", time, 1000.0 + (time - 59.5) ** 2 / 256) for time in range(120)]
    simplified = LineSimplifier(["line"], TOLERANCE, max_points=40).simplify(
        frame(SCHEMA, points)
    )
    assert (
        collect_sorted_rows(simplified) == simplify_line(points)
        and max(group_sizes) <= 80
    )
