"""Test approximate quantiles and distinct counts against exact results."""

from bisect import bisect_left, bisect_right

from quotemill.plans.market.daily import (
    estimate_monthly_quantiles,
    price_quantiles_approx,
)
from quotemill.plans.monitoring.landed import (
    distinct_counts_approx,
    estimate_distinct_counts,
)
from tests.comparing import collect_sorted_rows, run_sql


def assert_quantiles(estimates: list[float], sorted_prices: list[float]) -> None:
    n = len(sorted_prices)
    for q, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
        ranks = range(
            bisect_left(sorted_prices, estimate) + 1,
            bisect_right(sorted_prices, estimate) + 1,
        )
        assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT symbol, date_trunc('month', day)::DATE, count(*), list(price ORDER BY price)
           FROM valid_quotes GROUP BY ALL""",
        uses="valid_quotes",
    )
    estimated = collect_sorted_rows(price_quantiles_approx(spark, data_dir))
    for actual, expected in zip(estimated, collect_sorted_rows(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert_quantiles(actual[3:], expected[3])


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT last_day, count(*) FILTER (day = last_day),
                  count(DISTINCT symbol) FILTER (day = last_day),
                  count(DISTINCT (symbol, timestamp)) FILTER (day = last_day),
                  count(DISTINCT symbol), count(DISTINCT (symbol, timestamp))
           FROM (SELECT DISTINCT day AS last_day FROM valid_quotes)
           JOIN valid_quotes ON day BETWEEN last_day - 6 AND last_day GROUP BY ALL""",
        uses="valid_quotes",
    )
    estimated = collect_sorted_rows(distinct_counts_approx(spark, data_dir))
    for actual, expected in zip(estimated, collect_sorted_rows(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert all(
            abs(a - b) <= max(2, 0.05 * b) for a, b in zip(actual[2:], expected[2:])
        )


def test_estimates_stay_accurate_for_groups_exceeding_sketch_size(spark):
    n = 300_000
    quotes = spark.range(n).selectExpr(
        "'HOT' AS symbol",
        f"float(id * 7919 % {n}) AS price",
        "timestamp_millis(id) AS timestamp",
    )
    assert abs(estimate_distinct_counts(quotes).first().polls_week - n) <= 0.05 * n
    assert_quantiles(estimate_monthly_quantiles(quotes).first()[3:], list(range(n)))
