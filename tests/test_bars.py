"""Tests for OHLC bars over arbitrary periods and their packed (timestamp, price) sort key."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from quotemill.functions.clock import HOUR
from quotemill.operators.bars import build_price_bars
from quotemill.plans.market.daily import adjust_for_splits
from quotemill.schemas import BAR_FIELDS
from quotemill.sources.snapshot import Snapshot
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql


def test_bars_distinguish_adjacent_prices_and_timestamps_at_all_magnitudes(frame):
    rng = random.Random(2)
    bit_patterns = [
        1,
        0x7F7FFFFE,
        *((exponent << 23) - 1 for exponent in range(1, 255)),
    ]
    bit_patterns += rng.sample(range(1, 0x7F7FFFFF), 200)
    min_price, max_price = np.array([1, 0x7F7FFFFF], np.int32).view(np.float32).tolist()
    quotes, expected = [], []
    for pattern in bit_patterns:
        low, high = np.array([pattern, pattern + 1], np.int32).view(np.float32).tolist()
        first = datetime(2025, 1, 1)
        last = datetime(2025, 1, 1, 0, 59, 59, 999_999)
        microsecond = timedelta(microseconds=1)
        ticks = [
            (high, first),
            (low, first),
            (min_price, first + microsecond),
            (max_price, last - microsecond),
        ]
        ticks += [(high, last), (low, last)]
        quotes += [(str(pattern), *tick) for tick in rng.sample(ticks, len(ticks))]
        expected.append((str(pattern), low, high))
    quotes_df = frame("symbol STRING, price FLOAT, timestamp TIMESTAMP", quotes)
    bars = build_price_bars(quotes_df, HOUR)
    assert collect_sorted_rows(
        bars.select("symbol", "bar_open", "bar_close")
    ) == sorted(expected)


def test_bars_order_double_prices_without_precision_loss(frame):
    quotes = [("A", 1 + step * 2**-52, datetime(2025, 1, 1)) for step in (1, 0, 3, 2)]
    bars = build_price_bars(
        frame("symbol STRING, price DOUBLE, timestamp TIMESTAMP", quotes), HOUR
    )
    assert collect_sorted_rows(bars.select("bar_open", "bar_close")) == [
        (1, 1 + 3 * 2**-52)
    ]


@pytest.mark.parametrize("minutes", [1, 45, 240])
def test_bars_match_sql_for_arbitrary_periods(spark, awkward_dir, minutes):
    expected = run_sql(
        awkward_dir,
        f"""SELECT symbol, time_bucket(INTERVAL {minutes} MINUTE, timestamp),
                   first(price ORDER BY timestamp, price), max(price), min(price),
                   last(price ORDER BY timestamp, price), count(*)
            FROM valid_quotes GROUP BY ALL""",
        uses="valid_quotes",
    )
    bars = build_price_bars(
        Snapshot(spark, awkward_dir).quotes(), timedelta(minutes=minutes)
    )
    assert_rows_equal(
        bars.select("symbol", "period_start", *BAR_FIELDS),
        collect_sorted_rows(expected),
    )


def test_adjusts_for_splits_and_ignores_price_outliers(frame):
    prices = [100.0, 102.0, 50.0, 51.0, 25.0, 50.0, 49.0, 500.0, 490.0]
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(len(prices))]
    closes = frame(
        "symbol STRING, day DATE, close FLOAT", zip("A" * len(days), days, prices)
    )
    *_, ratios, adjusted = zip(*collect_sorted_rows(adjust_for_splits(closes)))
    assert ratios == (None, None, 2, None, None, None, None, 0.1, None)
    assert adjusted == pytest.approx([500, 510, 500, 510, 250, 500, 490, 500, 490])
