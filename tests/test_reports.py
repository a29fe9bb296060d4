"""Edge case tests for reports, using small inputs and hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from quotemill.catalog import jobs
from quotemill.sources.versioned import VersionedTable
from tests.comparing import assert_rows_equal
from tests.snapshots import (
    MICROSECOND,
    MINUTE,
    SECOND,
    make_partition_messages,
    quote_json,
    write_snapshot,
)

JOBS = jobs()
TEN_AM = datetime(2025, 1, 6, 10)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, parameters: dict | None = None, **tables):
        data_dir = write_snapshot(tmp_path / "snapshot", **tables)
        return JOBS[name](spark, data_dir, **parameters or {})

    return run_report


def day(offset: int) -> date:
    return TEN_AM.date() + timedelta(days=offset)


def landed(symbol: str, price: float, time: datetime | date) -> tuple:
    return symbol, price, None, None, None, str(time)


def make_close_rows(**series: list[float]) -> list[tuple]:
    return [
        landed(symbol, price, day(n))
        for symbol in series
        for n, price in enumerate(series[symbol])
    ]


def make_response_row(
    request_id: int, symbol: str, time: datetime, status: int = 200
) -> tuple:
    return request_id, symbol, status, '{"c":247.1,"h":1,"l":1,"o":1}', None, time


def make_noisy_quotes(prices: dict[int, float]) -> list[tuple]:
    """Build ticks for A by minutes after 10:00, plus duplicates, lower prices and invalid rows."""
    valid = [
        landed("A", price, TEN_AM + minute * MINUTE) for minute, price in prices.items()
    ]
    lower_priced = [landed("A", 0.5, TEN_AM + minute * MINUTE) for minute in prices]
    # The invalid rows are synthetic test data.
    invalid = [(None,) * 6, landed(None, 9, TEN_AM), landed("A", 9, "junk")]
    return (
        valid * 2
        + lower_priced
        + invalid
        + [landed("A", bad_price, TEN_AM) for bad_price in (None, math.nan, -1)]
    )


def test_consumer_lag(report):
    messages = make_partition_messages(
        [(TEN_AM + MICROSECOND, None), (TEN_AM, None), (TEN_AM + MICROSECOND, None)], 10
    )
    commits = [
        (1, 5, TEN_AM - MICROSECOND),
        (3, 4, TEN_AM),
        (2, 99, TEN_AM),
        (4, 13, TEN_AM + MINUTE),
    ]
    progress = [
        (batch_id, "quotes", 0, end_offset, time)
        for batch_id, end_offset, time in commits
    ]
    lag = report("consumer_lag", topic_messages=messages, stream_progress=progress)
    assert_rows_equal(
        lag.drop("topic", "msg_partition"),
        [
            (1, None, None, None, False),
            (2, 12, 0, 94, False),
            (3, 12, 8, -95, True),
            (4, 13, 0, 9, False),
        ],
    )


def test_delivery_audit(report):
    late = TEN_AM + MINUTE + MICROSECOND
    published = [
        ("A", TEN_AM),
        ("A", TEN_AM + MINUTE),
        ("B", TEN_AM - MICROSECOND),
        ("B", late),
    ]
    requests = [
        ("A", TEN_AM),
        ("B", TEN_AM),
        ("C", late - MINUTE),
        ("D", late - MINUTE + MICROSECOND),
    ]
    audit = report(
        "delivery_audit",
        api_responses=[
            make_response_row(request_id, *request)
            for request_id, request in enumerate(requests)
        ],
        topic_messages=make_partition_messages(
            (time, quote_json(symbol, 247.1, None)) for symbol, time in published
        ),
    )
    assert_rows_equal(
        audit.drop("symbol"),
        [
            (0, 2, TEN_AM, "delivered"),
            (1, 0, None, "lost"),
            (2, 0, None, "lost"),
            (3, 0, None, "pending"),
        ],
    )


def test_landing_latency(report):
    messages = make_partition_messages((TEN_AM + n * SECOND, None) for n in range(5))
    progress = [
        (1, "quotes", 0, 2, TEN_AM + SECOND / 2),
        (2, "quotes", 0, 4, TEN_AM + MINUTE),
    ]
    latency = report(
        "landing_latency", topic_messages=messages, stream_progress=progress
    )
    assert_rows_equal(latency, [("quotes", TEN_AM, 5, 1, 0.5, 58.0, 58.0)])


def test_request_rate_peaks(report):
    window_start = TEN_AM - MINUTE + MICROSECOND
    times = [TEN_AM - MINUTE, window_start, TEN_AM, TEN_AM, *[TEN_AM + MINUTE] * 3]
    responses = [
        make_response_row(n, "A", time, 429 if n == 2 else 200)
        for n, time in enumerate(times)
    ]
    peaks = report("request_rate_peaks", api_responses=responses)
    assert_rows_equal(
        peaks,
        [(TEN_AM - 60 * MINUTE, 2, 0, 2, window_start), (TEN_AM, 5, 1, 3, TEN_AM)],
    )


def test_cycle_completeness(report):
    complete_cycle = [TEN_AM + n * SECOND for n in range(9)] + [
        TEN_AM + 5 * MINUTE - MICROSECOND
    ]
    duplicate_times = [TEN_AM + 5 * MINUTE + n % 9 * SECOND for n in range(18)]
    times = [
        *complete_cycle,
        *duplicate_times,
        TEN_AM + 20 * MINUTE,
        TEN_AM + 30 * MINUTE,
    ]
    completeness = report(
        "cycle_completeness", landed_quotes=[landed("A", 1, time) for time in times]
    )
    assert_rows_equal(completeness, [("A", day(0), 7, 1, 3, 3, 2)])


def test_schema_drift(report):
    values = (
        b'{"price":"1","price":NaN}',
        b'{"\\u0070rice":1,"Price":null}',
        b"{}",
        b'{"price":[]}',
    )
    messages = make_partition_messages(
        (TEN_AM + n * SECOND, value) for n, value in enumerate([*values, b"[1]"])
    )
    assert_rows_equal(
        report("schema_drift", topic_messages=messages),
        [
            ("price", "number", 2, 0.5, TEN_AM, TEN_AM + SECOND, True),
            ("Price", "null", 1, 0.25, TEN_AM + SECOND, TEN_AM + SECOND, False),
            (
                "price",
                "array",
                1,
                0.25,
                TEN_AM + 3 * SECOND,
                TEN_AM + 3 * SECOND,
                False,
            ),
        ],
    )


def test_price_validity_intervals(report):
    def at_minute(minute: int) -> datetime:
        return TEN_AM + minute * MINUTE

    prices = {0: 8, 1: 2, 2: 2, **dict.fromkeys(range(50, 950, 90), 8), 861: 2}
    quotes = [*make_noisy_quotes(prices), landed("", 3, TEN_AM)]
    assert_rows_equal(
        report("price_validity_intervals", landed_quotes=quotes),
        [
            ("", TEN_AM, None, TEN_AM, 3, 1, False),
            ("A", TEN_AM, at_minute(1), TEN_AM, 8, 1, False),
            ("A", at_minute(1), at_minute(50), at_minute(2), 2, 2, False),
            ("A", at_minute(50), at_minute(861), at_minute(860), 8, 10, True),
            ("A", at_minute(861), None, at_minute(861), 2, 1, False),
        ],
    )


def test_trailing_price_stats(report):
    quotes = [
        *make_noisy_quotes({0: 8, 59: 2, 60: 4, 119: 6, 300: 1}),
        landed("", 3, TEN_AM),
    ]
    assert_rows_equal(
        report("trailing_price_stats", landed_quotes=quotes),
        [
            ("", TEN_AM, 3, 1, 3.0, 3, 3),
            ("A", TEN_AM, 8, 1, 8.0, 8, 8),
            ("A", TEN_AM + 59 * MINUTE, 2, 2, 5.0, 2, 8),
            ("A", TEN_AM + 60 * MINUTE, 4, 2, 3.0, 2, 4),
            ("A", TEN_AM + 119 * MINUTE, 6, 2, 5.0, 4, 6),
            ("A", TEN_AM + 300 * MINUTE, 1, 1, 1.0, 1, 1),
        ],
    )


def test_moving_averages(report):
    averages = report(
        "moving_averages", landed_quotes=make_close_rows(A=[10] * 20 + [30])
    )
    band = 2 * math.sqrt(19)
    assert_rows_equal(
        averages.filter(f"day >= '{day(18)}'").drop("symbol", "close"),
        [
            (day(18), 10.0, None, None, None, None),
            (day(19), 10.0, 10.0, 10.0, 10.0, None),
            (day(20), 14.0, 11.0, 11 + band, 11 - band, "up"),
        ],
    )


def test_relative_strength(report):
    quotes = make_close_rows(UP=[*range(1, 16), 1], FLAT=[5] * 15, SHORT=[5] * 14)
    assert_rows_equal(
        report("relative_strength", landed_quotes=quotes),
        [
            ("FLAT", day(14), 0.0, 0.0, 50.0),
            ("UP", day(14), 1.0, 0.0, 100.0),
            ("UP", day(15), 13 / 14, 1.0, 1300 / 27),
        ],
    )


def test_market_beta(report):
    betas = report(
        "market_beta",
        landed_quotes=make_close_rows(WILD=[1, 2] * 10 + [1], FLAT=[5] * 21),
    )
    assert_rows_equal(
        betas, [("FLAT", 20, 0.0, 0.0, None), ("WILD", 20, 2.0, 0.0, 1.0)]
    )


def test_stage_funnel(report):
    same_second = TEN_AM + SECOND - MICROSECOND
    funnel = report(
        "stage_funnel",
        api_responses=[
            make_response_row(n, symbol, same_second) for n, symbol in enumerate("AABC")
        ],
        topic_messages=make_partition_messages(
            (TEN_AM, quote_json(symbol, 1, TEN_AM)) for symbol in "AB"
        ),
        landed_quotes=[landed("A", 1, TEN_AM), landed("B", 1, TEN_AM + SECOND)],
        served_quotes=[("A", 1, None, None, None, TEN_AM)],
    )
    assert_rows_equal(funnel, [(day(0), 3, 2, 2, 1, 1, 1, 1)])


def test_resend_audit(report):
    delays = [("A", 0), ("B", 0), ("B", 600), ("C", 0), ("C", 1), ("C", 600.000001)]
    messages = make_partition_messages(
        (TEN_AM + delay * SECOND, quote_json(symbol, 1, TEN_AM))
        for symbol, delay in delays
    )
    assert_rows_equal(
        report("resend_audit", topic_messages=messages),
        [(day(0), 3, 2, 1, 3, 600.000001)],
    )


def test_symbol_spellings(report):
    quotes = [
        landed(symbol, 1, TEN_AM)
        for symbol in ("AB", "AB", "ab", " AB ", "ＡＢ", "A B", "cd")
    ]
    assert_rows_equal(
        report("symbol_spellings", landed_quotes=quotes).drop("n_quotes", "last_time"),
        [("ab", "AB", 2), (" AB ", "AB", 2), ("ＡＢ", "AB", 2), ("cd", "CD", 0)],
    )


def test_split_adjusted_closes(report):
    quotes = make_close_rows(
        THREE_FOR_TWO=[90, 90, 60, 61],
        SECOND_DAY=[10, 100, 101],
        LATEST_DAY=[80, 80, 20],
        BAD_PRINT=[50, 50, 500, 50, 50],
        CRASH=[100, 100, 44, 44],
    )
    quotes.append(landed("CRASH", 200, date(1970, 1, 1)))
    adjusted = report("split_adjusted_closes", landed_quotes=quotes)
    assert_rows_equal(
        adjusted.filter("split_ratio IS NOT NULL").select(
            "day", "split_ratio", "confirmed"
        ),
        [(day(1), 0.1, False), (day(2), 1.5, True), (day(2), 4.0, False)],
    )
    first_closes = adjusted.filter(f"day = '{day(0)}'").select(
        "close", "adjusted_close"
    )
    assert_rows_equal(
        first_closes, [(90, 60.0), (10, 100.0), (80, 20.0), (50, 50.0), (100, 100.0)]
    )


def test_strategy_backtest(spark, report, tmp_path):
    quotes = make_close_rows(A=[100] * 20 + [110, 105, 84, 80, 88])
    trades_path = str(tmp_path / "trades")
    daily_results = report(
        "strategy_backtest", {"trades": trades_path}, landed_quotes=quotes
    )
    equity_after_sale = 0.999**2 * 80 / 105
    assert_rows_equal(
        daily_results.filter(f"day >= '{day(20)}'").drop("symbol"),
        [
            (day(20), None, False, 1.0, 1.1),
            (day(21), "buy", True, 0.999, 1.05),
            (day(22), None, True, 0.999 * 84 / 105, 0.84),
            (day(23), "sell", False, equity_after_sale, 0.8),
            (day(24), None, False, equity_after_sale, 0.88),
        ],
    )
    stored_trades = VersionedTable.open(spark, trades_path).read()
    assert_rows_equal(
        stored_trades, [("A", day(21), "buy", 105.0), ("A", day(23), "sell", 80.0)]
    )
