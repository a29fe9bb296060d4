"""Tests for timestamp, message and response parsing. All tokens and malformed inputs are synthetic."""

import json
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.functions import clock
from quotemill.operators.messages import parse_messages, route_messages
from quotemill.operators.responses import INVALID_RESPONSE, encode_records, to_records
from quotemill.plans.ingest.producer import publish_quotes
from quotemill.plans.ingest.stages import json_encode, value_decode
from quotemill.schemas import PRICE_FIELDS, RESPONSE_SCHEMA
from quotemill.session import settings_applied
from quotemill.sources.snapshot import Snapshot
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.snapshots import INF, NAN

NOON = datetime(2025, 2, 25, 12, 0, 0, 999_999)

TIMESTAMP_CASES = {
    "2025-02-25": datetime(2025, 2, 25),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "  2025-02-25T13:25:20.5 ": datetime(2025, 2, 25, 13, 25, 20, 500_000),
    "2025-02-25T13:25:20Z": datetime(2025, 2, 25, 13, 25, 20),
    "2025-02-25T13:25:20+01:00": datetime(2025, 2, 25, 12, 25, 20),
    "2025-02-30 00:00:00": None,
    "25/02/2025 13:25:20": None,
    "13:25:20.1234+01:00": None,
    "1740489920": None,
    "2025": None,
    "today": None,
    "": None,
    None: None,
}

# Raw message -> expected (symbol, price, high, route).
MESSAGE_CASES = {
    b'{"symbol":"A","price":247.1,"volume":9}': (
        "A",
        247.10000610351562,
        None,
        "quote",
    ),
    b'{"symbol":"A","price":712345.67}': ("A", 712345.6875, None, "quote"),
    b'{"symbol":"A","price":NaN,"high":-Infinity}': ("A", NAN, -INF, "quote"),
    b'{"Symbol":"A","price":1.5}': (None, 1.5, None, "quote"),
    b'{"symbol":"A","meta":{"error":1},"note":"error"}': ("A", None, None, "quote"),
    b'{"price":"x","price":2}': (None, 2.0, None, "quote"),
    b"{}": (None, None, None, "quote"),
    b'{"symbol":"A","error":"Invalid API response"}': ("A", None, None, "error"),
    b'{"symbol":"A","error":null,"price":NaN}': ("A", NAN, None, "error"),
    b'{"symbol":"A","price":"247.1","high":248}': ("A", None, 248.0, "malformed"),
    b'{"price":2,"price":"x"}': (None, None, None, "malformed"),
    b'{"symbol":"A","error":"cut off': (None, None, None, "malformed"),
    b'[{"symbol":"A"}]': (None, None, None, "malformed"),
    b"\xff\xfe": (None, None, None, "malformed"),
    b"": (None, None, None, "malformed"),
    None: (None, None, None, "malformed"),
}


@pytest.fixture(params=["UTC", "America/New_York"])
def any_zone(request, spark):
    with settings_applied(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_timestamps_are_parsed_as_utc(frame, any_zone):
    texts_df = frame("text STRING", [(text,) for text in TIMESTAMP_CASES])
    assert_rows_equal(
        texts_df.select("text", clock.parse_timestamp("text")), TIMESTAMP_CASES.items()
    )


def test_timestamp_truncation_and_formatting_use_utc(frame, any_zone):
    timestamp = datetime(1969, 12, 31, 2, 59, 59, 250_000)
    result_df = frame("t TIMESTAMP", [(timestamp,)]).select(
        clock.utc_day("t"),
        clock.period_start("t", clock.CYCLE),
        clock.period_start("t", clock.WEEK),
        clock.month_start("t"),
        clock.format_timestamp("t"),
        clock.format_precise_timestamp("t"),
    )
    assert collect_sorted_rows(result_df)[0] == (
        date(1969, 12, 31),
        datetime(1969, 12, 31, 2, 55),
        datetime(1969, 12, 29),
        datetime(1969, 12, 1),
        "1969-12-31 02:59:59",
        "1969-12-31 02:59:59.250000",
    )


def test_every_message_is_assigned_exactly_one_route(frame):
    routed_df = route_messages(
        frame("msg_value BINARY", [(value,) for value in MESSAGE_CASES])
    )
    assert_rows_equal(
        routed_df.select("msg_value", "symbol", "price", "high", "route"),
        [(value, *expected) for value, expected in MESSAGE_CASES.items()],
    )


def test_non_string_value_in_string_field_preserves_raw_json(frame):
    json_literals = [
        "1737003111.25",
        "1e3",
        "NaN",
        '{"retry":0.0001}',
        "-0",
        "1.50",
        "-Infinity",
        "12",
    ]
    json_literals += ["true", '[1E+2,"s","1.0s",{"a\\"1e3":null,"":[NaN]}]']
    strings = ["1e3", "1.50", "s", "[1.0]", '"NaN"', "0", '{"a":1e3}']
    cases = {text: text for text in json_literals} | {
        json.dumps(text): text for text in strings
    }
    template = '{"symbol":9.0,"symbol":_,"x":{"error":2.0},"timestamp": _ ,"price":1e1,"error":_}'
    messages_df = frame(
        "msg_value BINARY", [(template.replace("_", raw).encode(),) for raw in cases]
    )
    parsed_df = parse_messages(messages_df).select(
        "symbol", "timestamp", "error", "price"
    )
    assert_rows_equal(parsed_df, [(text, text, text, 10.0) for text in cases.values()])


def test_responses_are_encoded_as_quote_or_error_records(frame):
    valid_body = '{"c":10.5,"h":11,"l":null,"o":0,"x":1}'
    quote = {
        "price": 10.5,
        "high": 11,
        "low": None,
        "open": 0,
        "timestamp": "2025-02-25 12:00:00",
    }
    cases = [
        (200, valid_body, None, quote),
        (200, '{"h":11,"l":9,"o":10}', None, {"error": INVALID_RESPONSE}),
        (429, valid_body, None, {"error": INVALID_RESPONSE}),
        (None, valid_body, None, {"error": INVALID_RESPONSE}),
        (
            200,
            valid_body,
            "lost ?token=made-up_1&x=é",
            {"error": "lost ?token=***&x=é"},
        ),
    ]
    responses_df = frame(
        RESPONSE_SCHEMA, [(i, None, *case[:3], NOON) for i, case in enumerate(cases)]
    )
    encoded_rows = collect_sorted_rows(
        encode_records(to_records(responses_df)).select("request_id", "msg_value")
    )
    assert [json.loads(value) for _, value in encoded_rows] == [
        {"symbol": None, **case[3]} for case in cases
    ]


_number_strategy = st.none() | st.floats(width=32) | st.floats(-1e6, 1e6)
_symbol_strategy = st.text() | st.just('","price":"NaN"')


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            _symbol_strategy,
            _number_strategy,
            _number_strategy,
            _number_strategy,
            _number_strategy,
        ),
        min_size=30,
        max_size=40,
    )
)
def test_quotes_round_trip_with_float32_precision(frame, quotes):
    responses = [
        (i, symbol, 200, json.dumps(dict(zip("chlo", prices))), None, NOON)
        for i, (symbol, *prices) in enumerate(quotes)
    ]
    messages_df = encode_records(to_records(frame(RESPONSE_SCHEMA, responses)))
    parsed_df = parse_messages(messages_df.select("request_id", "msg_value"))
    assert_rows_equal(
        parsed_df.select("request_id", "symbol", *PRICE_FIELDS),
        [
            (
                i,
                symbol,
                *(
                    None if price is None else float(np.float32(price))
                    for price in prices
                ),
            )
            for i, (symbol, *prices) in enumerate(quotes)
        ],
    )


def test_published_messages_are_parseable_by_python_json(spark, awkward_dir):
    published_df = publish_quotes(spark, awkward_dir)
    decoded_rows = []
    for _, key, value in collect_sorted_rows(json_encode(spark, awkward_dir)):
        record = json.loads(value)
        fields = (record.get(name) for name in published_df.columns[1:-1])
        decoded_rows.append(
            (None if key is None else key.decode(), *fields, len(record))
        )
    assert_rows_equal(published_df, decoded_rows)


def test_value_decode_replaces_and_flags_invalid_utf8(spark, awkward_dir):
    raw_df = Snapshot(spark, awkward_dir).messages()
    decoded_rows = collect_sorted_rows(value_decode(spark, awkward_dir))
    for (*_, value), (*_, text, is_utf8) in zip(
        collect_sorted_rows(raw_df), decoded_rows, strict=True
    ):
        if value is not None:
            assert text == value.decode(errors="replace")
            assert is_utf8 == (text.encode() == value)
