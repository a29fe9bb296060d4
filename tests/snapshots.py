"""Build small test snapshots. All symbols, prices, tokens and corrupted text are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from quotemill import schemas

NAN, INF = math.nan, math.inf
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)

SCHEMAS = {
    "watchlist": schemas.WATCHLIST_SCHEMA,
    "api_responses": schemas.RESPONSE_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "stream_progress": schemas.PROGRESS_SCHEMA,
    "landed_quotes": schemas.LANDED_SCHEMA,
    "served_quotes": schemas.SERVING_SCHEMA,
}
_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

EDGE_CASE_SYMBOLS = [
    "AAA",
    "aaa",
    " AAA ",
    "",
    " ",
    "é",
    "ＡＡＡ",
    "😀",
    'Q"\\',
    "token=abc",
    None,
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -0.0, -3.5, 1e-45, 3e38, 712345.67]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "now",
    "1737003111",
    "20/01/2025 10:00:00",
    "2025-02-30 10:00:00",
    "2025-01-20 24:00:00",
    "2025-01-20 10:00:00\n",
    "\t2025-01-20",
    "2025-01-20",
    " 2025-01-20 ",
    "2025-01-20T00:30:00+01:00",
    "2025-01-19 23:30:00.000Z",
    "2024-12-22 23:59:59.999999",
    "2024-12-23",
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59.5",
]
EXTREME_TIMESTAMPS = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-05:00"]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"[]",
    b"null",
    b"true",
    b"42",
    b"NaN",
    b'"error"',
    b"[1,[2,3],NaN]",
    b"1,2",
    b"\x1f\x8b\xff token=ab_-9\xfe",
    b"token=token=abc token= TOKEN=abc token=***",
    b'{"symbol":"AAA","price":1.5',
    b'{"price":2,"symbol":"A\\x}',
    b'{"symbol":"AAA","error":null}',
    b'{"symbol":"AAA","\\u0065rror":{"code": [1, "x"]}}',
    b'{"symbol":"AAA","note":"\\"error\\": 1","meta":{"error":1,"error":2,"b":NaN}}',
    b'{"error":"no symbol"}',
    b'{"":1,"a.b":"NaN ","s":"s","\\u00e9\\n":false,"big":123456789012345678901234567890}',
    b'{"symbol":7,"price":1,"timestamp":"2025-01-20"}',
    b'{"symbol":["s", "x"],"Price":1,"timestamp":"2025-01-20"}',
    b'{"symbol":"AAA","price":1,"price":"x","timestamp":"2025-01-20"}',
    b'{"symbol":"AAA","price":"x","price":2,"timestamp":"2025-01-20"}',
    b'{"symbol":"AAA","price":3,"high":{"low":1},"open":true,"timestamp":"2025-01-20"}',
    b'{"symbol":"AAA","price":1e39,"timestamp":"2025-01-20"}',
    b'{"symbol":"AAA","price":1e-50,"timestamp":"2025-01-20"}',
    b'{"symbol":"AAA","price":"12.50","high":"1e3","low":"-1","open":"","timestamp":1737003111}',
    b'{"SYMBOL":"a","Symbol":"b","price":5,"timestamp":"1737003111"}',
    b'{"symbol":"AAA","price":5,"timestamp":173700.3111}',
    b' [ {"symbol":"AAA","price":5,"high":-Infinity,"timestamp":"2025-01-20 10:00:00.25"} ] ',
    b'[{"symbol":"AAA","price":5,"timestamp":"2025-01-20"},{}]',
    b'[[{"symbol":"AAA","price":5,"timestamp":"2025-01-20"}]]',
    json.dumps({"note": 'a"\\\n' * 20_000, "symbol": "AAA", "price": "1"}).encode(),
]
EDGE_CASE_BODIES = [
    None,
    "",
    "{}",
    "<html>c h l o</html>",
    '{"c":1,"h":1,"l":1,"o":1',
    '[{"c":1,"h":1,"l":1,"o":1}]',
    '{"c":null,"h":null,"l":null,"o":null}',
    '{"\\u0063":null,"h":1,"l":1,"o":1}',
    '{"x":{"c":1},"h":1,"l":1,"o":null}',
    '{"C":1,"h":1,"l":1,"o":1}',
    '{"c":"1","h":1,"l":1,"o":1}',
    '{"c":1,"c":"x","h":1,"l":1,"o":1}',
    '{"c":"x","c":1,"h":1,"l":1,"o":1}',
    '{"c":NaN,"h":Infinity,"l":-Infinity,"o":-0.0}',
    '{"c":1e39,"h":1e-7,"l":12345678.9,"o":0}',
]
EDGE_CASE_FAILURES = [
    "",
    "timed out after 15 ms\nat line 2",
    'GET "https://quotes.example.invalid/last?token=made-up_1&symbol=A" failed? yes?',
    "Zeitüberschreitung ٣ 12\r\ntoken=second",
]


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` and a flat Spark DDL schema. Naive timestamps are UTC."""
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_snapshot(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all six tables as three Parquet files each. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = list(tables.get(name, ()))
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(make_arrow_table(schema, rows[part::3]), path)
    return str(folder)


def quote_json(
    symbol: str | None, price: float | None, time: object, **extra_fields: object
) -> bytes:
    """Serialize a quote as a JSON message value in the producer's format."""
    time = str(time) if isinstance(time, datetime) else time
    return json.dumps(
        {"symbol": symbol, "price": price, "timestamp": time, **extra_fields}
    ).encode()


def make_partition_messages(
    records: Iterable[tuple[datetime, bytes | None]], first_offset: int = 0
) -> list[tuple]:
    """Convert (time, value) pairs to messages with consecutive offsets in a single partition."""
    records_with_offsets = enumerate(records, first_offset)
    return [
        ("quotes", 0, offset, time, 0, None, value)
        for offset, (time, value) in records_with_offsets
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables skewed to one symbol, with many ties and timestamps at or near boundaries."""
    rng = random.Random(seed)
    landed = [
        *_generate_daily_quotes(rng),
        *_generate_dense_quotes(rng),
        *_generate_edge_case_quotes(rng),
    ]
    landed += rng.choices(landed, k=300) + [(None,) * 6] * 40
    responses = list(_generate_responses(rng))
    messages = _log(
        rng,
        [
            *_generate_quote_messages(rng, landed),
            *_generate_response_messages(rng, responses),
        ],
    )
    return {
        "watchlist": [
            (symbol,) for symbol in [*EDGE_CASE_SYMBOLS, "HOT", "HOT", "G0", "UNHEARD"]
        ],
        "api_responses": responses,
        "topic_messages": messages,
        "stream_progress": list(_generate_commits(rng, messages)),
        "landed_quotes": rng.sample(landed, len(landed)),
        "served_quotes": list(_generate_serving_rows(rng, landed)),
    }


def _generate_timestamps(
    rng: random.Random, start: datetime, count: int
) -> Iterator[datetime]:
    """Yield ascending timestamps spaced by window and threshold durations, with microsecond jitter."""
    gaps = [0, 0, 5, 5, 5, 10, 30, 60, 60, 300, 600, 3600]
    for _ in range(count):
        start += rng.choices(gaps, [9] * 9 + [3, 2, 1])[0] * SECOND
        yield start + rng.choice([0, 0, 0, 0, 1, -1]) * MICROSECOND


def _generate_daily_quotes(rng: random.Random) -> Iterator[tuple]:
    """Yield two months of daily closing quotes in which consecutive G symbols are correlated."""
    prices = dict.fromkeys(
        [*(f"G{i}" for i in range(9)), "ＡＡＡ", "😀", "é", "", "FLAT"], 100.0
    )
    for day in range(62):
        shocks = rng.gauss(0, 0.02), rng.gauss(0, 0.02)
        time = str(datetime(2024, 11, 20, 16) + timedelta(days=day))
        for i, symbol in enumerate(prices):
            if symbol != "FLAT":
                factor_return = shocks[0] * math.cos(0.45 * i) + shocks[1] * math.sin(
                    0.45 * i
                )
                prices[symbol] *= (
                    1 + factor_return + rng.gauss(0, 0.001 if i % 6 else 0.05)
                )
            if rng.random() < 0.93:
                yield symbol, round(prices[symbol], 2), 500.0, 1.0, 100.0, time


def _generate_dense_quotes(rng: random.Random) -> Iterator[tuple]:
    price = 1000.0
    for start in datetime(2024, 12, 22, 12), datetime(2025, 1, 5, 12):
        for i, time in enumerate(_generate_timestamps(rng, start, 700)):
            if i % 200 < 120:
                price += rng.choice([-2, -1, 0, 0, 1, 2])
            next_float = float(np.nextafter(np.float32(price), np.float32(INF)))
            quoted_price = rng.choices(
                [price, next_float, price * 1.25, price / 2], [150, 2, 1, 1]
            )[0]
            high = price + rng.choice([-1, 5, 5])
            low = price - rng.choice([-1, 5, 5])
            yield "HOT", quoted_price, high, low, rng.choice([0.0, -0.0, 1000.0]), str(
                time
            )


def _generate_edge_case_quotes(rng: random.Random) -> Iterator[tuple]:
    for _ in range(500):
        price = rng.choice([10.0, 10.0, 11.0, rng.choice(EDGE_CASE_NUMBERS[:7])])
        high_low_open = (
            rng.choice([10.0, 10.0, rng.choice(EDGE_CASE_NUMBERS)]) for _ in range(3)
        )
        yield rng.choice(EDGE_CASE_SYMBOLS), price, *high_low_open, rng.choice(
            EDGE_CASE_TIMESTAMPS
        )
    for price in 1e-45, 3e38:
        for time in "2025-01-20 10:00:00", "2025-01-20 10:59:59.999999":
            yield "EXTREME", price, None, None, None, time


def _generate_responses(rng: random.Random) -> Iterator[tuple]:
    ids = rng.sample(range(10**10, 10**10 + 900), 900)
    for request_id, time in zip(
        ids, _generate_timestamps(rng, datetime(2025, 2, 3, 12), 900)
    ):
        body = json.dumps(
            {"c": rng.choice([247.1, 247.1, 10.0]), "h": 250, "l": 9, "o": 245.5}
        )
        yield (
            request_id,
            rng.choice(["HOT", "HOT", rng.choice(EDGE_CASE_SYMBOLS)]),
            rng.choices([200, 429, 500, None], [20, 2, 1, 1])[0],
            rng.choices([body, rng.choice(EDGE_CASE_BODIES)], [3, 1])[0],
            rng.choices([None, rng.choice(EDGE_CASE_FAILURES)], [8, 1])[0],
            time,
        )


def _generate_quote_messages(
    rng: random.Random, landed: list[tuple]
) -> Iterator[tuple]:
    delays = [0] * 12 + [
        1,
        600,
        -1,
        -905,
        -906,
        895,
        12 * 3600,
        -14 * 3600,
        -15 * 3600,
        10**6,
    ]
    for i, time in enumerate(_generate_timestamps(rng, datetime(2025, 1, 24, 8), 1000)):
        symbol = rng.choice(["HOT", "HOT", "G0", rng.choice(EDGE_CASE_SYMBOLS)])
        quote = quote_json(
            symbol,
            rng.choice([99.0, 100.0, 100.5, 101.0, 712345.67]),
            time - rng.choice(delays) * SECOND,
            high=rng.choice([0.0, -0.0, NAN, None]),
            open=rng.choice([100.0] * 5 + EDGE_CASE_NUMBERS[:7]),
        )
        landed_quote = json.dumps(
            dict(zip(schemas.QUOTE_FIELDS, rng.choice(landed)))
        ).encode()
        error = json.dumps(
            {"symbol": symbol, "error": rng.choice(EDGE_CASE_FAILURES)}
        ).encode()
        quote_with_error = quote_json(symbol, 100.0, time, error="from cache")
        value = rng.choices(
            [quote, landed_quote, error, quote_with_error], [14, 3, 4, 1]
        )[0]
        yield from [(time, value)] * rng.choice([1, 1, 1, 2])
        if i < len(EDGE_CASE_PAYLOADS):
            yield time, EDGE_CASE_PAYLOADS[i]


def _generate_response_messages(
    rng: random.Random, responses: list[tuple]
) -> Iterator[tuple]:
    for _, symbol, _, _, _, time in rng.sample(responses[:600], 300):
        delay = rng.choice([-MICROSECOND, 0 * SECOND, MINUTE, MINUTE + MICROSECOND])
        yield time + delay, quote_json(symbol, 247.1, time)
    end = responses[600][-1] + 20 * MINUTE + 500 * MICROSECOND
    for symbol, idle_time in ("ENDED", 10 * MINUTE + MICROSECOND), (
        "OPEN",
        10 * MINUTE,
    ):
        yield end - idle_time, quote_json(symbol, 1.0, end - idle_time)
    yield end, quote_json("HOT", 1.0, end)


def _log(rng: random.Random, records: list[tuple]) -> list[tuple]:
    """Assign partitions and offsets in approximate send order, leaving offset gaps, some very large."""
    last_offsets, messages = {}, []
    for time, value in sorted(
        records, key=lambda record: record[0] + rng.random() * 20 * MINUTE
    ):
        partition = rng.choice([("old", 0), ("new", 0), ("new", 0), ("new", 1)])
        step = rng.choices([1, 2, 7, 2**17], [200, 4, 2, 1])[0]
        offset = last_offsets[partition] = (
            last_offsets.get(partition, 2**16 - 20) + step
        )
        messages.append(
            (*partition, offset, time, 0, rng.choice([None, b"", b"HOT"]), value)
        )
    return messages


def _generate_commits(rng: random.Random, messages: list[tuple]) -> Iterator[tuple]:
    sampled_messages = [
        message for message in rng.sample(messages[:900], 150) if message[1] == 0
    ]
    for batch_id, (topic, partition, offset, time, *_) in enumerate(sampled_messages):
        committed_at = rng.choice(
            [time, time + MINUTE, time.replace(minute=0, second=0)]
        )
        yield batch_id, topic, partition, offset + rng.choice(
            [0, 1, 1, -30]
        ), committed_at
    yield 0, "gone", 0, 5, messages[0][3]


def _generate_serving_rows(rng: random.Random, landed: list[tuple]) -> Iterator[tuple]:
    for symbol, *prices, raw_timestamp in rng.sample(landed, 900):
        use_float32 = rng.random() < 0.9
        prices = [
            float(np.float32(price)) if use_float32 and price is not None else price
            for price in prices
        ]
        time = (
            None
            if raw_timestamp in EDGE_CASE_TIMESTAMPS
            else datetime.fromisoformat(raw_timestamp)
        )
        yield from [(symbol, *prices, time)] * rng.choice([1, 1, 2, 4])
