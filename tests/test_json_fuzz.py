"""Fuzz both JSON parsers against Python's json module, using generated and corrupted documents."""

import json
import random

import numpy as np
import pytest

from quotemill.operators.json_objects import explode_members
from quotemill.operators.messages import route_messages
from quotemill.schemas import PRICE_FIELDS
from tests.comparing import assert_rows_equal
from tests.snapshots import INF, NAN

KEYS = ["price", "high", "low", "open", "error", "Price", "rejected", "s", "", 'é"\\']
SCALARS = [
    None,
    True,
    False,
    0,
    -7,
    2**70,
    1.5,
    1e-7,
    NAN,
    -INF,
    "",
    "s",
    "1",
    "true",
    '"{\\\n😀',
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
INVALID_JSON = object()


def generate_json_text(rng: random.Random, depth: int = 0) -> str:
    """Generate random JSON text, serializing objects manually to allow duplicate keys."""
    node_type = rng.choices(
        ["object", "array", "scalar"], [8, 1, 1] if depth == 0 else [1, 1, 8]
    )[0]
    if node_type == "scalar":
        return json.dumps(rng.choice(SCALARS), ensure_ascii=rng.random() < 0.5)
    values = [generate_json_text(rng, depth + 1) for _ in range(rng.randint(0, 5))]
    if node_type == "array":
        return f"[{','.join(values)}]"
    return (
        "{"
        + ",\n".join(f"{json.dumps(rng.choice(KEYS))}: {value}" for value in values)
        + "}"
    )


def corrupt_text(rng: random.Random, text: str) -> str:
    index = rng.randrange(len(text))
    return text[:index] + rng.choice(
        ["", text[index + 1 :], rng.choice('"\\{}[],: x\n') + text[index:]]
    )


@pytest.fixture(scope="module")
def documents() -> list[tuple[str, object]]:
    """Return (text, parsed value) pairs, skipping texts with trailing data or unpaired surrogates."""
    rng, cases = random.Random(8), []
    for _ in range(4000):
        text = generate_json_text(rng)
        text = corrupt_text(rng, text) if rng.random() < 0.5 else text
        try:
            value = json.loads(text)
            json.dumps(value, ensure_ascii=False).encode()
        except UnicodeEncodeError:
            continue
        except json.JSONDecodeError as error:
            if error.msg == "Extra data":
                continue
            value = INVALID_JSON
        cases.append((text, value))
    return cases


def test_explode_members_matches_python_json(frame, documents):
    def describe_value(value: object) -> tuple:
        json_type = JSON_TYPES.get(type(value), "invalid")
        text = {"string": value, "boolean": str(value).lower()}.get(json_type)
        number = float(value) if json_type == "number" else None
        return (
            json_type,
            text,
            number,
            len(value) if json_type in ("array", "object") else None,
        )

    expected = [
        (text, key, *describe_value(member))
        for text, value in documents
        for key, member in (
            value.items() if value and isinstance(value, dict) else [(None, value)]
        )
    ]
    texts_df = frame("text STRING", [(text,) for text, _ in documents])
    assert_rows_equal(explode_members(texts_df, "text").drop("field_no"), expected)


def test_routes_and_prices_match_python_json(frame, documents):
    def expected_route_and_prices(value: object) -> tuple:
        if not isinstance(value, dict):
            return "malformed", None, None, None, None
        fields = [value.get(name) for name in PRICE_FIELDS]
        prices = [
            float(np.float32(n)) if JSON_TYPES[type(n)] == "number" else None
            for n in fields
        ]
        has_valid_types = all(
            JSON_TYPES[type(field)] in ("number", "null") for field in fields
        )
        return (
            "error" if "error" in value else "quote" if has_valid_types else "malformed"
        ), *prices

    messages_df = frame("msg_value BINARY", [(text.encode(),) for text, _ in documents])
    assert_rows_equal(
        route_messages(messages_df).select("msg_value", "route", *PRICE_FIELDS),
        [
            (text.encode(), *expected_route_and_prices(value))
            for text, value in documents
        ],
    )
