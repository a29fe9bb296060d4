"""Quote service client that runs on the executors, using HTTP or recorded responses."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import partial
from typing import Any
from urllib import request as http
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.functions.text import mask_tokens
from quotemill.schemas import RESPONSE_SCHEMA
from quotemill.workspace import materialize

POLL_RESPONSE_SCHEMA = f"{RESPONSE_SCHEMA}, round_no INT"

# (request, token, timeout in seconds) -> (status, body); raises on a transport error.
SendFn = Callable[[Mapping[str, Any], str, float], tuple[int | None, str | None]]


@dataclass(frozen=True)
class Transport:
    """A pluggable backend for sending requests.

    `send` runs on the executors, once per request. `prepare` may first add columns to the
    requests; if it adds `fetched_at`, that value is used instead of the current time.
    """

    send: SendFn
    prepare: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class QuoteService:
    """A quote service client that sends at most `parallelism` concurrent requests."""

    transport: Transport
    token: str = field(default="", repr=False)
    timeout: timedelta = timedelta(seconds=10)
    parallelism: int = 8

    def ask(self, watchlist: DataFrame, round_no: int = 1) -> DataFrame:
        """Return one response row per distinct watchlist symbol, including failed requests.

        Requests are sent every time the result is evaluated, so materialize it before use.
        """
        symbols = watchlist.select("symbol").dropna().distinct()
        requests = symbols.withColumn("round_no", lit(round_no))
        if self.transport.prepare:
            requests = self.transport.prepare(requests)
        schema = StructType.fromDDL(POLL_RESPONSE_SCHEMA)
        fetch = partial(
            _fetch_response,
            self.transport.send,
            self.token,
            self.timeout.total_seconds(),
        )
        return (
            requests.repartition(self.parallelism, "symbol")
            .mapInArrow(partial(_fetch_batches, fetch, to_arrow_schema(schema)), schema)
            .withColumn("failure", mask_tokens("failure"))
        )


def _fetch_batches(
    answer: Callable[[dict], dict], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [answer(row) for row in batch.to_pylist()], schema
        )


def _fetch_response(send: SendFn, token: str, timeout: float, request: dict) -> dict:
    request_fields = {"fetched_at": datetime.now(timezone.utc), **request}
    try:
        status, body = send(request, token, timeout)
    except Exception as error:
        error_message = str(error)
        if token:
            error_message = error_message.replace(quote_plus(token), "***").replace(
                token, "***"
            )
        return {
            **request_fields,
            "status": None,
            "body": None,
            "failure": error_message,
        }
    return {**request_fields, "status": status, "body": body, "failure": None}


def http_transport(url: str) -> Transport:
    """Create a transport that sends GET requests to `url` with `symbol` and `token` parameters."""
    return Transport(partial(_http_get, url))


def _http_get(
    url: str, request: Mapping[str, Any], token: str, timeout: float
) -> tuple[int, str]:
    query = urlencode({"symbol": request["symbol"], "token": token})
    try:
        response = http.urlopen(
            f"{url}{'&' if '?' in url else '?'}{query}", timeout=timeout
        )
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


def replay_latest(responses: DataFrame) -> Transport:
    """Create a transport that replays the latest recorded response for each symbol."""
    latest = expr(
        "max(struct(fetched_at, request_id, status, body, failure)) AS recording"
    )
    recordings = responses.groupBy("symbol").agg(latest).select("symbol", "recording.*")
    return Transport(
        _replay_response, lambda requests: requests.join(recordings, "symbol", "left")
    )


def replay_in_order(responses: DataFrame, rounds: int) -> Transport:
    """Create a transport that replays each symbol's k-th response in round k of `rounds`.

    Responses wrap around once exhausted. Filtering on the row number lets Spark limit each symbol
    to `rounds` rows per task before the shuffle.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("fetched_at", "request_id")
    recordings = materialize(
        responses.withColumn("number", row_number().over(symbol_window))
        .where(f"number <= {rounds}")
        .withColumn("n_recordings", count("*").over(Window.partitionBy("symbol")))
        .withColumn(
            "round_no", expr(f"explode(sequence(number, {rounds}, int(n_recordings)))")
        )
        .drop("number", "n_recordings"),
        "recordings",
    )
    join_keys = ["symbol", "round_no"]
    return Transport(
        _replay_response, lambda requests: requests.join(recordings, join_keys, "left")
    )


def _replay_response(
    request: Mapping[str, Any], token: str, timeout: float
) -> tuple[int | None, str | None]:
    if request["request_id"] is None:
        return 404, None
    if request["failure"] is not None:
        raise ConnectionError(request["failure"])
    return request["status"], request["body"]
