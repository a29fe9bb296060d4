"""Tests for fetching and polling quotes with a mocked network. All tokens are fake."""

import io
from datetime import timedelta
from urllib import request
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from quotemill.operators.messages import parse_messages
from quotemill.plans.ingest.producer import fetch
from quotemill.schemas import WATCHLIST_SCHEMA
from quotemill.sources.quote_service import QuoteService, Transport, http_transport
from quotemill.sources.topics import FolderTopic
from quotemill.streaming.polling import Poller, quote_poll
from tests.comparing import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def calls(tmp_path):
    return tmp_path / "calls.txt"


@pytest.fixture
def service(calls):
    """Stub service that logs requests, uses the round number as the price and fails for DOWN."""

    def send(request_row, token, timeout):
        with calls.open("a") as log:
            log.write(f"{request_row['symbol']}{request_row['round_no']}\n")
        if request_row["symbol"] == "DOWN":
            raise TimeoutError(
                f"key {token} and token=other got nothing in {timeout} s"
            )
        return 200, f'{{"c":{request_row["round_no"]},"h":1,"l":1,"o":1}}'

    return QuoteService(
        Transport(send), "made.up/key", timedelta(seconds=3), parallelism=2
    )


def test_fetch_requests_each_symbol_once_and_redacts_token(
    frame, service, calls, tmp_path
):
    watchlist = frame(WATCHLIST_SCHEMA, [("A",), ("A",), ("DOWN",), (None,)])
    for _ in range(2):
        responses = fetch(watchlist, service, str(tmp_path / "answers"))
        assert_rows_equal(
            responses.filter("fetched_at IS NOT NULL").select(
                "symbol", "status", "failure"
            ),
            [
                ("A", 200, None),
                ("DOWN", None, "key *** and token=*** got nothing in 3.0 s"),
            ],
        )
    assert sorted(calls.read_text().split()) == ["A1", "DOWN1"]
    assert service.token not in repr(service)


def test_http_transport_encodes_url_and_returns_errors_as_responses(monkeypatch):
    urlopen_calls = []

    def urlopen(url, timeout):
        urlopen_calls.append((url, timeout))
        if len(urlopen_calls) == 1:
            return addinfourl(io.BytesIO(b"{}"), {}, url, 200)
        raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down"))

    monkeypatch.setattr(request, "urlopen", urlopen)
    send = http_transport("https://quotes.example.invalid/last").send
    assert send({"symbol": "A&B"}, "made-up", 3.0) == (200, "{}")
    assert send({"symbol": "A"}, "made-up", 3.0) == (429, "slow down")
    assert urlopen_calls[0] == (
        "https://quotes.example.invalid/last?symbol=A%26B&token=made-up",
        3.0,
    )


def test_restarted_poller_publishes_stored_responses_and_resumes(
    spark, frame, service, calls, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    original_publish = FolderTopic.publish

    def make_poller():
        return Poller(
            frame(WATCHLIST_SCHEMA, [("A",)]), service, topic, str(tmp_path / "poller")
        )

    def fail_second_round(self, messages, delivery):
        if delivery.endswith("-2"):
            raise ConnectionError("broker is down")
        original_publish(self, messages, delivery)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="broker is down"
    ):
        patch.setattr(FolderTopic, "publish", fail_second_round)
        make_poller().run(rounds=None, pause=timedelta(0))
    for _ in range(2):
        make_poller().run(rounds=3, pause=timedelta(milliseconds=100))

    assert calls.read_text().split() == ["A1", "A2", "A3"]
    published = parse_messages(topic.read()).select("msg_offset", "price")
    assert collect_sorted_rows(published) == [(0, 1), (1, 2), (2, 3)]


def test_replayed_cycle_publishes_all_ten_polls(spark, awkward_dir, monkeypatch):
    batch_sizes = []
    monkeypatch.setattr(
        FolderTopic, "publish", lambda _, df, delivery: batch_sizes.append(df.count())
    )
    assert quote_poll(spark, awkward_dir).count() == sum(batch_sizes)
    assert batch_sizes == batch_sizes[:1] * 10
