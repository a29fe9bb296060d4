"""Test stream consumers with restarts, replayed batches and late messages."""

from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from quotemill.operators.messages import parse_messages
from quotemill.operators.quotes import clean_quotes
from quotemill.schemas import POSITION_FIELDS
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.topics import ReadOptions
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming import (
    alerts,
    curation,
    data_loss,
    errors,
    live_bars,
    preview,
    routing,
    sessions,
)
from quotemill.streaming.run import StreamRun
from tests.comparing import (
    assert_matches_definition,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.feeding import Feed, drop_last_commit
from tests.snapshots import (
    EXTREME_TIMESTAMPS,
    MICROSECOND,
    NAN,
    make_partition_messages,
    generate_edge_case_tables,
    quote_json,
)

TEN_AM = datetime(2025, 1, 20, 10)

ORDER_INDEPENDENT_CONSUMERS = {
    routing.error_route: routing.route,
    curation.refine_quotes: curation.refine,
    curation.latest_quote_upsert: curation.track_current,
    preview.console_sink: preview.watch,
    data_loss.data_loss_policy: data_loss.land_and_report_loss,
    errors.error_bursts_stream: errors.watch_error_bursts,
}
ORDER_DEPENDENT_CONSUMERS = {
    live_bars.quote_history_stream: live_bars.stream_bars,
    alerts.price_alerts_stream: alerts.raise_alerts,
    sessions.feed_sessions_stream: sessions.track_sessions,
    errors.error_recovery_stream: errors.track_recoveries,
}
CONSUMERS = ORDER_INDEPENDENT_CONSUMERS | ORDER_DEPENDENT_CONSUMERS


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def at(minutes: float) -> datetime:
    return TEN_AM + timedelta(minutes=minutes)


def quote(minutes: float, price: float, symbol: str = "A") -> tuple:
    return at(minutes), quote_json(symbol, price, at(minutes))


@pytest.mark.parametrize("job", CONSUMERS, ids=lambda job: job.__name__)
def test_output_matches_definition_across_batches_restarts_and_replays(
    spark, feed, awkward_dir, job
):
    log = sorted(
        generate_edge_case_tables()["topic_messages"],
        key=lambda row: (row[3], *row[:3]),
    )
    if job in ORDER_DEPENDENT_CONSUMERS:
        batches = log[:401], log[401:803], log[803:]
    else:
        batches = log[2::3], log[1::3], log[0::3]
    parameters = {}
    if job is curation.latest_quote_upsert:
        parameters["landed_quotes"] = Snapshot(spark, awkward_dir).quotes()

    for batch_index, messages in enumerate(batches):
        if batch_index == 2:
            drop_last_commit(feed.run.checkpoint)
        feed.deliver(messages)
        output = feed.consume(CONSUMERS[job], **parameters)

    if job is routing.error_route:
        output = output.select(*POSITION_FIELDS, "route", "symbol", "error")
    output = output.withColumnRenamed("period_start", "window_start")
    assert_matches_definition(output, job, awkward_dir)


def test_bar_is_emitted_once_and_not_reopened_by_late_quote(feed):
    def collect_closed_bars():
        bars = feed.consume(live_bars.stream_bars)
        return collect_sorted_rows(bars.select("period_start", "n_quotes", "bar_close"))

    feed.send([quote(0, 10), quote(0, 10), quote(4.99, 12), quote(5, 11)])
    assert collect_closed_bars() == []
    feed.send([quote(0, 10), quote(30, 13)])
    assert collect_closed_bars() == [(at(0), 2, 12), (at(5), 1, 11)]
    feed.send([quote(1, 99), quote(60, 14)])
    assert collect_closed_bars() == [(at(0), 2, 12), (at(5), 1, 11), (at(30), 1, 13)]


def test_bar_accepts_late_quotes_until_watermark_reaches_window_end(feed):
    before_cutoff = at(15) - MICROSECOND
    feed.send([quote(1, 10), (before_cutoff, quote_json("B", 1, before_cutoff))])
    assert_rows_equal(feed.consume(live_bars.stream_bars), [])
    feed.send([quote(0, 9), quote(1, 10), quote(15, 1, "B")])
    assert_rows_equal(
        feed.consume(live_bars.stream_bars), [("A", TEN_AM, 9, 10, 9, 10, 2)]
    )


@pytest.mark.parametrize("minutes", [5, 7])
def test_bar_excludes_duplicate_and_invalid_quotes(feed, minutes):
    period = timedelta(minutes=minutes)
    start = TEN_AM - (TEN_AM - datetime(1970, 1, 1)) % period
    last = start + period - MICROSECOND
    records = [
        (start, quote_json("A", 5, start, low=low)) for low in (None, NAN, 0.0, -0.0)
    ]
    records += [
        (time, quote_json("A", price, time))
        for time in (start, last)
        for price in (4, 6)
    ]
    # These invalid payloads are synthetic test data.
    invalid_payloads = [
        None,
        b"{",
        quote_json(None, 9, start),
        quote_json("A", None, start),
    ]
    feed.send(
        [
            *records,
            *records,
            *((start, value) for value in invalid_payloads),
            quote(60, 1),
        ]
    )
    assert_rows_equal(
        feed.consume(live_bars.stream_bars, period=period),
        [("A", start, 4, 6, 4, 6, 7)],
    )


def test_clean_quotes_deduplicates_across_restarts(feed):
    def write_clean_quotes(topic, output_dir, run):
        return run.append_to(output_dir, clean_quotes(parse_messages(run.read(topic))))

    for zero in 0.0, -0.0:
        feed.send(
            [
                (TEN_AM, quote_json("A", 10, TEN_AM, low=zero)),
                quote(1, 11),
                quote(2, -1),
            ]
        )
        assert_rows_equal(
            feed.consume(write_clean_quotes).select("price"), [(10,), (11,)]
        )


def test_late_error_is_matched_to_its_recovery(feed):
    feed.send([quote(1, 10), quote(5, 10)])
    feed.consume(errors.track_recoveries)
    feed.send(
        [
            (at(0), b'{"symbol":"A","error":null}'),
            (at(0), b'{"symbol":"B","error":"x"}'),
        ]
    )
    recoveries = feed.consume(errors.track_recoveries)
    assert_rows_equal(
        recoveries.select("symbol", "recovered_at"), [("A", at(1)), ("B", None)]
    )


def test_fail_on_data_loss_reports_offset_gap_until_filled(spark, feed):
    log = make_partition_messages(
        [quote(minute, 10) for minute in range(6)], first_offset=446
    )
    feed.run = replace(feed.run, reading=ReadOptions(fail_on_data_loss=True))
    feed.deliver(log[:2] + log[4:])
    with pytest.raises(
        data_loss.DataLossError, match="448 to 449 .* partition 0 of quotes"
    ):
        feed.consume(data_loss.land_and_report_loss)
    feed.deliver(log[2:4])
    assert feed.consume(data_loss.land_and_report_loss).isEmpty()
    assert (
        VersionedTable(spark, f"{feed.output}/landed", data_loss.TRACED_SCHEMA)
        .read()
        .count()
        == 6
    )


@pytest.mark.parametrize("batch_limit", [None, 2])
def test_long_running_stream_fails_on_data_loss_after_catching_up(feed, batch_limit):
    feed.deliver(
        make_partition_messages([quote(minute, 10) for minute in range(3)])[::2]
    )
    read_options = ReadOptions(fail_on_data_loss=True, batch_limit=batch_limit)
    feed.run = StreamRun(
        feed.run.checkpoint, read_options, timedelta(minutes=5), timedelta(0)
    )
    with pytest.raises(data_loss.DataLossError, match="Offsets 1 to 1"):
        feed.consume(data_loss.land_and_report_loss)


def test_sessions_handle_extreme_timestamps_and_out_of_order_messages(feed):
    def send_and_collect_sessions(*events: tuple[str, datetime]) -> list[tuple]:
        feed.send((time, quote_json(symbol, 1, TEN_AM)) for symbol, time in events)
        return collect_sorted_rows(feed.consume(sessions.track_sessions))

    pre_epoch = datetime(1969, 12, 31, 23, 55)
    far_future = datetime(2300, 1, 1)
    epoch_session = ("A", pre_epoch, datetime(1970, 1, 1, 0, 5), 2)
    assert send_and_collect_sessions(
        ("A", pre_epoch), ("A", epoch_session[2]), ("A", at(0)), ("B", at(10))
    ) == [epoch_session]
    unmerged_sessions = [
        epoch_session,
        ("A", at(0), at(0), 1),
        ("A", at(20), at(20), 1),
        ("B", at(10), at(10), 1),
    ]
    assert (
        send_and_collect_sessions(("A", at(20)), ("C", far_future)) == unmerged_sessions
    )
    assert send_and_collect_sessions(("A", at(10))) == [
        epoch_session,
        ("A", at(0), at(20), 3),
        unmerged_sessions[-1],
    ]


@pytest.mark.parametrize("consumer", [curation.refine, alerts.raise_alerts])
def test_quotes_outside_years_1_to_9999_are_retained_and_deduplicated(feed, consumer):
    for _ in range(2):
        feed.send(
            (TEN_AM, quote_json("A", 2, time, open=1)) for time in EXTREME_TIMESTAMPS
        )
        assert collect_sorted_rows(feed.consume(consumer).selectExpr("year(day)")) == [
            (0,),
            (10_000,),
        ]


def test_routing_rejects_output_written_with_different_checkpoint(feed, tmp_path):
    feed.send([quote(0, 10)])
    feed.consume(routing.route)
    with pytest.raises(ValueError, match="was not written with"):
        routing.route(
            feed.topic, feed.output, StreamRun(str(tmp_path / "other-progress"))
        )


def test_error_bursts_batch_rewrites_only_affected_day_partition(feed):
    feed.send([quote(0, 10)])
    first_day_files = feed.consume(errors.watch_error_bursts).inputFiles()
    feed.send([quote(24 * 60, 10)])
    assert set(first_day_files) < set(
        feed.consume(errors.watch_error_bursts).inputFiles()
    )


# Synthetic invalid payloads, mapped to their expected rejection reasons.
REJECTION_CASES = {
    b"\xff cut off": "malformed",
    b'{"symbol":"A","error":"x"}': "error",
    quote_json(None, 1, TEN_AM): "no_symbol",
    quote_json("A", 1, "soon"): "bad_time",
    quote_json("A", 0, TEN_AM): "bad_price",
}


def test_rejected_messages_are_quarantined_with_their_reason(spark, feed):
    feed.send([quote(0, 10), *((TEN_AM, value) for value in REJECTION_CASES)])
    assert feed.consume(curation.refine).count() == 1
    quarantine = VersionedTable(
        spark, f"{feed.output}/quarantine", curation.QUARANTINE_SCHEMA
    )
    assert_rows_equal(
        quarantine.read().select("msg_value", "reason"), REJECTION_CASES.items()
    )


def test_malformed_messages_preserve_payload_and_offset(spark, feed):
    feed.send((TEN_AM, value) for value in REJECTION_CASES)
    route_counts = Counter(row.route for row in feed.consume(routing.route).collect())
    assert route_counts == {"quote": 3, "error": 1, "malformed": 1}
    malformed = routing.read_route(spark, feed.output, "malformed")
    assert_rows_equal(
        malformed.select("msg_offset", "msg_value"), [(0, b"\xff cut off")]
    )


def test_preview_prints_twenty_rows_and_registers_view(spark, feed, capsys):
    feed.send(quote(minute, minute, "SHOWN") for minute in range(50))
    feed.consume(preview.watch, view="newest_quotes")
    assert capsys.readouterr().out.count("SHOWN") == 20
    assert collect_sorted_rows(
        spark.sql("SELECT min(price), count(*) FROM newest_quotes")
    ) == [(30, 20)]
