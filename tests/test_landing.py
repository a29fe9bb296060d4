"""Tests for landing stream restarts, run limits, output formats and versioning."""

import shutil
from datetime import datetime, timedelta
from unittest.mock import Mock, call

import pytest
from quotemill.schemas import RESPONSE_SCHEMA, SERVING_SCHEMA
from quotemill.sources.topics import ReadOptions
from quotemill.streaming.landing import (
    LandedTable,
    bounded_run,
    delta_stream_sink,
    land,
    land_versions,
    count_rows_by_version,
    open_versioned_landed_table,
)
from quotemill.streaming.run import StreamRun
from quotemill.streaming.upgrade import land_in_version
from tests.comparing import assert_rows_equal
from tests.feeding import Feed, drop_last_commit
from tests.snapshots import quote_json

NOON = datetime(2025, 1, 20, 12)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


@pytest.fixture
def table(spark, feed):
    return LandedTable(spark, feed.output)


def send_prices(feed: Feed, *prices: float) -> None:
    feed.send((NOON, quote_json("A", price, NOON)) for price in prices)


def read_prices(table) -> list[float]:
    return sorted(row.price for row in table.read().collect())


def test_restarts_are_idempotent_and_uncommitted_files_are_ignored(
    spark, feed, table, tmp_path
):
    send_prices(feed, 1, 2)
    for _ in range(2):
        assert land(feed.topic, table, feed.run)
        assert read_prices(table) == [1, 2]

    send_prices(feed, 3)
    data_file = next((tmp_path / "output").glob("*.parquet"))
    shutil.copy(data_file, data_file.with_name("stray.parquet"))
    land(feed.topic, table, feed.run)
    drop_last_commit(feed.run.checkpoint)
    land(feed.topic, table, feed.run)
    assert read_prices(table) == [1, 2, 3]

    table_copy = open_versioned_landed_table(spark, str(tmp_path / "copy")).start_from(
        table.path
    )
    table_copy.append(table.read())
    assert read_prices(table_copy) == [1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize(
    "start, expected",
    [("latest", [4]), ({"quotes": {0: 2}}, [3, 4]), ({"other": {0: 9}}, [1, 2, 3, 4])],
)
def test_starting_offsets_apply_only_to_new_checkpoint(feed, table, start, expected):
    send_prices(feed, 1, 2, 3)
    land(feed.topic, table, StreamRun(feed.run.checkpoint, ReadOptions(start)))
    send_prices(feed, 4)
    land(feed.topic, table, StreamRun(feed.run.checkpoint, ReadOptions("latest")))
    assert read_prices(table) == expected


def test_new_checkpoint_is_rejected_for_non_empty_table(feed, table, tmp_path):
    send_prices(feed, 1)
    land(feed.topic, table, feed.run)
    with pytest.raises(ValueError, match="was not written with"):
        land(feed.topic, table, StreamRun(str(tmp_path / "other-progress")))


def test_time_limited_runs_each_make_progress_until_drained(feed, table):
    for price in range(5):
        send_prices(feed, price)
    run = StreamRun(
        feed.run.checkpoint, ReadOptions(batch_limit=1), timedelta(milliseconds=1)
    )
    counts = [0]
    while counts[-1] < 5:
        land(feed.topic, table, run)
        counts.append(table.read().count())
        assert counts[-1] > counts[-2]
    assert len(counts) > 2
    assert read_prices(table) == [0, 1, 2, 3, 4]


def test_bounded_run_enforces_limits_and_resumes_from_checkpoint(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    for first_price in range(0, 80, 10):
        send_prices(feed, *range(first_price, first_price + 10))
    (tmp_path / "topic_messages.parquet").symlink_to(feed.topic.path)

    def run(**limits):
        return bounded_run(
            spark, str(tmp_path), folder=str(tmp_path / "landing"), **limits
        )

    with pytest.raises(ValueError, match="has 10 messages, over the batch limit"):
        run(batch_limit=9)
    assert run(time_limit=timedelta(0), batch_limit=19).count() in range(10, 80, 10)
    assert_rows_equal(
        run(batch_limit=19).select("msg_offset", "price"), [(n, n) for n in range(80)]
    )
    assert len(list(tmp_path.glob("landing/progress/commits/[0-9]"))) == 8


def test_delta_format_uses_delta_connector_without_silent_fallback(spark, empty_dir):
    mock_spark, mock_df = Mock(), Mock()
    table = LandedTable(mock_spark, "/landed", file_format="delta")
    table.writer(mock_df)
    table.read()
    assert (
        mock_df.mock_calls
        == call.writeStream.format("delta").option("path", "/landed").call_list()
    )
    assert mock_spark.mock_calls == [call.read.load("/landed", "delta", None)]
    with pytest.raises(Exception, match="Failed to find the data source: delta"):
        delta_stream_sink(spark, empty_dir, table_format="delta")


def test_schema_upgrade_widens_old_rows_without_rewriting_files(feed):
    feed.send([(NOON, quote_json("A", 247.1, NOON, volume=5))])
    old_files = feed.consume(land_in_version, schema_version=1).inputFiles()
    volumes = {"7": 7, "-1": -1, str(2**63 - 1): 2**63 - 1}
    volumes |= dict.fromkeys([str(2**63), "7.0", "1e3", '"7"', "[7]", "null"])
    feed.send((NOON, f'{{"price":247.1,"volume":{text}}}'.encode()) for text in volumes)
    upgraded_df = feed.consume(land_in_version)
    assert set(old_files) < set(upgraded_df.inputFiles())
    assert sorted(
        upgraded_df.select("msg_offset", "schema_version", "price", "volume").collect()
    ) == [
        (0, 1, 247.10000610351562, None),
        *(
            (offset, 2, 247.1, volume)
            for offset, volume in enumerate(volumes.values(), 1)
        ),
    ]


def test_follow_mode_stops_at_time_limit(spark, feed):
    table = LandedTable(spark, feed.output, number_type="DOUBLE")
    send_prices(feed, 712345.67)
    run = StreamRun(
        feed.run.checkpoint, time_limit=timedelta(seconds=2), follow_every=timedelta(0)
    )
    assert not land(feed.topic, table, run)
    assert read_prices(table) == [712345.67]
    assert not spark.streams.active


def test_file_format_and_file_count_are_configurable(spark, feed, tmp_path):
    table = LandedTable(spark, feed.output, file_format="orc", max_writers=1)
    send_prices(feed, 1)
    send_prices(feed, 2)
    land(feed.topic, table, feed.run)
    assert read_prices(table) == [1, 2]
    assert len(list((tmp_path / "output").glob("*.orc"))) == 1


def test_each_batch_commits_one_version_and_replay_is_idempotent(spark, feed):
    table = open_versioned_landed_table(spark, feed.output, by_day=True)
    for batch_prices in (1, None), (3,):
        send_prices(feed, *batch_prices)
        land_versions(feed.topic, table, feed.run)
    drop_last_commit(feed.run.checkpoint)
    land_versions(feed.topic, table, feed.run)
    assert_rows_equal(count_rows_by_version(table), [(0, "A", 2, 1), (1, "A", 3, 2)])
