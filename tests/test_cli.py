"""End-to-end CLI tests, from argument parsing to output tables."""

import shlex
from datetime import datetime

import pytest

from quotemill.cli import main
from quotemill.schemas import BAR_FIELDS, LANDED_SCHEMA, SERVING_SCHEMA
from quotemill.sources.topics import FolderTopic
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.landing import open_versioned_landed_table
from tests.comparing import assert_rows_equal
from tests.feeding import Feed
from tests.snapshots import quote_json

DERBY_URL = "jdbc:derby:memory:cli;create=true"


def quotemill(command: str) -> None:
    main(shlex.split(command))


def test_polling_cycle_serves_failed_requests_without_leaking_token(
    spark, tmp_path, monkeypatch
):
    # The token is a dummy value, and this URL scheme prevents outbound requests.
    monkeypatch.setenv("QUOTE_TOKEN", "made-up")
    quotemill(
        "cycle 202502251325 --symbols A B --service-url none://quotes --token-env QUOTE_TOKEN "
        f"--rounds 2 --pause 0s --topic-dir {tmp_path}/topic --landed {tmp_path}/landed "
        f"--serving-dir {tmp_path} --table served --progress {tmp_path}/progress"
    )
    served = VersionedTable(spark, f"{tmp_path}/served", SERVING_SCHEMA).read()
    assert_rows_equal(served, [(symbol, *[None] * 5) for symbol in "AABB"])
    messages = FolderTopic(spark, f"{tmp_path}/topic").read().collect()
    assert not any(b"made-up" in message.msg_value for message in messages)


def test_versioned_table_landing_compaction_backfill_and_retention(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    noon = datetime(2025, 1, 20, 12)
    topic_args = f"--topic-dir {feed.topic.path}"
    landed_args = f"--landed {tmp_path}/landed --landed-format versioned"
    compacted_args = f"--landed {tmp_path}/compacted --landed-format versioned --by-day"
    table = open_versioned_landed_table(spark, f"{tmp_path}/compacted", by_day=True)

    feed.send([(noon, quote_json("A", 1, noon))])
    quotemill(f"land {topic_args} {landed_args} --progress {tmp_path}/progress")
    quotemill(f"compact {landed_args} --output {tmp_path}/compacted")
    feed.send([(noon, quote_json("A", 2, noon))])
    quotemill(f"backfill {topic_args} {compacted_args}")
    assert_rows_equal(table.read().select("price"), [(1,), (2,)])
    quotemill(f"retain 2025-02-01 {compacted_args}")
    assert_rows_equal(table.read().select("price"), [(2,)])

    quotemill(
        f"stream archive {topic_args} --output {tmp_path}/raw --progress {tmp_path}/archiving"
    )
    assert spark.read.parquet(f"{tmp_path}/raw").count() == 2


def test_topic_maintenance_commands_write_to_output_path(spark, frame, tmp_path):
    feed = Feed(spark, tmp_path)
    noon = datetime(2025, 1, 20, 12)
    # The token is a dummy value for this test.
    values = (
        quote_json("A", 1, noon),
        quote_json("A", "2", noon),
        b'{"error":"token=made-up"}',
    )
    feed.send((noon, value) for value in values)
    frame(LANDED_SCHEMA, [("A", 3.0, None, None, None, "2025-01-20")]).write.parquet(
        f"{tmp_path}/landed"
    )
    topic_args = f"--topic-dir {feed.topic.path}"
    for command in "scrub", "rekey", "repair":
        quotemill(f"{command} {topic_args} --output {tmp_path}/{command}")
    quotemill(
        f"merge-history {topic_args} --landed {tmp_path}/landed --output {tmp_path}/history"
    )

    scrubbed = FolderTopic(spark, f"{tmp_path}/scrub").read().filter("msg_offset = 2")
    assert_rows_equal(scrubbed.select("msg_value"), [(b'{"error":"token=***"}',)])
    rekeyed = FolderTopic(spark, f"{tmp_path}/rekey").read()
    assert_rows_equal(rekeyed.select("msg_key", "msg_value"), [(b"A", values[0])])
    recovered = open_versioned_landed_table(
        spark, f"{tmp_path}/repair/recovered"
    ).read()
    assert_rows_equal(recovered.select("price", "timestamp"), [(2, str(noon))])
    table_args = f"--landed {tmp_path}/landed --table bars={tmp_path}/history/bars"
    quotemill(f"sql 'SELECT * FROM bars' {table_args} --output {tmp_path}/bars")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bars").select(*BAR_FIELDS), [(3, 3, 1, 1, 2)]
    )


def test_consumers_accept_parameters(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    noon = datetime(2025, 1, 20, 12)
    feed.send((noon, quote_json("A", price, noon, open=100)) for price in (102, 106))
    path_args = f"--topic-dir {feed.topic.path} --output {feed.output} --progress {tmp_path}/progress"
    quotemill(f"stream alerts {path_args} --set threshold_pct=5")
    assert_rows_equal(
        VersionedTable.open(spark, feed.output).read().select("price"), [(106,)]
    )


def test_named_jobs_are_listed_and_accept_parameters(
    spark, awkward_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        quotemill("run --help")
    assert "top_movers" in capsys.readouterr().out
    quotemill(f"run top_movers {awkward_dir} --set top=2 --output {tmp_path}/movers")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/movers").select("rank").distinct(), [(1,), (2,)]
    )
    with pytest.raises(SystemExit, match="no parameter bottom"):
        quotemill(f"run top_movers {awkward_dir} --set bottom=2")
