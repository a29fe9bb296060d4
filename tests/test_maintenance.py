"""Tests that maintenance jobs are idempotent and preserve data when rewriting tables."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from quotemill.operators.messages import parse_valid_quote_messages
from quotemill.operators.quotes import (
    to_serving_schema,
    valid_quotes,
    with_day,
    with_parsed_timestamp,
)
from quotemill.plans.curation.history import (
    DailyHistory,
    history_upsert,
    overwrite_history,
)
from quotemill.plans.maintenance import dead_letters, landed, serving, topic
from quotemill.schemas import (
    BAR_SCHEMA,
    LANDED_SCHEMA,
    POSITION_FIELDS,
    QUOTE_FIELDS,
    SERVING_SCHEMA,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.versioned import VersionedTable
from tests.comparing import (
    assert_matches_definition,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.snapshots import EXTREME_TIMESTAMPS


@pytest.fixture
def snapshot(spark, awkward_dir):
    return Snapshot(spark, awkward_dir)


def test_export_missing_completes_partial_export_and_is_idempotent(
    spark, snapshot, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), SERVING_SCHEMA)
    table.append(to_serving_schema(snapshot.landed().limit(1000)))
    for _ in range(2):
        serving.export_missing(snapshot.landed(), table)
        assert_rows_equal(
            table.read(), collect_sorted_rows(to_serving_schema(snapshot.landed()))
        )


def test_replicate_rows_spreads_large_counts_across_partitions(frame):
    df = frame("name STRING, n BIGINT", [("once", 1), ("full", 10), ("many", 95)])
    replicated_df = serving.replicate_rows(df, "n", per_task=10).selectExpr(
        "*", "spark_partition_id()"
    )
    actual = collect_sorted_rows(replicated_df)
    assert Counter(name for name, _ in actual) == {"once": 1, "full": 10, "many": 95}
    assert max(Counter(actual).values()) <= 20


def test_backfill_is_idempotent(snapshot):
    table = snapshot.working_copy("landed_quotes", LANDED_SCHEMA)
    backfilled_df = landed.backfill(snapshot.messages(), table)
    assert_rows_equal(
        with_parsed_timestamp(table.last_added()),
        collect_sorted_rows(backfilled_df.select(*QUOTE_FIELDS)),
    )
    assert landed.backfill(snapshot.messages(), table).isEmpty()
    assert table.read().count() == snapshot.landed().count() + backfilled_df.count()


def test_retention_is_idempotent(snapshot):
    table = snapshot.working_copy("landed_quotes", LANDED_SCHEMA)
    for _ in range(2):
        landed.apply_retention(table, landed.DEFAULT_CUTOFF)
    assert_rows_equal(table.read(2), collect_sorted_rows(table.read(1)))


def test_retention_does_not_rewrite_recent_partitions(snapshot, tmp_path):
    landed_df = snapshot.landed().filter("symbol IN ('HOT', 'AAA')")
    cutoff = datetime(2024, 12, 23, 6)
    table = landed.compact(landed_df, str(tmp_path))
    recent_partitions = [date(2025, 1, 6), None]
    files_before = table.read(partitions=recent_partitions).inputFiles()
    landed.apply_retention(table, cutoff)
    assert files_before and set(
        table.read(partitions=recent_partitions).inputFiles()
    ) == set(files_before)
    assert_rows_equal(
        table.read().drop("day"),
        collect_sorted_rows(landed.downsample_old_quotes(landed_df, cutoff)),
    )


def test_overwrite_history_is_idempotent(spark, snapshot, tmp_path):
    table = VersionedTable(spark, str(tmp_path), BAR_SCHEMA)
    for _ in range(2):
        overwrite_history(snapshot.landed(), table)
    assert_rows_equal(table.read(), collect_sorted_rows(table.read(0)))


def test_overlapping_history_upserts_match_single_upsert(snapshot, tmp_path):
    history = DailyHistory(valid_quotes(with_day(snapshot.landed())), str(tmp_path))
    history.build()
    quotes_df = parse_valid_quote_messages(snapshot.messages())
    history.merge(quotes_df.filter("topic = 'new'"))
    history.merge(quotes_df.filter("msg_partition = 0"))
    assert_matches_definition(history.changes_since(0), history_upsert, snapshot.folder)


def test_history_and_retention_handle_timestamps_outside_years_1_to_9999(
    frame, tmp_path
):
    quotes = [
        ("A", price, None, None, None, timestamp)
        for timestamp in EXTREME_TIMESTAMPS
        for price in (1, 2)
    ]
    landed_df = frame(LANDED_SCHEMA, quotes)
    history = DailyHistory(
        valid_quotes(with_day(landed_df.filter("price = 1"))), str(tmp_path / "bars")
    )
    history.build()
    for _ in range(2):
        history.merge(valid_quotes(landed_df))
    assert collect_sorted_rows(
        history.bars.read().selectExpr("year(day)", "n_quotes")
    ) == [(0, 2), (10_000, 2)]

    table = landed.compact(landed_df, str(tmp_path / "landed"))
    landed.apply_retention(table, landed.DEFAULT_CUTOFF)
    retained_df = table.read().selectExpr("year(day)", "price")
    assert collect_sorted_rows(retained_df) == [(0, 2), (10_000, 1), (10_000, 2)]


def test_compaction_reports_stats_for_every_day(spark, data_dir):
    daily_stats = landed.landed_compaction(spark, data_dir).toArrow()
    expected = run_sql(
        data_dir,
        """SELECT timestamp::DATE, count(*), count(DISTINCT symbol), min(timestamp),
                  max(timestamp), 1 FROM typed_landed GROUP BY 1""",
        uses="typed_landed",
    )
    assert_rows_equal(daily_stats, collect_sorted_rows(expected))


def test_compaction_preserves_rows_and_respects_target_file_size(snapshot, tmp_path):
    landed_df = snapshot.landed().filter("symbol = 'HOT' OR symbol IS NULL")
    table = landed.compact(landed_df, str(tmp_path), file_bytes=4096)
    assert_rows_equal(table.read().drop("day"), collect_sorted_rows(landed_df))
    files = table.read(partitions=[date(2024, 12, 23)]).inputFiles()
    assert len(files) > 1 and all("day=2024-12-23" in file for file in files)


def test_compaction_is_not_committed_on_row_mismatch(
    spark, frame, tmp_path, monkeypatch
):
    original_with_day = landed.with_day
    monkeypatch.setattr(landed, "with_day", lambda df: original_with_day(df.distinct()))
    with pytest.raises(landed.RowMismatchError):
        landed.compact(frame(LANDED_SCHEMA, [("A",), ("A",)]), str(tmp_path))
    assert VersionedTable(spark, str(tmp_path), LANDED_SCHEMA).versions() == []


def test_repair_writes_recovered_quotes_and_quarantines_failures(
    spark, snapshot, tmp_path
):
    recovered_table = VersionedTable(spark, str(tmp_path / "recovered"), LANDED_SCHEMA)
    quarantine_table = VersionedTable(
        spark, str(tmp_path / "quarantine"), dead_letters.DEAD_LETTER_SCHEMA
    )
    attempts_df = dead_letters.repair(snapshot.messages(), str(tmp_path))
    repaired_df = attempts_df.filter("repaired").select(*QUOTE_FIELDS)
    assert_rows_equal(
        valid_quotes(recovered_table.read()), collect_sorted_rows(repaired_df)
    )
    unrepaired_df = attempts_df.filter("NOT repaired").join(
        snapshot.messages(), list(POSITION_FIELDS)
    )
    assert_rows_equal(
        quarantine_table.read(),
        collect_sorted_rows(unrepaired_df.select(*POSITION_FIELDS, "msg_value")),
    )


def test_scrubbing_masks_tokens_and_preserves_other_bytes(spark, data_dir):
    messages_df = Snapshot(spark, data_dir).messages()
    expected = []
    for *columns, value in collect_sorted_rows(messages_df):
        masked, count = re.subn(rb"token=[\w-]+", b"token=***", value or b"")
        expected.append((*columns, None if value is None else masked, count))

    assert_rows_equal(topic.scrub_tokens(messages_df), expected)
    assert (
        topic.scrub_tokens(topic.scrub_tokens(messages_df))
        .filter("n_masked > 0")
        .isEmpty()
    )
    masked_rows = [(*row[:3], row[-1], row[-2]) for row in expected if row[-1]]
    assert masked_rows
    assert_rows_equal(topic.error_token_scrub(spark, data_dir), masked_rows)


def test_rekeying_puts_each_symbol_in_one_partition_in_time_order(spark, data_dir):
    rekeyed_df = topic.topic_rekey(spark, data_dir)
    expected = run_sql(
        data_dir,
        """SELECT topic, msg_partition, msg_offset, symbol, row_number() OVER (
               PARTITION BY symbol ORDER BY timestamp, msg_time, topic, msg_partition, msg_offset)
           FROM parsed_messages WHERE is_valid""",
        uses="parsed_messages",
    )
    assert_rows_equal(
        rekeyed_df.select(*POSITION_FIELDS, "symbol", "seq"),
        collect_sorted_rows(expected),
    )

    offsets_by_partition = defaultdict(list)
    positions_by_symbol = defaultdict(list)
    new_positions_df = rekeyed_df.select("new_partition", "new_offset", "symbol", "seq")
    for partition, offset, symbol, seq in collect_sorted_rows(new_positions_df):
        offsets_by_partition[partition].append(offset)
        positions_by_symbol[symbol].append((partition, seq))
    assert set(offsets_by_partition) == {0, 1, 2}
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    for positions in positions_by_symbol.values():
        assert positions == [
            (positions[0][0], seq + 1) for seq in range(len(positions))
        ]
