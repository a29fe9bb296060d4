"""Tests for the two writable table types. The database is the embedded Derby bundled with Spark."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col
from quotemill.schemas import SERVING_SCHEMA
from quotemill.sources import versioned
from quotemill.sources.files import HadoopPath, SequentialLog
from quotemill.sources.versioned import VersionedTable
from tests.comparing import assert_rows_equal

DERBY_URL = "jdbc:derby:memory:tables;create=true"
ROWS = [
    (
        "AAA",
        247.10000610351562,
        1.0,
        None,
        0.0,
        datetime(2025, 2, 25, 13, 25, 59, 999_000),
    ),
    ("ＡＡＡ'", 1.5, None, None, None, datetime(1970, 1, 1)),
    (None,) * 6,
]
DATED_SCHEMA = "n INT, day DATE"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def test_versions_are_immutable_and_rewrite_replaces_only_given_partitions(
    spark, frame, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), DATED_SCHEMA, partition_by="day")
    initial_rows = [(1, MONDAY), (2, TUESDAY), (3, None)]
    table.append(frame(DATED_SCHEMA, initial_rows))
    table.rewrite(
        lambda df: df.withColumn("n", col("n") * 10), partitions=[MONDAY, None]
    )

    assert table.versions() == [0, 1]
    assert_rows_equal(table.read(0), initial_rows)
    assert_rows_equal(table.read(), [(10, MONDAY), (2, TUESDAY), (30, None)])
    assert_rows_equal(table.last_added(), [(10, MONDAY), (30, None)])
    assert all(
        f"day={TUESDAY}" in file
        for file in table.read(partitions=[TUESDAY]).inputFiles()
    )
    assert len(table.superseded_folders(oldest_kept=1)) == 2
    assert table.partitions_where(col("day") > MONDAY) == [str(TUESDAY)]
    inserts = [(1, 0, 1), (2, 0, 1), (3, 0, 1), (10, 1, 1), (30, 1, 1)]
    assert_rows_equal(table.changes().drop("day"), [*inserts, (1, 1, -1), (3, 1, -1)])


@pytest.mark.parametrize("n_entries", [0, 1, 2, 7, 8, 10_000])
def test_last_log_entry_is_found_without_directory_listing(
    spark, tmp_path, monkeypatch, n_entries
):
    for entry_number in range(n_entries):
        (tmp_path / f"{entry_number:010d}.json").write_text("0")
    monkeypatch.setattr(HadoopPath, "names", None)
    log = SequentialLog(HadoopPath(spark, str(tmp_path)))
    assert log.last_number() == n_entries - 1
    log.create(n_entries, {"a": 1})
    assert log.read(log.last_number()) == {"a": 1}


def test_long_version_history_is_rebuilt_from_small_metadata_files(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    table = VersionedTable(spark, str(tmp_path), DATED_SCHEMA, partition_by="day")
    monkeypatch.setattr(table, "_write", lambda folders: folders)
    monkeypatch.setattr(table, "_scan", set)
    monkeypatch.setattr(versioned, "_MERGE_EVERY", 1000)
    active_folders, history = set(), []
    for version in range(300):
        day = rng.randrange(40)
        folder = f"commit=c{version}/day={day}"
        if rng.random() < 0.8:
            table.append([folder])
        else:
            table.rewrite(lambda _: [folder], partitions=[day])
            active_folders = {
                path for path in active_folders if not path.endswith(f"={day}")
            }
        history.append(active_folders := active_folders | {folder})
    assert [table.read(version) for version in table.versions()] == history
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("versions/*.json"))
        < 300 * 400
    )


@pytest.mark.parametrize("partition_by, n_files", [(None, 1), ("day", 2)])
def test_small_commits_are_compacted(
    spark, frame, tmp_path, monkeypatch, partition_by, n_files
):
    monkeypatch.setattr(versioned, "_MERGE_EVERY", 2)
    table = VersionedTable(spark, str(tmp_path), DATED_SCHEMA, partition_by)
    rows = [(0, MONDAY), (1, MONDAY), (2, MONDAY), (3, TUESDAY)]
    for row in rows:
        table.append(frame(DATED_SCHEMA, [row]))
    assert len(table.read().inputFiles()) == n_files
    assert_rows_equal(table.last_added(), rows[-1:])
    assert_rows_equal(
        table.changes().drop("day"), [(n, n, 1) for n in table.versions()]
    )
    for version in table.versions():
        assert_rows_equal(table.read(version), rows[: version + 1])
    assert len(table.superseded_folders(oldest_kept=1)) == 2


def test_table_persists_schema_and_partitioning(spark, frame, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, str(tmp_path))
    VersionedTable(spark, str(tmp_path), DATED_SCHEMA, "day").append(
        frame(DATED_SCHEMA, [(1, MONDAY)])
    )
    assert_rows_equal(VersionedTable.open(spark, str(tmp_path)).read(), [(1, MONDAY)])
    with pytest.raises(ValueError, match="partitioned by day"):
        VersionedTable(spark, str(tmp_path), DATED_SCHEMA).read()


def test_rewrite_fails_on_concurrent_commit_without_data_loss(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), DATED_SCHEMA)

    def append_during_rewrite(df):
        table.append(frame(DATED_SCHEMA, [(1, MONDAY)]))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(append_during_rewrite)
    assert_rows_equal(table.read(), [(1, MONDAY)])


def test_rewrite_does_not_modify_initial_source_files(spark, frame, tmp_path):
    source = tmp_path / "source"
    frame(DATED_SCHEMA, [(1, MONDAY)]).write.parquet(str(source))
    original_files = sorted(source.iterdir())
    table = VersionedTable(spark, str(tmp_path / "copy"), DATED_SCHEMA).start_from(
        str(source)
    )
    table.rewrite(lambda df: df.union(df))
    assert_rows_equal(table.read(), [(1, MONDAY)] * 2)
    assert sorted(source.iterdir()) == original_files
    assert table.superseded_folders(oldest_kept=1) == []
