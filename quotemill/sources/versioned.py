"""Versioned Parquet tables with atomic commits, for clusters without a table format.

Each commit writes its data to a new folder, then commits by creating a small JSON log entry that
lists the added and removed folders. Data files are never modified or deleted, which gives readers
snapshot isolation and time travel.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, regexp_extract
from pyspark.sql.types import StructType

from quotemill.sources.files import HadoopPath, SequentialLog
from quotemill.sources.tables import BatchId, Transform, create_local_dataframe

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MERGE_EVERY = 32
_SMALL_FOLDER_BYTES = 32 * 2**20
_COMMIT_NAME_PATTERN = ".*/commit=(c[0-9a-f]+)|"


class _Change(NamedTuple):
    added: list[str]
    removed: list[str]

    def then(self, later: _Change) -> _Change:
        transient = set(self.added) & set(later.removed)
        combined = self.added + later.added, self.removed + later.removed
        return _Change(
            *([path for path in paths if path not in transient] for paths in combined)
        )

    @property
    def size(self) -> int:
        return 1 + len(self.added) + len(self.removed)


@dataclass(frozen=True)
class _Version:
    """A log entry: the commit's `change`, compaction (`merge`) and net change since `base`."""

    schema: str
    partition_by: str | None
    number: int = -1
    last_batches: dict[str, int] = field(default_factory=dict)
    change: _Change = _Change([], [])
    merge: _Change = _Change([], [])
    base: int = -1
    since_base: _Change = _Change([], [])

    def includes(self, batch_id: BatchId | None) -> bool:
        return batch_id is not None and batch_id.number <= self.last_batches.get(
            batch_id.writer, -1
        )


class VersionedTable:
    """A versioned table at a fixed path. A concurrent commit conflict raises `FileExistsError`.

    `partition_by` must be a date or integer column, or a string column that needs no path escaping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        write_options: Mapping[str, str | int] | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._empty = _Version(schema, partition_by)
        self._write_options = write_options or {}
        self._data = HadoopPath(spark, f"{path}/data").absolute()
        self._log = SequentialLog(HadoopPath(spark, f"{path}/versions"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table with its stored schema and partitioning."""
        log = SequentialLog(HadoopPath(spark, f"{path}/versions"))
        if log.last_number() < 0:
            raise FileNotFoundError(f"There is no versioned table at {path}")
        first_entry = log.read(0)
        return cls(spark, path, first_entry["schema"], first_entry["partition_by"])

    def versions(self) -> list[int]:
        """List the committed version numbers, starting at 0."""
        return list(range(self._log.last_number() + 1))

    def read(
        self, version: int | None = None, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the table as of `version` (default: latest), optionally pruned to `partitions`."""
        return self._scan(self._folders(self._load(version), partitions))

    def last_added(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._scan(self._load().change.added)

    def changes(self) -> DataFrame:
        """Read the rows each `version` added (`sign` 1) and removed (`sign` -1) in one scan."""
        events = [
            (folder, number, sign)
            for number in self.versions()
            for sign, folders in zip((1, -1), self._load(number).change)
            for folder in folders
        ]
        log_rows = [(self._folder_key(folder), *event) for folder, *event in events]
        log_df = create_local_dataframe(
            self.spark, log_rows, "folder_key STRING, version INT, sign INT"
        )
        join_key = regexp_extract("_metadata.file_path", _COMMIT_NAME_PATTERN, 1)
        if self.partition_by:
            join_key = concat(
                join_key, coalesce(self._partition_text(), lit(_NULL_PARTITION))
            )
        df = self._scan(
            sorted({folder for folder, *_ in events}), join_key.alias("folder_key")
        )
        return df.join(log_df, "folder_key").drop("folder_key")

    def start_from(self, source: str) -> VersionedTable:
        """Register unpartitioned Parquet data in place as version 0. `source` must not change."""
        self._commit(
            self._empty, _Change([HadoopPath(self.spark, source).absolute()], []), None
        )
        return self

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged, since Parquet stores values losslessly."""
        return df

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append `df` as a new version, unless `batch_id` is already committed."""
        head = self._load()
        if head.includes(batch_id):
            return
        new_folders = self._write(df)
        if self._log.last_number() > head.number:
            head = self._load()
        if not head.includes(batch_id):
            self._commit(head, _Change(new_folders, []), batch_id)

    def rewrite(
        self,
        transform: Transform,
        batch_id: BatchId | None = None,
        partitions: Iterable | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table, or only `partitions`, with the result of applying `transform`.

        Output rows in other partitions are appended to them. `verify` is called on the written
        rows before they are visible to readers, and can raise to abort the commit.
        """
        head = self._load()
        if head.includes(batch_id):
            return
        old_folders = self._folders(head, partitions)
        new_folders = self._write(transform(self._scan(old_folders)))
        if verify:
            verify(self._scan(new_folders))
        self._commit(head, _Change(new_folders, old_folders), batch_id)

    def partitions_where(self, condition: Column) -> list[str | None]:
        """List the partition values that match `condition`, using only metadata."""
        raw_values = {
            (_parse_partition_value(folder),) for folder in self._folders(self._load())
        }
        data_type = self.schema[self.partition_by].dataType
        value = (
            nullif("name", lit(_NULL_PARTITION))
            .cast(data_type)
            .alias(self.partition_by)
        )
        values = create_local_dataframe(self.spark, raw_values, "name STRING").select(
            value
        )
        return self.partitions_of(values.filter(condition))

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """List the partition values in `df` as strings, since Python dates end at year 9999."""
        return [
            value for (value,) in df.select(self._partition_text()).distinct().collect()
        ]

    def superseded_folders(self, oldest_kept: int) -> list[str]:
        """List the table-owned folders needed only by versions before `oldest_kept`.

        They can be deleted to reclaim storage once no reader uses those versions.
        """
        versions = map(self._load, range(oldest_kept + 1))
        removed = (
            path for old in versions for path in old.change.removed + old.merge.removed
        )
        return sorted(folder for folder in removed if folder.startswith(self._data))

    def _partition_text(self) -> Column:
        return col(self.partition_by).cast("string")

    def _folder_key(self, folder: str) -> str:
        commit_id = re.match(_COMMIT_NAME_PATTERN, folder)[1] or ""
        return (
            commit_id + _parse_partition_value(folder)
            if self.partition_by
            else commit_id
        )

    def _folders(
        self, version: _Version, partitions: Iterable | None = None
    ) -> list[str]:
        change = version.since_base
        while version.base >= 0:
            version = self._load(version.base)
            change = version.since_base.then(change)
        if partitions is None:
            return change.added
        selected = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in change.added
            if _parse_partition_value(folder) in selected
        ]

    def _scan(self, folders: list[str], *extra_columns: Column) -> DataFrame:
        columns = *self.schema.names, *extra_columns
        if not folders:
            schema_with_metadata = (
                f"{self._empty.schema}, _metadata STRUCT<file_path: STRING>"
            )
            return create_local_dataframe(self.spark, [], schema_with_metadata).select(
                *columns
            )
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", self._data)
        # A streaming file sink's folder must be read separately, or Spark ignores its commit log.
        managed_folders = [
            folder for folder in folders if folder.startswith(self._data)
        ]
        groups = [
            managed_folders,
            *([folder] for folder in set(folders) - set(managed_folders)),
        ]
        scans = (reader.parquet(*group).select(*columns) for group in groups if group)
        return reduce(DataFrame.union, scans)

    def _write(self, df: DataFrame) -> list[str]:
        folder = f"{self._data}/commit=c{uuid4().hex}"
        df = df.select(*self.schema.names).to(self.schema)
        if not self.partition_by:
            df.write.options(**self._write_options).parquet(folder)
            return [folder]
        # Rebalance to avoid small files and split skewed partitions across tasks.
        writer = df.hint("rebalance", self.partition_by).write.options(
            **self._write_options
        )
        writer.partitionBy(self.partition_by).parquet(folder)
        return [f"{folder}/{name}" for name in HadoopPath(self.spark, folder).names()]

    def _load(self, number: int | None = None) -> _Version:
        number = self._log.last_number() if number is None else number
        if number < 0:
            return self._empty
        entry = self._log.read(number)
        if entry["partition_by"] != self.partition_by:
            raise ValueError(f"{self._data} is partitioned by {entry['partition_by']}")
        changes = {
            key: _Change(*entry[key]) for key in ("change", "merge", "since_base")
        }
        return _Version(**entry | changes)

    def _commit(
        self, head: _Version, change: _Change, batch_id: BatchId | None
    ) -> None:
        """Write the next log entry, merging in earlier deltas until one is at least twice its size.

        This keeps most entries small, and any version loads from a logarithmic number of files.
        """
        compaction = self._merge_small(head, change)
        base, since_base = head, change.then(compaction)
        while base.number >= 0 and base.since_base.size < 2 * since_base.size:
            base, since_base = self._load(base.base), base.since_base.then(since_base)
        version = replace(
            head,
            number=head.number + 1,
            last_batches=head.last_batches
            | ({batch_id.writer: batch_id.number} if batch_id else {}),
            change=change,
            merge=compaction,
            base=base.number,
            since_base=since_base,
        )
        self._log.create(version.number, vars(version))

    def _merge_small(self, head: _Version, change: _Change) -> _Change:
        """Compact small folders to keep reads fast under streaming appends. Every 32nd version
        compacts the last 32 versions, every 1,024th the last 1,024, and so on."""
        span = 1
        while (head.number + 2) % (span * _MERGE_EVERY) == 0:
            span *= _MERGE_EVERY
        if span == 1:
            return _Change([], [])
        excluded = {*self._folders(self._load(head.number + 1 - span)), *change.removed}
        candidates = {
            folder: self.partition_by and _parse_partition_value(folder)
            for folder in self._folders(head) + change.added
            if folder not in excluded
            and folder.startswith(self._data)
            and HadoopPath(self.spark, folder).n_bytes() < _SMALL_FOLDER_BYTES
        }
        n_folders = Counter(candidates.values())
        to_compact = [
            folder
            for folder, partition in candidates.items()
            if n_folders[partition] > 1
        ]
        return _Change(
            self._write(self._scan(to_compact).hint("rebalance")) if to_compact else [],
            to_compact,
        )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
