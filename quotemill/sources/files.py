"""File utilities for any Hadoop-compatible file system that Spark is configured for."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def __contains__(self, name: str) -> bool:
        return self._system.exists(self._handle.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """List this directory's entries by name, sorted, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def n_bytes(self) -> int:
        return self._system.getContentSummary(self._handle).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, raising `FileExistsError` if it already exists."""
        staging_path = self._hidden_sibling()
        stream = self._system.create(staging_path._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._take_over(staging_path)

    def remember(self, compute: Callable[[], str]) -> str:
        """Return this file's text, first creating it from `compute()` if it does not exist."""
        if not self.exists():
            self.create_text(compute())
        return self.read_text()

    def create_parquet(self, df: DataFrame, **options: int | str) -> None:
        """Write `df` atomically as Parquet, raising `FileExistsError` if this path exists."""
        staging_path = self._hidden_sibling()
        df.write.options(**options).parquet(staging_path.path)
        self._take_over(staging_path)

    def _hidden_sibling(self) -> HadoopPath:
        parent = self.absolute().rpartition("/")[0]
        return HadoopPath(self.spark, f"{parent}/_staged-{uuid4().hex}")

    def _take_over(self, staging_path: HadoopPath) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        if not self._system.rename(staging_path._handle, self._handle):
            raise OSError(f"Could not rename {staging_path.path} to {self.path}")


class SequentialLog:
    """An append-only log of immutable JSON files, numbered consecutively from 0."""

    def __init__(self, folder: HadoopPath):
        self._folder = folder
        self._known = -1

    def last_number(self) -> int:
        """Return the latest entry number, or -1 if the log is empty.

        Uses exponential search from the last known entry, since listing slows as the log grows.
        """
        step = 1
        while self._name(self._known + step) in self._folder:
            self._known, step = self._known + step, step * 2
        while step := step // 2:
            self._known += step * (self._name(self._known + step) in self._folder)
        return self._known

    def read(self, number: int) -> Any:
        return json.loads((self._folder / self._name(number)).read_text())

    def create(self, number: int, entry: Any) -> None:
        """Write an entry, raising `FileExistsError` if another writer already used `number`."""
        (self._folder / self._name(number)).create_text(json.dumps(entry))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"


class TemporaryFolder(HadoopPath):
    """A uniquely named temporary directory, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)

    def remove(self) -> None:
        self._system.delete(self._handle, True)
        self._system.cancelDeleteOnExit(self._handle)
