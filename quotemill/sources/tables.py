"""The interface for sink tables, and a helper for creating small local DataFrames."""

from collections.abc import Callable, Iterable
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Transform = Callable[[DataFrame], DataFrame]


class BatchId(NamedTuple):
    """An idempotency key that lets a table skip a replayed write."""

    writer: str
    number: int


class Table(Protocol):
    """A table with atomic writes, implemented by `DatabaseTable` and `VersionedTable`."""

    def read(self) -> DataFrame:
        """Read the table's current contents."""

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Return `df` with the values it would have after a round trip through the table."""

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append `df`, unless `batch_id` is already committed."""

    def rewrite(self, transform: Transform, batch_id: BatchId | None = None) -> None:
        """Apply `transform` and overwrite the table, unless `batch_id` is already committed."""


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so Spark knows its size and reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
