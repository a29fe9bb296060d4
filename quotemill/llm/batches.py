"""Helpers for applying vectorized Python functions to a text column in size-limited batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.corpus import valid_utf8_text

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 2**18
SLICE_ROWS = 4096
_VECTOR_BLOCK_SIZE = 2048

Batches = Iterator[pa.RecordBatch]


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` with its class definitions, which may not be installed on executors."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def to_text_array(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Convert `column` to a contiguous string array, replacing nulls with empty strings."""
    texts = column.fill_null("").cast(pa.large_string())
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def iter_text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.LargeStringArray]:
    """Yield slices of `to_text_array(column)` in order. A text over `max_bytes` is yielded alone."""
    texts = to_text_array(column)
    _, offsets = utf8_bytes(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield texts[start:stop]
        start = stop


def utf8_bytes(
    texts: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes and the `len(texts) + 1` offsets delimiting the texts."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each position before the last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into a flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pack_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each segment of `values`, delimited by `offsets`, into one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_batches(
    df: DataFrame, schema: str, map_fn: Callable[[Batches], Iterable[Sequence]]
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields sequences of columns in `schema` order."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Batches:
        return (
            build_record_batch(columns, arrow_schema) for columns in map_fn(batches)
        )

    return df.mapInArrow(map_partition, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def with_text_batch_columns(
    docs: DataFrame,
    schema: str,
    batch_fn: Callable[[pa.LargeStringArray], Sequence],
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to each slice of texts.

    Only the text is sent to Python, with no shuffle. Columns with the same names are replaced.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(column: pa.Array) -> pa.Array:
        slices = iter_text_slices(column, max_rows=max_rows)
        batches = [
            build_record_batch(batch_fn(texts), arrow_schema) for texts in slices
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not duplicate it into every filter on its output.
    udf = compute_columns.asNondeterministic()
    temp_col = f"results_{uuid4().hex}"
    output_cols = {field: col(temp_col)[field] for field in arrow_schema.names}
    return (
        docs.withColumn(temp_col, udf(valid_utf8_text()))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def sum_over_texts(
    docs: DataFrame,
    length: int,
    accumulate_fn: Callable[[np.ndarray, pa.LargeStringArray], None],
    max_rows: int = SLICE_ROWS,
) -> np.ndarray:
    """Aggregate text slices into a vector of size `length`, updated in place by `accumulate_fn`."""

    def sum_partition(batches: Batches) -> np.ndarray:
        total = np.zeros(length)
        for batch in batches:
            for texts in iter_text_slices(batch["text"], max_rows=max_rows):
                accumulate_fn(total, texts)
        return total

    return sum_over_partitions(docs.select(valid_utf8_text()), length, sum_partition)


def sum_over_partitions(
    df: DataFrame, length: int, partial_sum_fn: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Sum the per-partition vectors returned by `partial_sum_fn`.

    The vectors are split into blocks and reduced by block on the executors, so the driver
    collects only one vector regardless of the number of partitions.
    """
    schema = "start INT, block BINARY"

    def emit_blocks(batches: Batches) -> Iterator[Sequence]:
        vector = partial_sum_fn(batches).astype(np.float64)
        starts = np.arange(0, length, _VECTOR_BLOCK_SIZE)
        nonzero_mask = np.logical_or.reduceat(vector != 0, starts)
        yield starts[nonzero_mask], pc.filter(
            pack_binary_rows(vector, np.append(starts, length)), nonzero_mask
        )

    def sum_blocks(batches: Batches) -> Iterator[Sequence]:
        block_sums = {}
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                block_sums[start] = block_sums.get(start, 0) + np.frombuffer(
                    block.as_py()
                )
        yield list(block_sums), [block.tobytes() for block in block_sums.values()]

    blocks_df = map_batches(df, schema, emit_blocks).repartition("start")
    total = np.zeros(length)
    for start, block in map_batches(blocks_df, schema, sum_blocks).collect():
        total[start : start + _VECTOR_BLOCK_SIZE] = np.frombuffer(block)
    return total
