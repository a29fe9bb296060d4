"""Exponential moving averages, which are recursive and so cannot be expressed as SQL windows."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

# Output column -> (input column or earlier output, smoothing factor alpha).
Averages = Mapping[str, tuple[str, float]]


def span_to_alpha(span: int) -> float:
    """Return the smoothing factor for an exponential moving average with the given span."""
    return 2 / (span + 1)


def with_exponential_averages(
    df: DataFrame, key: str, order_by: str, averages: Averages
) -> DataFrame:
    """Add `averages` over each key's full series, seeded with its first value.

    Intended for bars, whose count per key is bounded by the calendar. Sorted rows are processed in
    batches with only the last value carried over, so a full series is never held in memory.
    """
    average_fields = [StructField(name, DoubleType()) for name in averages]
    return (
        df.repartition(key)
        .sortWithinPartitions(key, order_by)
        .mapInArrow(
            partial(_smooth_batches, key, averages),
            StructType([*df.schema, *average_fields]),
        )
    )


def _smooth_batches(
    key: str, averages: Averages, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_key, last_values = None, {}
    for batch in filter(len, batches):
        keys = batch[key]
        is_same_key = np.append(
            keys[0].as_py() == last_key, pc.equal(keys[1:], keys[:-1])
        )
        for output_col, (input_col, alpha) in averages.items():
            values = batch[input_col].to_numpy().astype(float)
            decay = np.where(is_same_key, 1 - alpha, 0.0)
            terms = np.where(is_same_key, alpha * values, values)
            terms[0] += decay[0] * last_values.get(output_col, 0.0)
            smoothed = _solve_recurrence(decay, terms)
            batch = batch.append_column(output_col, pa.array(smoothed))
            last_values[output_col] = smoothed[-1]
        last_key = keys[-1].as_py()
        yield batch


def _solve_recurrence(decay: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Solve y[i] = decay[i] * y[i - 1] + terms[i] in place by recursive doubling."""
    stride = 1
    while stride < len(terms):
        terms[stride:] += decay[stride:] * terms[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return terms
