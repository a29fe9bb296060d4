"""Convert return series to matrices, one bounded block of symbols at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_shared_days(series: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the sorted days present in at least two rows of `build_return_series` output."""
    days, counts = np.unique(
        pc.list_flatten(series["days"]).to_numpy(), return_counts=True
    )
    return days[counts > 1]


def build_return_matrix(
    series: pa.RecordBatch | pa.Table, days: np.ndarray, missing: float
) -> np.ndarray:
    """Build a symbol-by-day return matrix for the sorted `days`, filling gaps with `missing`."""
    row_idx = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
    )
    flat_days, returns = (
        pc.list_flatten(series[name]).to_numpy() for name in ("days", "returns")
    )
    day_mask = np.isin(flat_days, days)
    matrix = np.full((len(series), len(days)), missing, float)
    matrix[row_idx[day_mask], np.searchsorted(days, flat_days[day_mask])] = returns[
        day_mask
    ]
    return matrix
