"""Column conversion between Arrow and NumPy, and row deduplication within a batch."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa


def as_floats(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a float64 array, mapping nulls to NaN."""
    return column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def per_distinct_row(
    formula: Callable[..., np.ndarray], columns: Sequence[pa.Array]
) -> pa.Array:
    """Evaluate ``formula(*columns)`` once per distinct row; null or non-finite inputs yield null.

    Many customers share the same frequency and age, so deduplicating avoids most of the work in a
    batch. If the formula returns a matrix, the result has one list per row.
    """
    inputs = np.stack([as_floats(column) for column in columns])
    is_valid = np.isfinite(inputs).all(axis=0)
    order = np.flatnonzero(is_valid)[np.lexsort(inputs[:, is_valid])]
    sorted_inputs = inputs[:, order]
    is_first = (np.diff(sorted_inputs, axis=1, prepend=np.nan) != 0).any(axis=0)
    values = formula(*sorted_inputs[:, is_first])

    inverse_idx = np.zeros(len(is_valid), dtype=np.int64)
    inverse_idx[order] = np.cumsum(is_first) - 1
    result = pa.array(values.ravel())
    if values.ndim == 2:
        result = pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * values.shape[1], result
        )
    return result.take(pa.array(inverse_idx, mask=~is_valid))
