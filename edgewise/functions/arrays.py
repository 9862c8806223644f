"""Conversions between Arrow columns and NumPy arrays on executors."""

import numpy as np
import pyarrow as pa


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of numbers or equal-length nested lists to an array with rows on axis 0. Nulls become NaN."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    shape = [len(values)]
    while pa.types.is_list(values.type):
        flattened = values.flatten()
        shape.append(len(flattened) // max(len(values), 1))
        values = flattened
    return values.to_numpy(zero_copy_only=False).reshape(shape)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column with one row per entry along axis 0."""
    nested = pa.array(values.ravel())
    for length in reversed(values.shape[1:]):
        nested = pa.ListArray.from_arrays(
            np.arange(0, len(nested) + 1, length, dtype=np.int32), nested
        )
    return nested


def to_struct(**fields: np.ndarray) -> pa.StructArray:
    """Combine arrays with the same number of rows into one struct column."""
    return pa.StructArray.from_arrays(
        [to_arrow(values) for values in fields.values()], list(fields)
    )
