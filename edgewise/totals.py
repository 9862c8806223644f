"""Sum one NumPy array per partition, such as a gradient or a table of counts."""

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CELLS_PER_ROW = 16


def sum_over_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``partition_func(batches)`` over the non-empty partitions of ``df``. Return zeros if all are empty.

    Each task splits its array into fixed-width rows, which a regular aggregation sums. This distributes the work over
    all reducers, each holding only running sums, and only the final array is collected to the driver.
    """
    size = math.prod(shape)
    n_rows = -(-size // CELLS_PER_ROW)
    cell_cols = [f"cell_{k}" for k in range(CELLS_PER_ROW)]

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        cells = np.zeros((n_rows, CELLS_PER_ROW))
        cells.reshape(-1)[:size] = partition_func(
            chain([first_batch], batches)
        ).reshape(-1)
        nonzero_rows = np.flatnonzero(cells.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(cells[nonzero_rows].T)],
            ["position", *cell_cols],
        )

    partial_df = df.mapInArrow(
        emit_partial_sums,
        ", ".join(["position long", *(f"{col} double" for col in cell_cols)]),
    )
    positions, *columns = (
        partial_df.groupBy("position").sum(*cell_cols).toArrow().columns
    )
    sums = np.zeros((n_rows, CELLS_PER_ROW))
    sums[positions.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in columns]
    )
    return sums.reshape(-1)[:size].reshape(shape)
