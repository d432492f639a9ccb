"""Conversions between Arrow array columns and NumPy matrices inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_ROWS = 2048
# Limit memory use: wide rows fill default-sized batches, and a task holds several copies of each.
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**21)}


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, with NaN for null elements."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    lengths = list_array.value_lengths().unique()
    if len(lengths) != 1 or lengths.null_count:
        raise ValueError("feature arrays must be present and equally long")
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(
        len(list_array), lengths[0].as_py()
    )


def iter_matrix_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the first column of each batch as matrices of at most ``CHUNK_ROWS`` rows."""
    for batch in batches:
        for start in range(0, len(batch), CHUNK_ROWS):
            yield to_matrix(batch.column(0).slice(start, CHUNK_ROWS))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())
