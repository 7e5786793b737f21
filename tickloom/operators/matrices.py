"""Conversions between Spark array columns and the NumPy matrices used inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ArrowRows = pa.Table | pa.RecordBatch


def flatten_array_column(table: ArrowRows, column_name: str) -> np.ndarray:
    """Flatten an array column into a 1-D array in row order."""
    return np.asarray(pc.list_flatten(table[column_name]))


def as_matrix(table: ArrowRows, column_name: str) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return flatten_array_column(table, column_name).reshape(
        table.num_rows, -1 if table.num_rows else 0
    )


def as_array_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per matrix row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_calendar_matrix(
    histories: ArrowRows, calendar: np.ndarray, fill_value: float
) -> np.ndarray:
    """Pivot the ``days`` and ``returns`` arrays into a matrix with one column per day in ``calendar``."""
    matrix = np.full((histories.num_rows, len(calendar)), fill_value)
    row_idx = np.repeat(
        np.arange(histories.num_rows), pc.list_value_length(histories["days"])
    )
    matrix[
        row_idx, np.searchsorted(calendar, flatten_array_column(histories, "days"))
    ] = flatten_array_column(histories, "returns")
    return matrix


def sum_over_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the output of ``summarize`` over all Arrow batches. Its ``shape`` must not depend on the row count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((summarize(batch) for batch in batches), np.zeros(shape)).ravel()
        yield pa.record_batch({"cell": np.arange(total.size), "value": total})

    cell_sums = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    total = np.zeros(shape)
    sums_table = cell_sums.toArrow()
    total.flat[sums_table[0].to_numpy()] = sums_table[1].to_numpy()
    return total
