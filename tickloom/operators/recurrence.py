"""First-order linear recurrences, such as exponential moving averages, which window frames cannot express."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


class LinearRecurrence(NamedTuple):
    """The recurrence ``value = decay * previous value + inflow``, starting from zero. Neither term may be null."""

    decay: Column
    inflow: Column


def scan(decay: np.ndarray, inflow: np.ndarray) -> np.ndarray:
    """Solve a recurrence along the first axis with a Hillis-Steele prefix scan.

    A decay of zero resets the recurrence, even if the previous value is infinite.
    """
    decay = np.array(decay, dtype=float)
    values = np.array(inflow, dtype=float)
    stride = 1
    with np.errstate(invalid="ignore", over="ignore"):
        while stride < len(values):
            values[stride:] += np.where(
                decay[stride:] == 0, 0.0, decay[stride:] * values[:-stride]
            )
            decay[stride:] = decay[stride:] * decay[:-stride]
            stride *= 2
    return values


def solve_recurrences(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    recurrences: Mapping[str, LinearRecurrence],
) -> DataFrame:
    """Add one column per recurrence, evaluated over the ordered rows of each key.

    Sorted rows are streamed in Arrow batches that can span many keys, so neither memory use nor
    the number of Python calls depends on the key distribution.
    """
    input_columns = df.columns
    names = list(recurrences)
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    flagged = df.withColumn("_is_first", is_first).sortWithinPartitions(
        *keys, *order_by
    )
    terms = {}
    for name, (decay, inflow) in recurrences.items():
        terms[f"_decay_{name}"] = F.when(F.col("_is_first"), 0.0).otherwise(decay)
        terms[f"_inflow_{name}"] = inflow.cast("double")

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_values = dict.fromkeys(names, 0.0)
        for batch in batches:
            output_batch = batch.select(input_columns)
            for name in names:
                decay = np.append(0.0, batch[f"_decay_{name}"].to_numpy())
                values = scan(
                    decay,
                    np.append(last_values[name], batch[f"_inflow_{name}"].to_numpy()),
                )
                last_values[name] = values[-1]
                output_batch = output_batch.append_column(name, pa.array(values[1:]))
            yield output_batch

    schema = StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in names)]
    )
    return flagged.withColumns(terms).mapInArrow(solve_batches, schema)
