"""Represent each symbol's daily returns as a vector aligned to a shared trading calendar."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.matrices import ArrowRows, as_array_column, to_calendar_matrix
from tickloom.operators.returns import build_return_histories
from tickloom.sources.scratch import materialize

# Returns are clipped to this magnitude so that a stock split or a misplaced decimal point cannot dominate.
RETURN_LIMIT = 0.2


@dataclass(frozen=True)
class TradingCalendar:
    """The trading days, as sorted day numbers, that define the dimensions of a return vector."""

    days: np.ndarray

    def vectors(self, histories: ArrowRows) -> np.ndarray:
        """Return a matrix of clipped returns with one row per symbol, filling missing days with 0."""
        return np.clip(
            to_calendar_matrix(histories, self.days, 0.0), -RETURN_LIMIT, RETURN_LIMIT
        )

    def directions(self, histories: ArrowRows) -> np.ndarray:
        """Return the vectors normalized to unit length."""
        vectors = self.vectors(histories)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def by_day(
        self, vectors: np.ndarray, id_col: str, value_col: str, first_no: int
    ) -> pa.Table:
        """Unpivot a small set of vectors into a table of ``id_col``, ``session_date`` and ``value_col``."""
        ids = np.arange(first_no, first_no + len(vectors), dtype=np.int32)
        dates = pa.array(np.tile(self.days, len(vectors)), pa.date32())
        return pa.table(
            {
                id_col: ids.repeat(len(self.days)),
                "session_date": dates,
                value_col: vectors.ravel(),
            }
        )


def materialize_return_histories(
    bars: DataFrame, moving_only: bool = False
) -> tuple[DataFrame, TradingCalendar]:
    """Materialize the output of ``build_return_histories`` for reuse, and return it with its calendar."""
    histories = build_return_histories(bars)
    if moving_only:
        histories = histories.where(F.exists("returns", lambda value: value != 0))
    histories = materialize(histories)
    days = histories.select(F.explode("days")).distinct().collect()
    return histories, TradingCalendar(
        np.array(sorted(day for (day,) in days), dtype=np.int32)
    )


def materialize_unit_vectors(bars: DataFrame) -> tuple[DataFrame, TradingCalendar]:
    """Materialize a unit ``vector`` for each ``symbol`` with a nonzero return, and return them with the calendar."""
    histories, calendar = materialize_return_histories(bars, moving_only=True)

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "vector": as_array_column(calendar.directions(batch)),
                }
            )

    return (
        materialize(
            histories.mapInArrow(
                normalize_batches, "symbol string, vector array<double>"
            )
        ),
        calendar,
    )
