"""Extract the leading common factors from the daily returns of all symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.models.vectors import materialize_return_histories
from tickloom.operators.matrices import sum_over_batches
from tickloom.sources.appends import create_empty_df
from tickloom.sources.versioned import replace_table

_RESULT_SCHEMA = "symbol string, factor_no int, loading double, explained_share double"
_FACTOR_VALUES_SCHEMA = "factor_no int, session_date date, value double"


def fit_market_factors(
    bars_df: DataFrame, factors_table: str, num_factors: int = 3
) -> DataFrame:
    """Return each symbol's loading on each factor, and write the daily factor values to ``factors_table``.

    The factors are the leading right singular vectors of the symbol-by-day return matrix. They are
    computed from its Gram matrix, which is summed across tasks and whose size depends only on the
    number of days.
    """
    spark = bars_df.sparkSession
    histories_df, calendar = materialize_return_histories(bars_df)
    if not (num_days := len(calendar.days)):
        replace_table(create_empty_df(spark, _FACTOR_VALUES_SCHEMA), factors_table)
        return create_empty_df(spark, _RESULT_SCHEMA)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        vectors = calendar.vectors(batch)
        return vectors.T @ vectors

    gram = sum_over_batches(histories_df, compute_gram_matrix, (num_days, num_days))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    factors = eigenvectors.T[::-1][:num_factors]
    factors = (
        factors
        * np.sign(factors[np.arange(len(factors)), np.abs(factors).argmax(axis=1)])[
            :, None
        ]
    )
    explained_shares = np.maximum(eigenvalues[::-1][:num_factors], 0.0) / (
        np.trace(gram) or 1.0
    )
    replace_table(
        spark.createDataFrame(
            calendar.by_day(factors, "factor_no", "value", first_no=1),
            _FACTOR_VALUES_SCHEMA,
        ),
        factors_table,
    )

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = calendar.vectors(batch) @ factors.T
            row_indices, factor_indices = np.indices(
                loadings.shape, dtype=np.int32
            ).reshape(2, -1)
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].take(row_indices),
                    "factor_no": factor_indices + 1,
                    "loading": loadings.ravel(),
                    "explained_share": explained_shares[factor_indices],
                }
            )

    return histories_df.mapInArrow(compute_loadings, _RESULT_SCHEMA)
