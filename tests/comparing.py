"""Helpers for comparing results regardless of row order, with a tolerance for floating-point columns."""

import math
from collections import deque
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.datasets import SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{path / '**/*.parquet' if path.is_dir() else path}')"
            )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so that matching rows get the same or nearby positions."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (math.isnan(x), 0.0 if math.isnan(x) else x)
        for x in row
        if isinstance(x, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the actual and expected rows match one-to-one, ignoring order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    unmatched = deque(sorted(expected, key=_sort_key))
    assert len(actual) == len(
        unmatched
    ), f"{len(actual)} rows instead of {len(unmatched)}"
    for row in actual:
        matches = (
            all(
                _values_match(*pair, tolerance) for pair in zip(row, other, strict=True)
            )
            for other in unmatched
        )
        match_index = next(
            (index for index, is_match in enumerate(matches) if is_match), None
        )
        assert match_index is not None, f"found {row}, expected {unmatched[0]}"
        del unmatched[match_index]


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, collect_rows(expected))


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows written by each shuffle, from the last shuffle to the first."""

    def collect_counts(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        children = node.children()
        return counts + [
            count
            for index in range(children.size())
            for count in collect_counts(children.apply(index))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan().executedPlan())
