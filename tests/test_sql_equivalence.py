"""Test that every query with a reference SQL statement returns the same rows as that statement."""

import sys

import pytest

from tests.comparing import assert_matches_sql
from tickloom.cli import find_queries

QUERIES = find_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
# The streaming tests already run streaming queries on the edge-case rows, across several micro-batches.
BATCH_QUERIES = [name for name in SQL_STATEMENTS if not name.startswith("stream_")]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), SQL_STATEMENTS[name], sample_dir
    )


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_sql_on_edge_cases_with_hot_key_split(
    spark, odd_dir, tight_limits, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)
