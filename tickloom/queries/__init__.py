"""Query entry points: each takes a SparkSession and a data directory, runs a job and returns its result.

The directory contains the tables defined in ``tickloom.sources.datasets``. Jobs that write output use a
scratch folder and return the data read back from it. Where a result can be expressed in SQL, an equivalent
DuckDB query is defined next to the function as ``<NAME>_SQL``, and the tests compare the two.
"""

from datetime import UTC, datetime

# Ingestion time cutoff for queries that replay a table in two loads.
SECOND_LOAD_START = datetime(2024, 3, 13, 20, tzinfo=UTC)
