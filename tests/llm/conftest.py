import os

import duckdb
import pytest

from tests.llm import invented_texts
from tickloom.llm.queries import load_word_vocabulary

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir):
    return load_word_vocabulary(tokenizer_dir)


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from ``(doc_id, text, lang, source)`` tuples.

    ``lang`` and ``source`` default to null. Extra columns are added to expose column name collisions.
    """

    def make_documents(rows):
        df = spark.createDataFrame(
            [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
        )
        return invented_texts.with_conflicting_columns(df)

    return make_documents


@pytest.fixture
def run_sql(sample_dir):
    """Return a function that runs DuckDB SQL against one table of the sample data."""

    def run(statement, table):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
            return connection.sql(statement).fetchall()

    return run
