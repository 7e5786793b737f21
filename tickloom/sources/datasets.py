"""The six input tables of a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.sources.appends import ParquetTable

SCHEMAS = {
    "listing_pages": schemas.LISTING_PAGES,
    "symbol_lines": schemas.SYMBOL_LINES,
    "trade_ticks": schemas.TRADES,
    "provider_bars": schemas.PROVIDER_BARS,
    "quote_messages": schemas.TOPIC_RECORDS,
    "raw_stock_data": schemas.RAW,
}


def open_input_table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    """Open an input table, which may be a single file or a directory of files."""
    return ParquetTable(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return open_input_table(spark, data_dir, name).read()


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return open_input_table(spark, data_dir, name).file_stream()
