"""Queries on ticker files and index constituent listing pages."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, universe
from tickloom.plans import universe as jobs
from tickloom.queries import sql_parts as sql
from tickloom.schemas import BAR_VALUE_COLUMNS
from tickloom.sources.datasets import load
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tickers import TickerLists


def build_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one ticker file per URL from its latest usable page, and return the files' lines."""
    output_path = create_scratch_folder(spark, "lists")
    jobs.build_universe(load(spark, data_dir, "listing_pages"), output_path)
    return TickerLists(spark, output_path).read()


def unusable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched pages that yield no ticker list, with the failure reason, for crawler troubleshooting."""
    page_tickers_df = universe.extract_page_tickers(
        load(spark, data_dir, "listing_pages")
    )
    return page_tickers_df.dropna(subset="problem").drop("tickers")


def html_first_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every cell of each stored page's first HTML table, with its column header."""
    return universe.html_first_table(load(spark, data_dir, "listing_pages"))


def universe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership history: when each ticker was added to and removed from each list."""
    return jobs.write_universe_history(
        load(spark, data_dir, "listing_pages"), create_scratch_folder(spark, "history")
    )


def daily_member_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's point-in-time members as of each trading morning, with that day's close and return."""
    pages_df = load(spark, data_dir, "listing_pages")
    bars_df = load(spark, data_dir, "provider_bars")
    return jobs.write_member_panel(
        pages_df, bars_df, create_scratch_folder(spark, "panel")
    )


BARS_FOR_UNIVERSE_SQL = f"""
WITH {sql.SYMBOL_LINES_CTE}, {sql.BARS_CTE}
SELECT line_id, bar_time, list_name, symbol, {sql.OHLCV_COLUMNS} FROM lines JOIN bars USING (symbol)"""


def bars_for_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker file line to the stored bars for its symbol."""
    symbols_df = universe.parse_listed_symbols(load(spark, data_dir, "symbol_lines"))
    listed_bars_df = jobs.select_listed_bars(
        symbols_df,
        load(spark, data_dir, "provider_bars"),
        create_scratch_folder(spark, "unquoted"),
    )
    return listed_bars_df.select(
        "line_id", "bar_time", "list_name", "symbol", *BAR_VALUE_COLUMNS
    )


SYMBOLS_WITHOUT_BARS_SQL = f"""
WITH {sql.SYMBOL_LINES_CTE}
SELECT symbol, count(*) AS line_count FROM lines ANTI JOIN provider_bars USING (symbol) GROUP BY ALL"""


def symbols_without_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed symbols with no provider bars, such as misspelled, delisted or invalid tickers."""
    symbols_df = universe.parse_listed_symbols(load(spark, data_dir, "symbol_lines"))
    return bars.symbols_without_bars(symbols_df, load(spark, data_dir, "provider_bars"))


UNIVERSE_COVERAGE_SQL = f"""
WITH {sql.SYMBOL_LINES_CTE},
listed AS (SELECT symbol, count(*) AS line_count, count(DISTINCT list_name) AS list_count FROM lines GROUP BY ALL),
quoted AS (
    SELECT symbol, count(*) AS raw_rows, max(ingest_at) AS last_ingest_at
    FROM raw_stock_data WHERE symbol IS NOT NULL GROUP BY ALL)
SELECT symbol, coalesce(line_count, 0) AS line_count, coalesce(list_count, 0) AS list_count,
       coalesce(raw_rows, 0) AS raw_rows, last_ingest_at,
       CASE WHEN quoted.raw_rows IS NULL THEN 'no_quotes'
            WHEN listed.line_count IS NULL THEN 'not_listed' ELSE 'covered' END AS status
FROM listed FULL JOIN quoted USING (symbol)"""


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per symbol, flagging listed tickers with no quotes and quoted symbols that are not listed."""
    return universe.universe_coverage(
        load(spark, data_dir, "symbol_lines"), load(spark, data_dir, "raw_stock_data")
    )
