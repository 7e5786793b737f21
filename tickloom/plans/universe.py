"""Jobs that build ticker files and a membership history from stored index constituent pages."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickloom.operators.bars import bars_for_universe, symbols_without_bars
from tickloom.operators.universe import (
    build_daily_member_panel,
    get_latest_ticker_lists,
    extract_page_tickers,
    extract_table_grids,
    build_universe_history,
)
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.tickers import TickerLists
from tickloom.sources.versioned import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UniverseReport:
    lists_saved: int
    tickers_saved: int
    unusable_pages: int


def build_universe(pages: DataFrame, output: str) -> UniverseReport:
    """Write the latest valid ticker list for each URL to ``TickerLists`` at ``output``.

    A URL with no valid page keeps its existing list. Pages that yield no list are written to the
    ``output/unusable_pages`` table with the failure reason.
    """
    spark = pages.sparkSession
    parse_metrics = Observation()
    with scratch_scope():
        page_tickers = materialize(
            extract_page_tickers(pages).observe(
                parse_metrics, F.count("problem").alias("unusable")
            )
        )
        latest_lists = materialize(get_latest_ticker_lists(page_tickers))
        TickerLists(spark, output).write_symbols(latest_lists)
        replace_table(
            page_tickers.where(F.col("problem").isNotNull()).drop("tickers"),
            f"{output}/unusable_pages",
        )
        lists_saved, tickers_saved = latest_lists.agg(
            F.count("*"), F.sum(F.size("tickers"))
        ).first()
    report = UniverseReport(
        lists_saved, tickers_saved or 0, parse_metrics.get["unusable"]
    )
    log.info("%s", report)
    return report


def write_table_grids(pages: DataFrame, output: str) -> DataFrame:
    """Overwrite the output table with the ``extract_table_grids`` result for all pages and return it."""
    return replace_table(extract_table_grids(pages), output)


def write_universe_history(pages: DataFrame, output: str) -> DataFrame:
    """Overwrite and return the history table of when each ticker joined and left each list."""
    with scratch_scope():
        return replace_table(build_universe_history(pages), output)


def write_member_panel(pages: DataFrame, bars: DataFrame, output: str) -> DataFrame:
    """Overwrite and return the table of point-in-time index membership as of each trading morning."""
    with scratch_scope():
        return replace_table(build_daily_member_panel(pages, bars), output)


def select_listed_bars(
    symbols: DataFrame, bars: DataFrame, report_table: str
) -> DataFrame:
    """Return the bars for each listing and write listed symbols with no bars to ``report_table``."""
    replace_table(symbols_without_bars(symbols, bars), report_table)
    return bars_for_universe(symbols, bars)
