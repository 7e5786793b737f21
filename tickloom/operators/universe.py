"""Build ticker universes from manually maintained files and stored index constituent pages."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.functions import markup
from tickloom.functions.markup import column_by_header, data_rows, parse_first_table
from tickloom.functions.symbols import normalize_symbol, strip_symbol
from tickloom.functions.times import SESSION_OPEN_MINUTE, session_date, session_minute
from tickloom.operators.bars import get_trading_dates
from tickloom.operators.evaluation import spread, with_column_evaluated_once
from tickloom.operators.returns import daily_closes
from tickloom.operators.series import Series, running_count
from tickloom.operators.skew import attach
from tickloom.sources.scratch import materialize

SYMBOL_HEADER = "Symbol"
SECTOR_HEADER = "Sector"
MIN_HTTP_ERROR_STATUS = 400

_CELL_POSITION_FIELDS = markup.Cell._fields[:-1]
_CELL_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(_CELL_POSITION_FIELDS, pa.int32()),
        "text": pa.string(),
    }
)


def drop_blank_symbols(df: DataFrame) -> DataFrame:
    """Drop the rows whose symbol is null or empty."""
    return df.where(F.col("symbol") != "")


def parse_listed_symbols(lines: DataFrame) -> DataFrame:
    """Parse each ticker file's ``line_text`` into ``symbol``, dropping blank lines and keeping duplicates."""
    return drop_blank_symbols(
        lines.withColumn("symbol", strip_symbol("line_text")).drop("line_text")
    )


def get_list_members(lines: DataFrame) -> DataFrame:
    """Return the distinct symbols of each ticker file."""
    return parse_listed_symbols(lines).select("list_name", "symbol").distinct()


def _with_first_table(pages: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        spread(pages), "table", parse_first_table(F.col("html"))
    ).drop("html")


def _is_http_success() -> Column:
    return F.col("http_status") < MIN_HTTP_ERROR_STATUS


def html_first_table(pages: DataFrame) -> DataFrame:
    """Return one row per data cell in each page's first table, with its column header."""
    table = F.col("table")
    rows = _with_first_table(pages).select(
        "page_id",
        F.get(table, 0).alias("headers"),
        F.posexplode(data_rows(table)).alias("row", "cells"),
    )
    return rows.select(
        "page_id", "headers", "row", F.posexplode("cells").alias("col", "cell_text")
    ).select(
        "page_id",
        (F.col("row") + 1).alias("row_pos"),
        (F.col("col") + 1).alias("col_pos"),
        F.get("headers", F.col("col")).alias("header"),
        "cell_text",
    )


def extract_table_grids(pages: DataFrame) -> DataFrame:
    """Return one row per grid position covered by a cell in any top-level table, including header rows.

    The Python tasks only locate the cells; Spark explodes their spans, which may extend past the last
    row. If malformed markup makes two cells overlap, the position is returned once for each.
    """

    def parse_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            if cells := [
                (page["page_id"], *cell[:-1], cell.text())
                for cell in markup.parse_table_cells(page["html"])
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*cells, strict=True))), _CELL_SCHEMA
                )

    visible_html = markup.strip_hidden_markup(F.col("html")).alias("html")
    cleaned_pages = spread(
        pages.select("page_id", "html").dropna(subset="html")
    ).select("page_id", visible_html)
    cells = cleaned_pages.mapInArrow(parse_cells, from_arrow_schema(_CELL_SCHEMA))
    cells = cells.withColumn(
        "cell_text", F.trim(markup.collapse_whitespace(F.col("text")))
    )
    for pos_col, start_col, span_col in (
        ("row_pos", "row", "rowspan"),
        ("col_pos", "column", "colspan"),
    ):
        cells = cells.withColumn(
            pos_col,
            F.explode(F.sequence(start_col, F.col(start_col) + F.col(span_col) - 1)),
        )
    return cells.select("page_id", "table_no", "row_pos", "col_pos", "cell_text")


def extract_page_tickers(pages: DataFrame) -> DataFrame:
    """Extract each page's ``tickers`` in row order, with the reason in ``problem`` if the page is invalid."""
    table = F.col("table")
    cells = F.filter(column_by_header(table, SYMBOL_HEADER), lambda cell: cell != "")
    tickers = F.transform(cells, lambda cell: normalize_symbol(cell))
    problem = (
        F.when(~_is_http_success(), "http_error")
        .when(table.isNull() | (F.size(table) == 0), "no_table")
        .when(~F.array_contains(F.get(table, 0), SYMBOL_HEADER), "no_symbol_column")
        .when(F.size("tickers") == 0, "no_tickers")
    )
    parsed_pages = with_column_evaluated_once(
        _with_first_table(pages), "tickers", tickers
    )
    return parsed_pages.select(
        "page_id", "url", "fetched_at", "tickers", problem.alias("problem")
    )


def get_latest_ticker_lists(tickers: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``tickers`` of each URL's latest valid page; see ``extract_page_tickers``."""
    latest_page = F.max_by(
        F.struct("page_id", "tickers"), F.struct("fetched_at", "page_id")
    )
    valid_pages = tickers.where(F.col("problem").isNull())
    return (
        valid_pages.groupBy("url")
        .agg(latest_page.alias("newest"))
        .select("url", "newest.*")
    )


def build_universe_history(pages: DataFrame) -> DataFrame:
    """Build membership intervals (SCD Type 2): one row per run of a URL's consecutive valid pages listing a ticker.

    Consecutive pages are compared as arrays, so only additions and removals are exploded into rows.
    """
    valid_pages = materialize(
        extract_page_tickers(pages).where(F.col("problem").isNull()).drop("problem")
    )
    with_previous = (
        Series.of(valid_pages, ["url"], ["fetched_at", "page_id"])
        .with_frames(
            lambda window: {
                "earlier": F.coalesce(F.lag("tickers").over(window), F.array()),
                "is_newest": F.lead("page_id").over(window).isNull(),
            },
            before=1,
            after=1,
        )
        .with_running(page_no=running_count())
        .rows()
    )

    def build_change_events(
        symbols: Column, is_addition: bool, page_no: Column, changed_at: Column
    ) -> Column:
        fields = (
            F.lit(is_addition).alias("joins"),
            page_no.alias("page_no"),
            changed_at.alias("at"),
        )
        return F.transform(
            symbols, lambda symbol: F.struct(symbol.alias("symbol"), *fields)
        )

    page_no = F.col("page_no")
    fetched_at = F.col("fetched_at")
    current_members = F.when(F.col("is_newest"), F.array_distinct("tickers")).otherwise(
        F.array()
    )
    all_changes = F.concat(
        build_change_events(
            F.array_except("tickers", "earlier"), True, page_no, fetched_at
        ),
        build_change_events(
            F.array_except("earlier", "tickers"), False, page_no, fetched_at
        ),
        build_change_events(
            current_members, False, page_no + 1, F.lit(None).cast("timestamp")
        ),
    )
    events = materialize(with_previous.select("url", "page_id", F.inline(all_changes)))
    with_next_event = Series.of(events, ["url", "symbol"], ["page_no"]).with_frames(
        lambda window: {"left": F.lead(F.struct("page_no", "at")).over(window)},
        before=0,
        after=1,
    )
    return (
        with_next_event.rows()
        .where("joins")
        .select(
            "url",
            "symbol",
            F.col("page_id").alias("first_page_id"),
            F.col("at").alias("valid_from"),
            F.col("left.at").alias("valid_to"),
            (F.col("left.page_no") - page_no).alias("page_count"),
        )
    )


def build_daily_member_panel(pages: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each URL's point-in-time members before each session's open, with that day's close and return.

    Symbols that were removed later or have no price are retained to avoid survivorship bias.
    """
    valid_pages = extract_page_tickers(pages).where(F.col("problem").isNull())
    day_offset = (session_minute("fetched_at") >= SESSION_OPEN_MINUTE).cast("int")
    latest_page = F.max_by(
        F.struct("page_id", "tickers"), F.struct("fetched_at", "page_id")
    ).alias("newest")
    snapshots = valid_pages.groupBy(
        "url", F.date_add(session_date("fetched_at"), day_offset).alias("since")
    ).agg(latest_page)
    # At most one row per URL and day, so window partition size is bounded by the number of days.
    intervals = snapshots.withColumn(
        "until", F.lead("since").over(Window.partitionBy("url").orderBy("since"))
    )
    calendar = F.lit(get_trading_dates(bars)).cast("array<date>")
    dates = F.filter(
        calendar,
        lambda day: (day >= F.col("since")) & ~(day >= F.col("until")).eqNullSafe(True),
    )
    daily_lists = materialize(
        intervals.select("url", F.explode(dates).alias("session_date"), "newest.*")
    )
    members = daily_lists.select(
        "url",
        "session_date",
        F.explode(F.array_distinct("tickers")).alias("symbol"),
        "page_id",
    )
    return attach(
        members,
        daily_closes(bars).drop("previous_close"),
        ["symbol", "session_date"],
        "left",
    )


def extract_ticker_sectors(pages: DataFrame) -> DataFrame:
    """Return each ticker's sector from the latest table row in which both are non-empty."""
    table = F.col("table")
    pairs = F.arrays_zip(
        column_by_header(table, SYMBOL_HEADER).alias("ticker"),
        column_by_header(table, SECTOR_HEADER).alias("sector"),
    )
    rows = _with_first_table(pages.where(_is_http_success())).select(
        "fetched_at", "page_id", F.posexplode(pairs).alias("row_pos", "pair")
    )
    return (
        rows.where((F.col("pair.ticker") != "") & (F.col("pair.sector") != ""))
        .groupBy(normalize_symbol("pair.ticker").alias("symbol"))
        .agg(
            F.max_by("pair.sector", F.struct("fetched_at", "page_id", "row_pos")).alias(
                "sector"
            )
        )
    )


def universe_coverage(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Classify every listed or quoted symbol as ``covered``, ``no_quotes`` or ``not_listed``."""
    listing_stats = (
        parse_listed_symbols(lines)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("list_name").alias("list_count"),
        )
    )
    quote_stats = (
        raw.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count("*").alias("raw_rows"), F.max("ingest_at").alias("last_ingest_at"))
    )
    status = (
        F.when(F.col("raw_rows") == 0, "no_quotes")
        .when(F.col("line_count") == 0, "not_listed")
        .otherwise("covered")
    )
    joined = listing_stats.join(quote_stats, "symbol", "full").fillna(
        0, ["line_count", "list_count", "raw_rows"]
    )
    return joined.withColumn("status", status)
