"""Tests for extracting ticker lists from HTML pages and text files. The inline pages are synthetic."""

import statistics
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests import brute_force
from tests.comparing import assert_same_rows, at
from tests.invented import NEW_YORK, make_df
from tickloom import schemas, settings
from tickloom.operators import universe
from tickloom.plans.universe import UniverseReport, build_universe
from tickloom.queries import market
from tickloom.queries import universe as queries
from tickloom.sources.tickers import TickerLists, read_symbols
from tickloom.sources.versioned import read_table

EDGE_CASE_PAGE = """<p>intro<br><!-- <table><tr><th>Symbol<tr><td>HIDDEN</table> -->
<script>var spare = '<!-- <table><tr><td>HIDDEN</td></tr></table>';</script>
<TABLE class="a>b"><caption>Members</caption>
  <thead><tr><th>Name</th><th><a href='#' title="x > y">Symbol</a> </th><th>Symbol</th></tr></thead>
  <tr><td>B &amp;amp; Co &lt;i&gt;</td> stray <td><a>BRK.B</a>&nbsp;</td><td>SECOND</td></tr>
  <TR><TD>N\u2003 \n Corp &eacute;&#39;&#x41;&apos;<TH>NA
  <tr></tr>
  <tr><td>1 < 2</td></tr>
  <tr><td></td><td> </td><td>007</td><td>extra</td></tr>
</TABLE><table><tr><th>Symbol</th></tr><tr><td>OLD</td></tr></table>"""

MERGED_CELLS_PAGE = """<table><tr><th colspan=2>Company<th>Symbol<th>Sector
  <tr><td rowspan='2' title="colspan=9 <td>">North<td>A &amp;amp; B<td>A.B<td ROWSPAN = "3">Tech&nbsp;
  <tr><td>In<table><tr><td rowspan=5>ne</td></tr><tr><td><table><tr><td>r</table></table> Co<td>INN</td> stray</tr>
  <tr><td colspan="02">Wide<td colspan=0 rowspan=many>WID
</table><!-- <table><tr><td>hidden</table> --><table><caption>Old</caption><tr></tr><tr><td><td rowspan=2>x</table>"""


def make_ticker_page(*tickers: str) -> str:
    return (
        "<table><tr><th>Symbol</th></tr>"
        + "".join(f"<tr><td>{ticker}</td></tr>" for ticker in tickers)
        + "</table>"
    )


def pages(spark, *rows: tuple):
    """Build a listing pages DataFrame from (id, url, status, html) tuples; higher ids get later fetch times."""
    page_rows = [
        (page_id, url, at(f"2024-03-{page_id:02d}"), status, html)
        for page_id, url, status, html in rows
    ]
    return make_df(spark, page_rows, schemas.LISTING_PAGES)


def expected_cells(page_rows: list[tuple]) -> list[tuple]:
    return [
        (
            page[0],
            row_pos,
            col_pos,
            dict(enumerate(rows[0], start=1)).get(col_pos),
            cell,
        )
        for page in page_rows
        for rows in [brute_force.parse_first_table(page[4])]
        for row_pos, row in enumerate(rows[1:], start=1)
        for col_pos, cell in enumerate(row, start=1)
    ]


def test_html_first_table_handles_edge_cases(spark):
    cells_df = universe.html_first_table(
        pages(
            spark,
            (1, "u", 500, EDGE_CASE_PAGE),
            (2, "u", 200, None),
            (3, "u", 200, "<p>"),
        )
    )
    expected = [
        *(
            (1, 1, "Name", "B &amp; Co <i>"),
            (1, 2, "Symbol", "BRK.B"),
            (1, 3, "Symbol", "SECOND"),
        ),
        *(
            (2, 1, "Name", "N Corp \u00e9'A'"),
            (2, 2, "Symbol", "NA"),
            (4, 1, "Name", "1 < 2"),
        ),
        *(
            (5, 1, "Name", ""),
            (5, 2, "Symbol", ""),
            (5, 3, "Symbol", "007"),
            (5, 4, None, "extra"),
        ),
    ]
    assert_same_rows(cells_df.drop("page_id"), expected)


def test_merged_cells_and_nested_tables_preserve_rows_and_column_alignment(spark):
    pages_df = pages(
        spark,
        (1, "u", 200, MERGED_CELLS_PAGE),
        (2, "v", 200, make_ticker_page("FLAT")),
        (3, "w", 200, None),
    )
    first_table = [
        ["Company", "Company", "Symbol", "Sector"],
        ["North", "A &amp; B", "A.B", "Tech"],
        ["North", "Inner Co", "INN", "Tech"],
        ["Wide", "Wide", "WID", "Tech"],
    ]
    cells = [
        (row, column, text)
        for row, texts in enumerate(first_table, 1)
        for column, text in enumerate(texts, 1)
    ]
    other_cells = [
        (1, 2, 2, 1, ""),
        (1, 2, 2, 2, "x"),
        (1, 2, 3, 2, "x"),
        (2, 1, 1, 1, "Symbol"),
        (2, 1, 2, 1, "FLAT"),
    ]
    assert_same_rows(
        universe.extract_table_grids(pages_df),
        [(1, 1, *cell) for cell in cells] + other_cells,
    )
    cells_with_headers = [
        (1, row - 1, column, first_table[0][column - 1], text)
        for row, column, text in cells[4:]
    ]
    assert_same_rows(
        universe.html_first_table(pages_df),
        [*cells_with_headers, (2, 1, 1, "Symbol", "FLAT")],
    )
    tickers = [
        page.tickers
        for page in universe.extract_page_tickers(pages_df).orderBy("page_id").collect()
    ]
    assert tickers == [["A-B", "INN", "WID"], ["FLAT"], None]


def test_grid_parser_matches_reference_on_flat_tables(spark, sample_dir):
    page_rows = [
        *brute_force.table(sample_dir, "listing_pages"),
        (-1, "u", at("2024-03-01"), 200, EDGE_CASE_PAGE),
    ]
    colspan_pages = [
        (*page[:4], page[4] and page[4].replace("<th>", "<th colspan=1>"))
        for page in page_rows
    ]
    assert_same_rows(
        universe.html_first_table(make_df(spark, colspan_pages, schemas.LISTING_PAGES)),
        expected_cells(page_rows),
    )
    expected = [
        (page[0], *cell)
        for page in page_rows
        for cell in brute_force.parse_table_grids(page[4] or "")
    ]
    assert_same_rows(
        universe.extract_table_grids(make_df(spark, page_rows, schemas.LISTING_PAGES)),
        expected,
    )


def test_html_first_table_matches_reference_on_sample_pages(spark, large_sample_dir):
    expected = expected_cells(brute_force.table(large_sample_dir, "listing_pages"))
    assert_same_rows(queries.html_first_table(spark, large_sample_dir), expected)


def test_build_universe_matches_reference_on_sample_pages(spark, sample_dir):
    page_rows = brute_force.table(sample_dir, "listing_pages")
    usable_by_url = brute_force.usable_pages(page_rows)
    expected = [
        (url, line_no, symbol, page_id)
        for url, (*_, (_, page_id, tickers)) in usable_by_url.items()
        for line_no, symbol in enumerate(tickers, start=1)
    ]
    assert_same_rows(queries.build_universe(spark, sample_dir), expected)
    unusable_ids = {page[0] for page in page_rows} - {
        page[1] for history in usable_by_url.values() for page in history
    }
    assert {
        page.page_id for page in queries.unusable_pages(spark, sample_dir).collect()
    } == unusable_ids


def test_failed_download_keeps_previous_ticker_list(spark, tmp_path):
    output = str(tmp_path)
    build_universe(
        pages(
            spark,
            (1, "a/1", 200, make_ticker_page("OLD")),
            (2, "a?1", 200, make_ticker_page("Z", "A.B", "Z")),
        ),
        output,
    )
    new_pages_df = pages(
        spark,
        (3, "a/1", 200, EDGE_CASE_PAGE),
        (4, "a?1", 404, make_ticker_page("WRONG")),
        (5, "a?1", 200, make_ticker_page("")),
        (6, "a?1", 200, make_ticker_page("WRONG").replace("Symbol", "symbol")),
        (7, "never", 200, None),
    )
    assert build_universe(new_pages_df, output) == UniverseReport(
        lists_saved=1, tickers_saved=2, unusable_pages=4
    )

    ticker_lists = TickerLists(spark, output)
    file_contents = sorted(
        file.read_text() for file in Path(ticker_lists.files).glob("*/part-*")
    )
    assert file_contents == ["BRK-B\nNA\n", "Z\nA-B\nZ\n"]
    assert_same_rows(
        read_symbols(spark, [ticker_lists.files]).select("symbol"),
        zip(["A-B", "BRK-B", "NA", "Z", "Z"]),
    )
    assert_same_rows(
        ticker_lists.read().select("url", "page_id").distinct(),
        [("a/1", 3), ("a?1", 2)],
    )
    problems_df = read_table(spark, f"{output}/unusable_pages").select(
        "page_id", "problem"
    )
    assert_same_rows(
        problems_df,
        [
            (4, "http_error"),
            (5, "no_tickers"),
            (6, "no_symbol_column"),
            (7, "no_table"),
        ],
    )


def test_universe_history_with_url_groups_split_into_segments(
    spark, large_sample_dir, tight_limits
):
    spark.conf.set(settings.MAX_GROUP_ROWS_KEY, 40)
    expected = []
    for url, history in brute_force.usable_pages(
        brute_force.table(large_sample_dir, "listing_pages")
    ).items():
        for start, (fetched_at, page_id, tickers) in enumerate(history):
            for symbol in set(tickers) - set(history[start - 1][2] if start else ()):
                end = next(
                    (
                        i
                        for i in range(start, len(history))
                        if symbol not in history[i][2]
                    ),
                    len(history),
                )
                expected.append(
                    (
                        url,
                        symbol,
                        page_id,
                        fetched_at,
                        history[end][0] if history[end:] else None,
                        end - start,
                    )
                )
    assert_same_rows(queries.universe_history(spark, large_sample_dir), expected)


def test_daily_member_panel_uses_membership_known_before_market_open(spark, sample_dir):
    bars = brute_force.table(sample_dir, "provider_bars")
    returns = brute_force.daily_returns(bars)
    closes = {}
    for symbol, time, *_, close in sorted(
        bar[:6] for bar in bars if brute_force.is_price(bar[5])
    ):
        closes[symbol, time.astimezone(NEW_YORK).date()] = close
    expected = []
    for url, history in brute_force.usable_pages(
        brute_force.table(sample_dir, "listing_pages")
    ).items():
        for day in {bar[1].astimezone(NEW_YORK).date() for bar in bars}:
            market_open = datetime(day.year, day.month, day.day, 9, 30, tzinfo=NEW_YORK)
            for _, page_id, tickers in [
                page for page in history if page[0] < market_open
            ][-1:]:
                member_rows = (
                    (
                        ticker,
                        closes.get((ticker, day)),
                        returns.get(ticker, {}).get(day),
                    )
                    for ticker in set(tickers)
                )
                expected += [
                    (url, day, symbol, page_id, *metrics)
                    for symbol, *metrics in member_rows
                ]
    panel_df = queries.daily_member_panel(spark, sample_dir)
    assert_same_rows(panel_df, expected)


def test_sector_returns_match_reference(spark, sample_dir):
    sectors = {}
    for *_, status, html in sorted(
        brute_force.table(sample_dir, "listing_pages"), key=lambda row: (row[2], row[0])
    ):
        rows = brute_force.parse_first_table(html if status < 400 else None)
        pairs = zip(
            brute_force.column(rows, "Symbol"),
            brute_force.column(rows, "Sector"),
            strict=True,
        )
        sectors |= {
            ticker.replace(".", "-"): sector
            for ticker, sector in pairs
            if ticker and sector
        }
    returns = [
        (sectors[symbol], day, value)
        for symbol, returns_by_day in brute_force.daily_returns(
            brute_force.table(sample_dir, "provider_bars")
        ).items()
        for day, value in returns_by_day.items()
        if symbol in sectors
    ]
    groups = {
        key: [row[2] for row in rows]
        for key, rows in brute_force.group_rows(returns, lambda row: row[:2]).items()
    }
    expected = [
        (*key, len(values), statistics.fmean(values), statistics.median(values))
        for key, values in groups.items()
    ]
    assert_same_rows(market.sector_returns(spark, sample_dir), expected)


def test_read_symbols_strips_whitespace_and_keeps_duplicates(spark, tmp_path):
    (tmp_path / "list.txt").write_bytes(
        "\tAAA \r\n\n \u2003\nAAA\n\u00a0b.b\nLAST".encode()
    )
    symbols_df = read_symbols(spark, [str(tmp_path / "list.txt")])
    assert_same_rows(
        symbols_df.select("symbol"), [("AAA",), ("AAA",), ("b.b",), ("LAST",)]
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_symbols(spark, [str(tmp_path / "list.txt"), str(tmp_path / "absent.txt")])
