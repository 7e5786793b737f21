"""Row-by-row Python reference implementations for results that cannot be expressed in SQL."""

import json
import math
import re
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from html.parser import HTMLParser
from itertools import count, product

import pyarrow.parquet as pq

from tests.comparing import collect_rows
from tests.invented import NEW_YORK
from tickloom.schemas import MESSAGE_FIELDS

_ISO = re.compile(
    r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", re.ASCII
)


def table(data_dir: str, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def group_rows(
    rows: Iterable[tuple], key: Callable = lambda row: row[0]
) -> dict[object, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_price(value: float | None) -> bool:
    return is_finite(value) and value > 0


def event_time(text: str | None) -> datetime | None:
    try:
        time = datetime.fromisoformat(text) if text and _ISO.fullmatch(text) else None
    except ValueError:
        return None
    return time and time.replace(tzinfo=time.tzinfo or UTC).astimezone(UTC)


def nulls_first_key(*values: object) -> tuple:
    """Return a sort key that orders nulls first and NaNs last."""
    return tuple(
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in values
    )


def latest_closes_by_symbol(
    raw_rows: list[tuple],
) -> dict[str, list[tuple[datetime, float]]]:
    priced_rows = [
        (row[0], event_time(row[1]), row[7], row[5])
        for row in raw_rows
        if is_price(row[5])
    ]
    closes = defaultdict(dict)
    for symbol, time, _, close in sorted(row for row in priced_rows if None not in row):
        closes[symbol][time] = close
    return {symbol: list(series.items()) for symbol, series in closes.items()}


def deduplicate_bars(bars: list[tuple]) -> dict[str, list[tuple]]:
    bars_by_key = {(bar[0], bar[1]): bar for bar in bars}
    return group_rows(bars_by_key[key] for key in sorted(bars_by_key))


def intraday_close_ratios(bars: list[tuple]) -> dict[str, list[float]]:
    """Return the ratio of each close to the previous close on the same day, grouped by symbol."""
    ratios = defaultdict(list)
    for symbol, series in deduplicate_bars(bars).items():
        closes = [
            (bar[1].astimezone(NEW_YORK).date(), bar[5])
            for bar in series
            if is_price(bar[5])
        ]
        for (prev_day, prev_close), (day, close) in zip(
            closes, closes[1:], strict=False
        ):
            if day == prev_day:
                ratios[symbol].append(close / prev_close)
    return ratios


def daily_returns(bars: list[tuple]) -> dict[str, dict]:
    returns = {}
    for symbol, series in deduplicate_bars(bars).items():
        closes = {
            bar[1].astimezone(NEW_YORK).date(): bar[5]
            for bar in series
            if is_price(bar[5])
        }
        days = list(closes)
        returns[symbol] = {
            day: closes[day] / closes[prev] - 1
            for prev, day in zip(days, days[1:], strict=False)
        }
    return returns


def wilder_averages(values: list[float]) -> list[float | None]:
    averages = []
    for count, value in enumerate(values, start=1):
        averages.append(
            None
            if count < 14
            else (
                sum(values[:14]) / 14
                if count == 14
                else (13 * averages[-1] + value) / 14
            )
        )
    return averages


def rsi(closes: list[float]) -> list[float | None]:
    changes = [
        close - prev_close
        for prev_close, close in zip(closes, closes[1:], strict=False)
    ]
    gains, losses = (
        wilder_averages([max(sign * change, 0.0) for change in changes])
        for sign in (1, -1)
    )
    rsi_values = [
        None if gain is None else 100 * gain / (gain + loss) if gain + loss else 50.0
        for gain, loss in zip(gains, losses, strict=True)
    ]
    return [None, *rsi_values][: len(closes)]


def ema(values: list[float], period: int) -> list[float]:
    averages = values[:1]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (period + 1) * (value - averages[-1]))
    return averages


def standard_indicators(closes: list[float], index: int) -> tuple:
    short_window, long_window = (
        closes[max(index + 1 - size, 0) : index + 1] for size in (5, 20)
    )
    return (
        statistics.fmean(short_window),
        statistics.fmean(long_window),
        statistics.stdev(short_window) if index else None,
    )


def parse_json_object(payload: bytes | None) -> dict | None:
    try:
        value = json.loads(payload.decode()) if payload is not None else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _is_well_typed(key: str, value: object) -> bool:
    if key in ("symbol", "timestamp"):
        return isinstance(value, str)
    if key == "volume":
        return type(value) is int and -(2**63) <= value < 2**63
    return type(value) in (int, float) or value in ("NaN", "Infinity", "-Infinity")


def decode(payload: bytes | None) -> tuple | str:
    """Return a message's seven field values, or the rejection reason if it is invalid."""
    message = parse_json_object(payload)
    if message is None or any(
        message.get(k) is not None and not _is_well_typed(k, message[k])
        for k in MESSAGE_FIELDS
    ):
        return "malformed"
    if not MESSAGE_FIELDS.keys() <= message.keys():
        return "missing_key"
    symbol, time, *prices, volume = (message[key] for key in MESSAGE_FIELDS)
    if len(symbol or "") > 20 or len(time or "") > 50:
        return "too_long"
    return (
        symbol,
        time,
        *(None if price is None else float(price) for price in prices),
        volume,
    )


def valid_messages(records: list[tuple]) -> list[tuple]:
    """Return the id, send time and seven field values of each valid message."""
    decoded = (
        (message_id, sent_at, decode(payload))
        for message_id, sent_at, payload in records
    )
    return [
        (message_id, sent_at, *values)
        for message_id, sent_at, values in decoded
        if isinstance(values, tuple)
    ]


class _FirstTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows = []
        self.tables = 0
        self.in_table = False
        self.in_cell = False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables += 1
            self.in_table = self.tables == 1
        elif self.in_table and tag == "tr":
            self.rows.append([])
            self.in_cell = False
        elif self.in_table and tag in ("td", "th"):
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_table &= tag != "table"
        self.in_cell &= tag not in ("td", "th", "tr", "table")

    def handle_data(self, data):
        if self.in_cell and self.lasttag not in ("script", "style"):
            self.rows[-1][-1] += data


def parse_first_table(html: str | None) -> list[list[str]]:
    parser = _FirstTableParser()
    parser.feed(html or "")
    parser.close()
    return [[" ".join(cell.split()) for cell in row] for row in parser.rows]


class _OuterTablesParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables, self.depth, self.texts = [], 0, []

    def handle_starttag(self, tag, attrs):
        self.depth += tag == "table"
        if self.depth == 1 and tag == "table":
            self.tables.append([])
        elif self.depth == 1 and tag == "tr":
            self.tables[-1].append([])
            self.texts = []
        elif self.depth == 1 and tag in ("td", "th"):
            self.texts = []
            self.tables[-1][-1].append(
                (
                    *(int(dict(attrs).get(attr, 1)) for attr in ("rowspan", "colspan")),
                    self.texts,
                )
            )

    def handle_endtag(self, tag):
        if self.depth == 1 and tag in ("td", "th", "tr", "table"):
            self.texts = []
        self.depth -= tag == "table"

    def handle_data(self, data):
        if not self.cdata_elem:
            self.texts.append(data)


def parse_table_grids(html: str) -> list[tuple]:
    """Return ``(table, row, column, text)`` for each grid position, expanding row and column spans."""
    parser, grid = _OuterTablesParser(), {}
    parser.feed(html)
    parser.close()
    for table_no, rows in enumerate(parser.tables, 1):
        for row_no, cells in enumerate(rows, 1):
            for rowspan, colspan, texts in cells:
                col_no = next(
                    col for col in count(1) if (table_no, row_no, col) not in grid
                )
                positions = product(
                    [table_no],
                    range(row_no, row_no + rowspan),
                    range(col_no, col_no + colspan),
                )
                grid |= dict.fromkeys(positions, " ".join("".join(texts).split()))
    return [(*position, text) for position, text in grid.items()]


def column(rows: list[list[str]], header: str) -> list[str]:
    index = rows[0].index(header) if rows and header in rows[0] else math.inf
    return [row[index] if index < len(row) else "" for row in rows[1:]]


def usable_pages(pages: list[tuple]) -> dict[str, list[tuple]]:
    """Return the fetch time, id and tickers of each usable page, grouped by URL and sorted by time and id."""
    pages_by_url = defaultdict(list)
    for page_id, url, fetched_at, status, html in sorted(
        pages, key=lambda row: (row[2], row[0])
    ):
        tickers = [
            cell.replace(".", "-")
            for cell in column(parse_first_table(html), "Symbol")
            if cell
        ]
        if status < 400 and tickers:
            pages_by_url[url].append((fetched_at, page_id, tickers))
    return pages_by_url
