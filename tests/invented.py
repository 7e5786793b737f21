"""A small market dataset for tests. All symbols, prices and corrupt rows are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import MESSAGE_FIELDS, column_types
from tickloom.sources.datasets import SCHEMAS

NEW_YORK = ZoneInfo("America/New_York")
# Bars per day. BUSY accounts for about a third of all rows, FLAT has a constant price and RARE skips most days.
SYMBOL_ACTIVITY = {
    "BUSY": 24,
    "AAA": 7,
    "BBB": 6,
    "NA": 5,
    "CC-B": 5,
    "\u00dcQ\U0001f4c8": 4,
    "FLAT": 3,
    "RARE": 1,
}
INVALID_PRICES = (None, math.nan, math.inf, -math.inf, 0.0, -3.5)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2024-02-30 10:00:00-05:00",
    "2024",
    "09:30:00",
    "1970-01-01 00:00:00+00:00",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
Tables = dict[str, list[tuple]]


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types(schema).items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def write(tables: Tables, data_dir: Path, part: str = "all") -> str:
    """Add one Parquet part file to each table in ``data_dir``."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet" / f"{part}.parquet",
        )
    return str(data_dir)


def make_raw_row(
    symbol: str | None,
    minute: int | None,
    close: float | None,
    landed: int = 0,
    day: int = 4,
) -> tuple:
    """Build a raw quote ``minute`` minutes into a March 2024 session, ingested ``landed`` seconds into April."""
    time = (
        "oops"
        if minute is None
        else str(
            datetime(2024, 3, day, 9, 30, tzinfo=NEW_YORK) + timedelta(minutes=minute)
        )
    )
    return (
        symbol,
        time,
        close,
        close,
        close,
        close,
        100,
        datetime(2024, 4, 1, tzinfo=UTC) + timedelta(seconds=landed),
    )


def bars_from_closes(closes: dict[str, np.ndarray]) -> list[tuple]:
    """Build bars from each symbol's closes, given as a 2-D array with one row per day."""
    start = datetime(2024, 1, 2, 15, tzinfo=UTC)
    return [
        (
            symbol,
            start + timedelta(days=day, minutes=minute),
            close,
            close,
            close,
            close,
            1,
            0.0,
            0.0,
        )
        for symbol, symbol_closes in closes.items()
        for day, day_closes in enumerate(symbol_closes.tolist())
        for minute, close in enumerate(day_closes)
    ]


def market(days: int, seed: int = 7) -> Tables:
    """Generate tables covering ``days`` days around the 10 March 2024 DST transition and the second load."""
    rng = random.Random(seed)
    step = 1 if days > 10 else 2
    bars = _bars(
        rng,
        [
            date(2024, 3, 12) + timedelta(days=step * (day - days // 2))
            for day in range(days)
        ],
    )
    raw_rows = _generate_raw_rows(rng, bars)
    lines = [
        " AAA\t",
        "BBB\r",
        "\u00a0BUSY\u2003",
        "BUSY",
        None,
        "",
        " \t",
        "aaa",
        "CC.B",
        "CC-B",
        "GONE",
        "FLAT",
    ]
    symbol_lines = [("one", line) for line in lines] + [
        ("two", line) for line in [*SYMBOL_ACTIVITY, "X" * 21]
    ]
    return {
        "provider_bars": bars + rng.sample(bars, 20) + bars[5:6] * 300,
        "raw_stock_data": raw_rows,
        "trade_ticks": _generate_trades(rng, bars),
        "quote_messages": _generate_messages(rng, raw_rows),
        "symbol_lines": [
            (line_no, name, line) for line_no, (name, line) in enumerate(symbol_lines)
        ],
    }


def _maybe_corrupt(
    rng: random.Random, value: object, replacements: tuple, probability: float = 0.03
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _bars(rng: random.Random, dates: list[date]) -> list[tuple]:
    bars = []
    prices = dict.fromkeys(SYMBOL_ACTIVITY, 50.0)
    for day in dates:
        market_return = rng.gauss(0, 0.03)
        for symbol, bars_per_day in SYMBOL_ACTIVITY.items():
            if symbol == "RARE" and rng.random() < 0.7:
                continue
            prices[symbol] *= 1 + (
                market_return
                if symbol in ("AAA", "BBB", "BUSY")
                else rng.gauss(0, 0.02)
            )
            minutes = rng.sample(
                [240, 569, *range(570, 600), 959, 960, 1199], bars_per_day
            )
            for minute in sorted(minutes):
                prices[symbol] *= 1 + rng.gauss(0, 0.002)
                close = 12.3 if symbol == "FLAT" else round(prices[symbol], 2)
                time = datetime(
                    day.year,
                    day.month,
                    day.day,
                    minute // 60,
                    minute % 60,
                    tzinfo=NEW_YORK,
                )
                if symbol != "FLAT":
                    close = _maybe_corrupt(rng, close, (close * 10, close / 100), 0.005)
                ohlc = [
                    _maybe_corrupt(rng, price, INVALID_PRICES)
                    for price in (close, close + 0.1, close - 0.1, close)
                ]
                volume = _maybe_corrupt(
                    rng, rng.randrange(1000), (None, -1, 0, 2**40), 0.08
                )
                split = _maybe_corrupt(rng, 0.0, (2.0, 0.1, math.nan, None, -1.0))
                bars.append((symbol, time.astimezone(UTC), *ohlc, volume, 0.0, split))
    return [*bars, ("X" * 21, bars[0][1], 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0)]


def _generate_raw_rows(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    rows = []
    for symbol, time, *prices, volume, _, _ in bars[:-1]:
        if rng.random() < 0.25:
            continue
        if symbol == "BUSY":
            time += timedelta(seconds=rng.choice([0, 0, 0.25, 17, 59.999999]))
        time_strings = (
            str(time.astimezone(NEW_YORK)),
            time.isoformat().replace("+00:00", "Z"),
            str(time)[:-6],
            str(time)[:10],
        )
        raw_time = _maybe_corrupt(
            rng, rng.choices(time_strings, (20, 2, 2, 0.5))[0], EDGE_CASE_TIMESTAMPS
        )
        raw_symbol = _maybe_corrupt(
            rng, symbol, (None, "", f" {symbol}", symbol.lower(), "CC.B")
        )
        for _ in range(rng.choice([1, 1, 1, 1, 2, 6 if symbol == "NA" else 1])):
            delay = _maybe_corrupt(
                rng, rng.choice([1, 2, 30]), (0, 60 * 24 * 3, 60 * 24 * 9), 0.06
            )
            landed = time.replace(second=0, microsecond=0) + timedelta(minutes=delay)
            rows.append(
                (
                    raw_symbol,
                    raw_time,
                    *prices[:3],
                    _maybe_corrupt(rng, prices[3], (51.0, 49.0), 0.05),
                    volume,
                    landed,
                )
            )
    duplicate_row = next(
        row
        for row in rows[len(rows) // 3 :]
        if row[0] == "BUSY" and row[5] and 0 < row[5] < math.inf
    )
    rows += [duplicate_row] * 280
    rng.shuffle(rows)
    return rows


def _generate_trades(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    rows = []
    for symbol, time, *_ in bars:
        for _ in range(rng.choice([0, 1, 2])):
            price = _maybe_corrupt(rng, round(rng.uniform(48, 52), 1), INVALID_PRICES)
            trade_time = _maybe_corrupt(
                rng, time + timedelta(seconds=rng.choice([-1, 0, 0, 30, 60])), (None,)
            )
            rows.append(
                (
                    _maybe_corrupt(rng, symbol, (None, "UNSEEN")),
                    trade_time,
                    price,
                    _maybe_corrupt(rng, 10, (None, 0, -5)),
                )
            )
    rows += [("BUSY", bars[0][1], round(rng.uniform(48, 52), 2), 1) for _ in range(260)]
    rng.shuffle(rows)
    trades = [(trade_id, *trade) for trade_id, trade in enumerate(rows)]
    return trades + rng.sample(trades, 40)


def _generate_messages(rng: random.Random, raw_rows: list[tuple]) -> list[tuple]:
    messages = []
    for message_id, row in enumerate(rng.sample(raw_rows, len(raw_rows) // 2)):
        fields = dict(zip(MESSAGE_FIELDS, row[:7], strict=True))
        fields |= _maybe_corrupt(
            rng,
            {},
            ({"close": 7.0}, {"extra": [1]}, {"volume": 1.5}, {"symbol": "Y" * 21}),
            0.2,
        )
        payload = json.dumps(fields).encode()
        messages.append(
            (
                message_id,
                row[7],
                _maybe_corrupt(
                    rng, payload, (None, b"", b"{}", payload[:30], b"\xff" + payload)
                ),
            )
        )
    return messages
