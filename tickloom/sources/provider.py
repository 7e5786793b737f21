"""Fetch bars from a quote provider that the caller supplies as a function."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future
from datetime import datetime
from numbers import Integral
from threading import Thread
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.schemas import PRICE_COLUMNS

# Bars as a pandas DataFrame, an Arrow table or records; None or empty if there is no data. Requires
# open, high, low, close and volume (case-insensitive), plus a DatetimeIndex or a bar_time column.
ProviderResponse = pd.DataFrame | pa.Table | Iterable[Mapping[str, Any]] | None
# Given a symbol, returns its recent bars.
Provider = Callable[[str], ProviderResponse]
# Given a symbol and a timestamp, returns at least the bars after it, or the full history if it is None.
HistoryProvider = Callable[[str, datetime | None], ProviderResponse]

TIMEOUT_SECONDS = 30.0

BARS_SCHEMA = pa.schema(
    {
        "bar_time": pa.timestamp("us", "UTC"),
        **dict.fromkeys(PRICE_COLUMNS, pa.float64()),
        "volume": pa.int64(),
    }
)
EMPTY_BARS = BARS_SCHEMA.empty_table()
_STRING_TYPE = pa.string()
RESPONSE_SCHEMA = (
    BARS_SCHEMA.insert(0, pa.field("symbol", _STRING_TYPE))
    .insert(2, pa.field("status", _STRING_TYPE))
    .append(pa.field("error", _STRING_TYPE))
)


def fetch_bars(
    symbols_df: DataFrame, provider: Provider, max_requests: int = 8
) -> DataFrame:
    """Fetch bars for each distinct symbol, with at most ``max_requests`` concurrent requests.

    Bars have the status ``ok``. A symbol without bars yields one row with the status ``empty``, or with
    ``error`` and the error message. Every action repeats the requests, so materialize the result before use.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                fetch_symbol(provider, symbol) for symbol in batch["symbol"].to_pylist()
            )

    requests_df = symbols_df.select("symbol").distinct().repartition(max_requests)
    return requests_df.mapInArrow(fetch_partition, from_arrow_schema(RESPONSE_SCHEMA))


def drop_failed_fetches(responses_df: DataFrame) -> DataFrame:
    """Return the successfully fetched bars, without the ``status`` and ``error`` columns."""
    return responses_df.where(F.col("status") == "ok").drop("status", "error")


def get_failed_fetches(responses_df: DataFrame) -> DataFrame:
    """Return the symbols that yielded no bars, with their ``status`` and ``error``."""
    return responses_df.where(F.col("status") != "ok").select(
        "symbol", "status", "error"
    )


def fetch_symbol(provider: Provider, symbol: str) -> pa.RecordBatch:
    """Fetch one symbol as a ``RESPONSE_SCHEMA`` batch. A provider exception is returned as an error row."""
    try:
        rows = [
            bar | {"status": "ok"}
            for bar in to_bars_table(provider(symbol)).to_pylist()
        ] or [{"status": "empty"}]
    except Exception as error:
        rows = [{"status": "error", "error": describe(error)}]
    return pa.RecordBatch.from_pylist(
        [row | {"symbol": symbol} for row in rows], RESPONSE_SCHEMA
    )


def with_timeout(
    provider: Callable[..., ProviderResponse], seconds: float = TIMEOUT_SECONDS
) -> Callable[..., pa.Table]:
    """Wrap a provider so that requests time out after ``seconds`` and cannot block a job indefinitely.

    Each call runs in its own thread. A hung thread cannot be killed, so it is abandoned and its response ignored.
    """

    def run_request(future: Future, *args: Any) -> None:
        try:
            future.set_result(to_bars_table(provider(*args)))
        except Exception as error:
            future.set_exception(error)

    def call_with_timeout(*args: Any) -> pa.Table:
        thread = Thread(
            target=run_request, args=(future := Future(), *args), daemon=True
        )
        thread.start()
        thread.join(seconds)
        if not future.done():
            raise TimeoutError(f"no answer within {seconds:g} seconds")
        return future.result()

    return call_with_timeout


def describe(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def to_bars_table(response: ProviderResponse) -> pa.Table:
    """Convert a response to ``BARS_SCHEMA``. Volumes are truncated to integers, or null if NaN or out of range."""
    if isinstance(response, pa.Table):
        return (
            response
            if response.schema == BARS_SCHEMA
            else to_bars_table(response.to_pylist())
        )
    if isinstance(response, pd.DataFrame):
        bars_pdf = (
            response.assign(bar_time=response.index)
            if isinstance(response.index, pd.DatetimeIndex)
            else response
        )
        return to_bars_table(bars_pdf.to_dict("records"))
    records = [
        {name.lower().removesuffix("_price"): value for name, value in bar.items()}
        for bar in response or ()
    ]
    if not records:
        return EMPTY_BARS
    if (
        bar_times := pd.to_datetime([bar["bar_time"] for bar in records], utc=True)
    ).hasnans:
        raise ValueError("a bar has no time")

    def extract_column(name: str, convert: Callable[[Any], float | int | None]) -> list:
        values = (bar[name.removesuffix("_price")] for bar in records)
        return [
            None if value is None or value is pd.NA else convert(value)
            for value in values
        ]

    return pa.table(
        [
            bar_times.as_unit("us"),
            *(extract_column(name, float) for name in PRICE_COLUMNS),
            extract_column("volume", _parse_volume),
        ],
        BARS_SCHEMA,
    )


def _parse_volume(volume: Any) -> int | None:
    number = volume if isinstance(volume, Integral) else float(volume)
    return int(number) if -(2**63) <= number < 2**63 else None
