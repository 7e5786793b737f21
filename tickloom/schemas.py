"""Explicit schemas for tables and messages. Schemas are never inferred from files."""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")

# Maps message fields, in serialization order, to raw table columns.
MESSAGE_FIELDS = {
    "symbol": "symbol",
    "timestamp": "record_time",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}
QUOTE_COLUMNS = tuple(MESSAGE_FIELDS.values())
RAW_COLUMNS = (*QUOTE_COLUMNS, "ingest_at")

# Maximum lengths of the raw table's string columns, in characters.
MAX_SYMBOL_LENGTH = 20
MAX_TIME_LENGTH = 50

OHLCV = "open_price double, high_price double, low_price double, close_price double, volume bigint"

LISTING_PAGES = (
    "page_id bigint, url string, fetched_at timestamp, http_status int, html string"
)
SYMBOL_LINES = "line_id bigint, list_name string, line_text string"
TRADES = "trade_id bigint, symbol string, trade_time timestamp, price double, trade_size bigint"
BARS = f"symbol string, bar_time timestamp, {OHLCV}"
PROVIDER_BARS = f"{BARS}, dividends double, stock_splits double"

MESSAGE = (
    "symbol string, timestamp string, open double, high double, low double, close double, "
    "volume bigint"
)
TOPIC_RECORDS = "message_id bigint, sent_at timestamp, payload binary"
REJECTS = f"{TOPIC_RECORDS}, reason string"

QUOTES = f"symbol string, record_time string, {OHLCV}"
RAW = f"{QUOTES}, ingest_at timestamp"
INDICATORS = (
    "symbol string, event_time timestamp, close_price double, volume bigint, "
    "sma_5 double, sma_20 double, volatility double"
)
PROCESSED = f"{INDICATORS}, processed_at timestamp"


def column_types(schema: str) -> dict[str, str]:
    """Parse one of the flat DDL schemas above into a mapping of column name to type."""
    return dict(column.split() for column in schema.split(", "))
