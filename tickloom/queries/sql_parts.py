"""SQL expressions and common table expressions (CTEs) shared across queries."""

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?"

SECOND_LOAD_TIME = "TIMESTAMPTZ '2024-03-13 20:00:00+00'"


def price(column: str) -> str:
    return f"(isfinite({column}) AND {column} > 0)"


def local_time(time_col: str) -> str:
    return f"timezone('America/New_York', {time_col})"


def local_date(time_col: str) -> str:
    return f"CAST({local_time(time_col)} AS DATE)"


def utc_date(time_col: str) -> str:
    return f"CAST(timezone('UTC', {time_col}) AS DATE)"


def period(time_col: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({time_col}) / {seconds}) * {seconds})"


def strip_whitespace(column: str) -> str:
    whitespace = r"[\pZ\t\n\v\f\r\x85]+"
    return f"regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g')"


def format_timestamp(time_col: str) -> str:
    offset_hours = (
        f"CAST((epoch({local_time(time_col)}) - epoch({time_col})) / 3600 AS INTEGER)"
    )
    return f"strftime({local_time(time_col)}, '%Y-%m-%d %H:%M:%S') || printf('%+03d:00', {offset_hours})"


def indicators(order_by: str) -> str:
    """Return SQL for sma_5, sma_20 and volatility. DuckDB's stddev_samp rejects NaN, so it is handled explicitly."""
    short_window, long_window = (
        f"OVER (PARTITION BY symbol ORDER BY {order_by} ROWS {n} PRECEDING)"
        for n in (4, 19)
    )
    return f"""
    avg(close_price) {short_window} AS sma_5,
    avg(close_price) {long_window} AS sma_20,
    CASE WHEN count(close_price) {short_window} < 2 THEN NULL
         WHEN bool_and(isfinite(close_price)) {short_window}
         THEN stddev_samp(CASE WHEN isfinite(close_price) THEN close_price END) {short_window}
         ELSE CAST('NaN' AS DOUBLE) END AS volatility"""


OHLCV_COLUMNS = "open_price, high_price, low_price, close_price, volume"
QUOTE_ORDER = (
    "event_time NULLS FIRST, ingest_at, close_price NULLS FIRST, volume NULLS FIRST"
)

QUOTES_CTE = rf"""quotes AS (
    SELECT *, TRY_CAST(CASE
        WHEN regexp_full_match(record_time, '{_ISO_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)') THEN record_time
        WHEN regexp_full_match(record_time, '{_ISO_TIMESTAMP_PATTERN}') THEN record_time || '+00:00'
        WHEN regexp_full_match(record_time, '\d{{4}}-\d\d-\d\d') THEN record_time || ' 00:00:00+00:00'
        END AS TIMESTAMPTZ) AS event_time
    FROM raw_stock_data)"""

TIMESTAMPED_QUOTES_CTE = f"""{QUOTES_CTE},
timed AS (SELECT * FROM quotes WHERE symbol IS NOT NULL AND event_time IS NOT NULL)"""

CLOSES_CTE = f"""{TIMESTAMPED_QUOTES_CTE},
closes AS (
    SELECT symbol, event_time, close_price FROM timed WHERE {price("close_price")}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, event_time ORDER BY ingest_at DESC, close_price DESC) = 1)"""

BARS_CTE = "bars AS (SELECT DISTINCT * FROM provider_bars)"

PRICED_BARS_CTE = f"""{BARS_CTE},
priced AS (
    SELECT symbol, bar_time, close_price, {local_date("bar_time")} AS session_date
    FROM bars WHERE {price("close_price")})"""

PRICE_RATIOS_CTE = f"""{PRICED_BARS_CTE},
steps AS (
    SELECT *, close_price / lag(close_price) OVER (
        PARTITION BY symbol, session_date ORDER BY bar_time) AS ratio
    FROM priced)"""

DAILY_RETURNS_CTE = f"""{PRICED_BARS_CTE},
day_ends AS (
    SELECT symbol, session_date, arg_max(close_price, bar_time) AS close_price
    FROM priced GROUP BY ALL),
daily AS (
    SELECT *, lag(close_price) OVER days AS previous_close,
           close_price / lag(close_price) OVER days - 1 AS daily_return
    FROM day_ends WINDOW days AS (PARTITION BY symbol ORDER BY session_date)),
returns AS (SELECT * FROM daily WHERE daily_return IS NOT NULL)"""

SYMBOL_LINES_CTE = f"""lines AS (
    SELECT * FROM (SELECT line_id, list_name, {strip_whitespace("line_text")} AS symbol FROM symbol_lines)
    WHERE symbol <> ''),
members AS (SELECT DISTINCT list_name, symbol FROM lines)"""

TRADES_CTE = f"""trades AS (
    SELECT DISTINCT * FROM trade_ticks
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND {price("price")} AND trade_size > 0)"""
