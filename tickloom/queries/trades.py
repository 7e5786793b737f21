"""Batch and streaming queries on trade ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import trades
from tickloom.queries import sql_parts as sql
from tickloom.sources.datasets import load, load_stream
from tickloom.sources.scratch import create_scratch_folder
from tickloom.streaming import trades as streams

OHLCV_BARS_SQL = f"""
WITH {sql.TRADES_CTE}
SELECT symbol, {sql.period("trade_time", 60)} AS bar_time,
       first(price ORDER BY trade_time, trade_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY trade_time, trade_id) AS close_price,
       CAST(sum(trade_size) AS BIGINT) AS volume, count(*) AS trade_count
FROM trades GROUP BY ALL"""


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-minute OHLCV bars."""
    return trades.build_ohlcv_bars(load(spark, data_dir, "trade_ticks"))


STREAM_OHLCV_BARS_SQL = OHLCV_BARS_SQL


def stream_ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a trade stream into one-minute OHLCV bars, updating them when late trades arrive."""
    path = create_scratch_folder(spark, "bars")
    streams.stream_ohlcv_bars(
        load_stream(spark, data_dir, "trade_ticks"), path
    ).awaitTermination()
    return streams.open_live_bars_table(spark, path).read()


SESSION_VWAP_SQL = f"""
WITH {sql.TRADES_CTE}
SELECT trade_id, symbol, {sql.local_date("trade_time")} AS session_date,
       CAST(sum(trade_size) OVER so_far AS BIGINT) AS running_size,
       sum(price * trade_size) OVER so_far / sum(trade_size) OVER so_far AS vwap
FROM trades WINDOW so_far AS (PARTITION BY symbol, {sql.local_date("trade_time")} ORDER BY trade_time, trade_id)"""


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price (VWAP) at each trade, per symbol and session."""
    return trades.session_vwap(load(spark, data_dir, "trade_ticks"))


TRADES_ASOF_INDICATORS_SQL = f"""
WITH {sql.TRADES_CTE}, {sql.PRICED_BARS_CTE},
finished AS (
    SELECT *, bar_time + INTERVAL 1 MINUTE AS finished_at,
           avg(close_price) OVER (PARTITION BY symbol ORDER BY bar_time ROWS 19 PRECEDING) AS sma_20
    FROM priced)
SELECT trade_id, trades.symbol, price, bar_time, close_price, sma_20
FROM trades ASOF LEFT JOIN finished ON trades.symbol = finished.symbol AND trade_time >= finished_at"""


def trades_asof_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the close and SMA of its symbol's last completed bar, avoiding look-ahead bias."""
    return trades.trades_asof_indicators(
        load(spark, data_dir, "trade_ticks"), load(spark, data_dir, "provider_bars")
    )


STREAM_PRICE_ALERTS_SQL = f"""
WITH {sql.TRADES_CTE},
dated AS (SELECT *, {sql.local_date("trade_time")} AS session_date FROM trades),
opened AS (
    SELECT *, first_value(price) OVER (PARTITION BY symbol, session_date ORDER BY trade_time, trade_id) AS first_price
    FROM dated)
SELECT symbol, session_date,
       CASE WHEN price >= 1.02e0 * first_price THEN 'up' WHEN price <= 0.98e0 * first_price THEN 'down' END
       AS direction, trade_id, trade_time, price, first_price
FROM opened WHERE direction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, session_date, direction ORDER BY trade_time, trade_id) = 1"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per symbol, day and direction when a trade is at least 2% from the day's first price."""
    path = create_scratch_folder(spark, "alerts")
    streams.stream_price_alerts(
        load_stream(spark, data_dir, "trade_ticks"), path
    ).awaitTermination()
    return streams.open_price_alerts_table(spark, path).read()


STREAM_TRADES_WITH_BARS_SQL = f"""
WITH {sql.TRADES_CTE}, {sql.BARS_CTE},
ranged AS (SELECT * FROM bars WHERE {sql.price("low_price")} AND {sql.price("high_price")})
SELECT trade_id, trades.symbol, price, bar_time, low_price, high_price,
       CASE WHEN bar_time IS NULL THEN 'no_bar' WHEN price < 0.999e0 * low_price THEN 'below'
            WHEN price > 1.001e0 * high_price THEN 'above' ELSE 'inside' END AS verdict
FROM trades LEFT JOIN ranged ON trades.symbol = ranged.symbol AND bar_time = {sql.period("trade_time", 60)}"""


def stream_trades_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trade and bar streams on symbol and minute, and flag trades priced outside their bar's range."""
    path = create_scratch_folder(spark, "matches")
    trades_df = load_stream(spark, data_dir, "trade_ticks")
    bars_df = load_stream(spark, data_dir, "provider_bars")
    streams.stream_trades_with_bars(trades_df, bars_df, path).awaitTermination()
    return streams.open_trade_matches_table(spark, path).read().drop("trade_time")
