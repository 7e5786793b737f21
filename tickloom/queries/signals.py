"""Queries for trading signals and per-symbol risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import actions, clipping, returns, signals
from tickloom.queries import sql_parts as sql
from tickloom.sources.datasets import load

SMA_CROSSOVERS_SQL = f"""
WITH {sql.CLOSES_CTE},
framed AS (
    SELECT *, {sql.indicators("event_time")} FROM closes
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time) >= 20),
sided AS (
    SELECT *, CASE WHEN sma_5 > 1.000001 * sma_20 THEN 'up' WHEN sma_5 < 0.999999 * sma_20 THEN 'down' END
              AS direction
    FROM framed)
SELECT symbol, event_time, direction, close_price, sma_5, sma_20 FROM sided WHERE direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY event_time)"""


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the points where a symbol's short moving average crosses its long moving average."""
    return signals.sma_crossovers(load(spark, data_dir, "raw_stock_data"))


CROSSOVER_BACKTEST_SQL = f"""
WITH {sql.PRICED_BARS_CTE},
positions AS (
    SELECT *, ln(lead(close_price) OVER rule / close_price) AS earned,
           row_number() OVER rule >= long_rows
           AND avg(close_price) OVER (rule ROWS (short_rows - 1) PRECEDING)
               > 1.000001 * avg(close_price) OVER (rule ROWS (long_rows - 1) PRECEDING) AS held
    FROM priced, (VALUES (5, 20), (10, 50), (20, 100)) AS pairs (short_rows, long_rows)
    WINDOW rule AS (PARTITION BY symbol, short_rows ORDER BY bar_time)),
entered AS (
    SELECT *, held AND NOT lag(held, 1, false) OVER (PARTITION BY symbol, short_rows ORDER BY bar_time) AS enters
    FROM positions)
SELECT symbol, short_rows, long_rows, count(*) FILTER (held) AS held_bars, count(*) FILTER (enters) AS entries,
       coalesce(sum(earned) FILTER (held), 0) AS rule_return,
       ln(arg_max(close_price, bar_time) / arg_min(close_price, bar_time)) AS hold_return
FROM entered GROUP BY ALL"""


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three moving-average crossover strategies against buy-and-hold for each symbol."""
    return signals.crossover_backtest(load(spark, data_dir, "provider_bars"))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.PRICED_BARS_CTE},
peaks AS (SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY bar_time) AS peak FROM priced),
troughs AS (
    SELECT symbol, peak, 1 - close_price / peak AS max_drawdown,
           CASE WHEN close_price < peak THEN bar_time END AS trough_time
    FROM peaks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown DESC, bar_time) = 1)
SELECT symbol, max_drawdown,
       min(bar_time) FILTER (close_price = peak AND trough_time IS NOT NULL) AS peak_time, trough_time,
       min(bar_time) FILTER (close_price >= peak AND bar_time > trough_time) AS recovery_time
FROM troughs JOIN priced USING (symbol) GROUP BY symbol, max_drawdown, trough_time"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery times."""
    return signals.max_drawdown(load(spark, data_dir, "provider_bars"))


RELATIVE_VOLUME_SQL = f"""
WITH {sql.BARS_CTE},
slots AS (
    SELECT symbol, {sql.local_date("bar_time")} AS session_date,
           strftime(time_bucket(INTERVAL 30 MINUTE, {sql.local_time("bar_time")}), '%H:%M') AS slot_start,
           CAST(sum(volume) AS BIGINT) AS volume
    FROM bars WHERE volume >= 0 GROUP BY ALL)
SELECT *, avg(volume) OVER earlier AS usual_volume, volume / nullif(avg(volume) OVER earlier, 0) AS relative_volume
FROM slots WINDOW earlier AS (
    PARTITION BY symbol, slot_start ORDER BY session_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each 30-minute slot's volume with the symbol's trailing average for that time of day."""
    return signals.relative_volume(load(spark, data_dir, "provider_bars"))


DAILY_INDICATORS_SQL = f"""
WITH {sql.DAILY_RETURNS_CTE}
SELECT symbol, session_date, close_price, daily_return, {sql.indicators("session_date")} FROM daily"""


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily closes and returns, with 5-day and 20-day moving averages and volatility."""
    return returns.daily_indicators(load(spark, data_dir, "provider_bars"))


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.PRICE_RATIOS_CTE}
SELECT symbol, session_date, count(ratio) AS return_count,
       sqrt(sum(ln(ratio) * ln(ratio))) AS realized_volatility, max(abs(ln(ratio))) AS largest_move
FROM steps GROUP BY ALL"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from intraday log returns, which is comparable across price levels."""
    return returns.realized_volatility(load(spark, data_dir, "provider_bars"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's tail risk as approximate percentiles of its bar-to-bar returns."""
    return returns.approx_return_quantiles(load(spark, data_dir, "provider_bars"))


def clipped_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's bar-to-bar volatility after iteratively removing outlier returns until none remain."""
    return clipping.clipped_return_stats(load(spark, data_dir, "provider_bars"))


SPLIT_ADJUSTED_INDICATORS_SQL = f"""
WITH {sql.CLOSES_CTE}, {sql.BARS_CTE},
factors AS (
    SELECT closes.symbol, event_time, any_value(closes.close_price) AS quoted,
           coalesce(product(stock_splits), 1) AS split_factor
    FROM closes LEFT JOIN (FROM bars WHERE {sql.price("stock_splits")}) splits
    ON closes.symbol = splits.symbol AND bar_time > event_time GROUP BY ALL),
adjusted AS (SELECT *, quoted / split_factor AS close_price FROM factors),
framed AS (
    SELECT *, {sql.indicators("event_time")}, row_number() OVER (PARTITION BY symbol ORDER BY event_time) AS place
    FROM adjusted),
sided AS (
    SELECT *, CASE WHEN place < 20 THEN NULL WHEN sma_5 > 1.000001 * sma_20 THEN 'up'
                   WHEN sma_5 < 0.999999 * sma_20 THEN 'down' END AS side
    FROM framed)
SELECT symbol, event_time, split_factor, close_price AS adjusted_close, sma_5, sma_20, volatility,
       CASE WHEN side <> lag(side IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY event_time) THEN side END
       AS crossover
FROM sided"""


def split_adjusted_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, volatility and crossovers on split-adjusted closes, so splits cause no crossovers."""
    raw_df = load(spark, data_dir, "raw_stock_data")
    bars_df = load(spark, data_dir, "provider_bars")
    return actions.split_adjusted_indicators(raw_df, bars_df)


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily total return, with dividends reinvested and adjusted for splits."""
    return actions.total_returns(load(spark, data_dir, "provider_bars"))
