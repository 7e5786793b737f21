"""Queries that select and reshape the provider's bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars
from tickloom.queries import sql_parts as sql
from tickloom.sources.datasets import load

LATEST_BAR_SQL = f"""
SELECT symbol, bar_time, {sql.OHLCV_COLUMNS} FROM provider_bars
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC) = 1"""


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar for each symbol, matching what a poll would currently return."""
    return bars.latest_bar(load(spark, data_dir, "provider_bars"))


LATEST_SESSION_SQL = f"""
WITH {sql.BARS_CTE}
SELECT symbol, bar_time, {sql.local_date("bar_time")} AS session_date, {sql.OHLCV_COLUMNS} FROM bars
QUALIFY session_date = max(session_date) OVER (PARTITION BY symbol)"""


def latest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each symbol's bars to that symbol's latest trading day."""
    return bars.latest_session(load(spark, data_dir, "provider_bars"))


RESAMPLE_BARS_SQL = f"""
WITH {sql.BARS_CTE},
usable AS (
    SELECT * FROM bars WHERE {sql.price("open_price")} AND {sql.price("high_price")}
    AND {sql.price("low_price")} AND {sql.price("close_price")}),
periods AS (
    SELECT '5m' AS bar_length, {sql.period("bar_time", 300)} AS period_start, * FROM usable
    UNION ALL SELECT '1h', {sql.period("bar_time", 3600)}, * FROM usable
    UNION ALL SELECT '1d', timezone('America/New_York', date_trunc('day', {sql.local_time("bar_time")})), *
    FROM usable)
SELECT bar_length, symbol, period_start, arg_min(open_price, bar_time) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, bar_time) AS close_price,
       CAST(sum(greatest(volume, 0)) AS BIGINT) AS volume, count(*) AS bar_count
FROM periods GROUP BY ALL"""


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute bars into five-minute, hourly and daily bars."""
    return bars.resample_bars(load(spark, data_dir, "provider_bars"))


FILL_BAR_GRID_SQL = f"""
WITH {sql.PRICED_BARS_CTE},
grid AS (
    SELECT symbol, timezone('America/New_York', session_date + to_minutes(unnest(range(585, 961, 15)))) AS grid_time
    FROM (SELECT DISTINCT symbol, session_date FROM priced))
SELECT grid.symbol, grid_time, bar_time AS source_time, close_price,
       coalesce(epoch(grid_time) - epoch(bar_time) > 900, true) AS carried
FROM grid ASOF LEFT JOIN priced ON grid.symbol = priced.symbol AND grid_time > bar_time"""


def fill_bar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align irregular series to a common 15-minute grid by forward-filling the last close."""
    return bars.fill_bar_grid(load(spark, data_dir, "provider_bars"))


SPLIT_ADJUSTED_CLOSES_SQL = f"""
WITH {sql.BARS_CTE},
factors AS (
    SELECT *, coalesce(product(stock_splits) FILTER ({sql.price("stock_splits")}) OVER (
        PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS split_factor
    FROM bars)
SELECT symbol, bar_time, split_factor, close_price / split_factor AS adjusted_close,
       volume * split_factor AS adjusted_volume
FROM factors"""


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes and volumes for stock splits, so a split doesn't appear as a price move."""
    return bars.split_adjusted_closes(load(spark, data_dir, "provider_bars"))


CHART_DOWNSAMPLE_SQL = f"""
WITH {sql.PRICED_BARS_CTE},
bucketed AS (
    SELECT symbol, bar_time, CAST(50 * (epoch_us(bar_time) - epoch_us(min(bar_time) OVER history))
               // (epoch_us(max(bar_time) OVER history) - epoch_us(min(bar_time) OVER history) + 1) AS INTEGER)
           AS bucket, close_price
    FROM priced WINDOW history AS (PARTITION BY symbol))
SELECT * FROM bucketed WINDOW part AS (PARTITION BY symbol, bucket)
QUALIFY least(row_number() OVER (part ORDER BY bar_time), row_number() OVER (part ORDER BY bar_time DESC),
              row_number() OVER (part ORDER BY close_price, bar_time),
              row_number() OVER (part ORDER BY close_price DESC, bar_time)) = 1"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol to at most 200 points for charting, preserving peaks and troughs."""
    return bars.chart_downsample(load(spark, data_dir, "provider_bars"))
