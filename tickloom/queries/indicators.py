"""Queries that compute indicators in batch, incremental and streaming modes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import parse_event_time
from tickloom.operators import clock_frames, indicators
from tickloom.plans import incremental
from tickloom.plans import indicators as jobs
from tickloom.queries import SECOND_LOAD_START
from tickloom.queries import sql_parts as sql
from tickloom.sources.datasets import load, load_stream
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import (
    list_latest_run_days,
    open_processed_table,
    read_latest_run,
)
from tickloom.sources.versioned import read_table
from tickloom.streaming import quotes, strength

# Excludes processed_at, which depends on the wall clock.
QUOTE_INDICATORS_SQL = f"""
WITH {sql.QUOTES_CTE}
SELECT symbol, event_time, close_price, volume, {sql.indicators(sql.QUOTE_ORDER)} FROM quotes"""


def compute_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job (two moving averages and volatility per raw quote) and return the rows written."""
    processed_table = open_processed_table(
        spark, create_scratch_folder(spark, "processed")
    )
    jobs.compute_indicators(load(spark, data_dir, "raw_stock_data"), processed_table)
    return processed_table.read()


LATEST_PROCESSED_DAY_SQL = f"""
SELECT * FROM ({QUOTE_INDICATORS_SQL})
QUALIFY {sql.local_date("event_time")} = max({sql.local_date("event_time")}) OVER ()"""


def latest_processed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, then read only the latest trading day's partition, as a daily report would."""
    processed_table = open_processed_table(
        spark, create_scratch_folder(spark, "processed")
    )
    jobs.compute_indicators(load(spark, data_dir, "raw_stock_data"), processed_table)
    return read_latest_run(
        processed_table, max(list_latest_run_days(processed_table), default=date.min)
    ).drop("processed_at")


PROCESSED_RUN_HISTORY_SQL = f"""
WITH {sql.QUOTES_CTE},
runs AS (
    SELECT 1 AS run_no, * FROM quotes WHERE ingest_at < {sql.SECOND_LOAD_TIME}
    UNION ALL SELECT 2, * FROM quotes),
processed AS (
    SELECT *, avg(close_price) OVER (
        PARTITION BY run_no, symbol ORDER BY {sql.QUOTE_ORDER} ROWS 19 PRECEDING) AS sma_20
    FROM runs)
SELECT run_no, symbol, count(*) AS row_count, max(event_time) AS last_event_time,
       min(sma_20) FILTER (isfinite(sma_20)) AS min_sma_20,
       max(sma_20) FILTER (isfinite(sma_20)) AS max_sma_20
FROM processed GROUP BY ALL"""


def processed_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job twice on a growing raw table and return a summary of each run's output."""
    raw = load(spark, data_dir, "raw_stock_data")
    processed_table = open_processed_table(
        spark, create_scratch_folder(spark, "processed")
    )
    jobs.compute_indicators(
        raw.where(F.col("ingest_at") < SECOND_LOAD_START), processed_table
    )
    jobs.compute_indicators(raw, processed_table)
    return jobs.summarize_runs(processed_table)


REFRESH_INDICATORS_SQL = QUOTE_INDICATORS_SQL


def refresh_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store indicators for an initial load, then refresh them incrementally. The result matches a full run."""
    raw = load(spark, data_dir, "raw_stock_data")
    path = create_scratch_folder(spark, "indicators")
    incremental.refresh_indicators(
        raw.where(F.col("ingest_at") < SECOND_LOAD_START), path
    )
    incremental.refresh_indicators(raw, path)
    return incremental.IndicatorStore(spark, path).read()


APPEND_PUNCTUAL_INDICATORS_SQL = QUOTE_INDICATORS_SQL


def append_punctual_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build indicators in two event-time batches, the second append-only. The result matches a full run."""
    raw = load(spark, data_dir, "raw_stock_data")
    path = create_scratch_folder(spark, "indicators")
    store = incremental.IndicatorStore(spark, path)
    is_recent = (
        parse_event_time(F.col("record_time")) >= SECOND_LOAD_START
    ).eqNullSafe(True)
    for batch_filter in (~is_recent, is_recent):
        store.add(raw.where(batch_filter), marks={})
    return store.read()


STREAM_INDICATORS_SQL = QUOTE_INDICATORS_SQL


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update indicators from a stream of raw rows, including arbitrarily late data."""
    path = create_scratch_folder(spark, "indicators")
    quotes.stream_indicators(
        load_stream(spark, data_dir, "raw_stock_data"), path
    ).awaitTermination()
    return incremental.IndicatorStore(spark, path).read()


LATE_ROWS_SQL = f"""
WITH {sql.QUOTES_CTE},
numbered AS (
    SELECT *, ingest_at >= {sql.SECOND_LOAD_TIME} AS is_new,
           row_number() OVER (PARTITION BY symbol ORDER BY {sql.QUOTE_ORDER}) AS position
    FROM quotes),
restated AS (
    SELECT *, count(*) FILTER (is_new) OVER frame AS new_rows, avg(close_price) OVER frame AS sma_20_after
    FROM numbered WINDOW frame AS (PARTITION BY symbol ORDER BY position ROWS 19 PRECEDING))
SELECT symbol, event_time, close_price, new_rows,
       avg(close_price) OVER (PARTITION BY symbol ORDER BY position ROWS 19 PRECEDING) AS sma_20_before,
       sma_20_after
FROM restated WHERE NOT is_new QUALIFY new_rows > 0"""


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published 20-row moving averages that the next run restates due to late-arriving rows."""
    return indicators.late_rows(
        load(spark, data_dir, "raw_stock_data"), SECOND_LOAD_START
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) for each raw quote."""
    return indicators.rsi(load(spark, data_dir, "raw_stock_data"))


def stream_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each symbol's RSI from a stream of bars and return the current values."""
    path = create_scratch_folder(spark, "strength")
    strength.stream_rsi(
        load_stream(spark, data_dir, "provider_bars"), path
    ).awaitTermination()
    return strength.read_current_rsi(spark, path)


def clean_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid and duplicate quotes, then write moving averages, volatility and RSI."""
    output = create_scratch_folder(spark, "analysis")
    jobs.write_clean_indicators(load(spark, data_dir, "raw_stock_data"), output)
    return read_table(spark, output)


LATEST_INDICATOR_BOARD_SQL = f"""
WITH {sql.CLOSES_CTE},
newest AS (
    SELECT *, {sql.indicators("event_time")} FROM closes
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC) = 1),
previous AS (
    SELECT symbol, arg_max(closes.close_price, closes.event_time) AS previous_close
    FROM closes JOIN newest USING (symbol)
    WHERE {sql.local_date("closes.event_time")} < {sql.local_date("newest.event_time")} GROUP BY ALL)
SELECT *, close_price / previous_close - 1 AS day_change FROM newest LEFT JOIN previous USING (symbol)"""


def latest_indicator_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a dashboard table with each symbol's latest close, indicators and daily change."""
    return jobs.publish_board(
        load(spark, data_dir, "raw_stock_data"), create_scratch_folder(spark, "board")
    )


TIME_WINDOW_INDICATORS_SQL = f"""
WITH {sql.CLOSES_CTE}
SELECT *, count(*) OVER short AS rows_5m, count(*) OVER long AS rows_20m,
       avg(close_price) OVER short AS mean_5m, avg(close_price) OVER long AS mean_20m,
       stddev_samp(close_price) OVER short AS volatility_5m
FROM closes
WINDOW short AS (PARTITION BY symbol ORDER BY epoch_us(event_time) RANGE 299999999 PRECEDING),
       long AS (PARTITION BY symbol ORDER BY epoch_us(event_time) RANGE 1199999999 PRECEDING)"""


def time_window_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and volatility over trailing 5- and 20-minute windows.

    These differ from 5- and 20-row windows when polling is irregular.
    """
    return clock_frames.time_window_indicators(load(spark, data_dir, "raw_stock_data"))


BOLLINGER_BANDS_SQL = f"""
WITH {sql.CLOSES_CTE},
framed AS (
    SELECT *, avg(close_price) OVER frame AS sma_20, stddev_samp(close_price) OVER frame AS spread,
           min(close_price) OVER frame < max(close_price) OVER frame AS moves
    FROM closes WINDOW frame AS (PARTITION BY symbol ORDER BY event_time ROWS 19 PRECEDING))
SELECT symbol, event_time, close_price, sma_20,
       sma_20 + 2 * spread AS upper_band, sma_20 - 2 * spread AS lower_band,
       CASE WHEN moves THEN (close_price - sma_20) / spread END AS z_score
FROM framed"""


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20-row moving average, two standard deviations) and each close's z-score."""
    return indicators.bollinger_bands(load(spark, data_dir, "raw_stock_data"))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMA) and MACD lines over each symbol's full history."""
    return indicators.ema_macd(load(spark, data_dir, "raw_stock_data"))


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period average true range (ATR), a volatility measure using highs, lows and gaps between bars."""
    return indicators.average_true_range(load(spark, data_dir, "provider_bars"))
