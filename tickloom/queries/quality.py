"""Data quality queries on the ingested raw data."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import outages, quality, sketches
from tickloom.plans.upkeep import store_bar_sketches
from tickloom.queries import sql_parts as sql
from tickloom.sources.datasets import load, load_stream
from tickloom.sources.scratch import create_scratch_folder
from tickloom.streaming import monitoring

ROW_COUNTS_SQL = f"""
WITH {sql.QUOTES_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY ingest_at) AS flush_rows FROM quotes)
SELECT {sql.utc_date("ingest_at")} AS load_date, count(*) AS row_count, count(DISTINCT ingest_at) AS flushes,
       max(flush_rows) AS largest_flush, count(DISTINCT symbol) AS symbols,
       count(*) - count(symbol) AS null_symbols, count(*) - count(event_time) AS unreadable_times,
       count(*) - count(close_price) AS null_closes, count(*) FILTER (isnan(close_price)) AS nan_closes,
       count(*) - count(DISTINCT (symbol, record_time, {sql.OHLCV_COLUMNS}, ingest_at)) AS repeated_rows
FROM sized GROUP BY ALL"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flushes, rows, symbols, duplicates and invalid values per ingestion date."""
    return quality.row_counts(load(spark, data_dir, "raw_stock_data"))


INGEST_LAG_REPORT_SQL = f"""
WITH {sql.TIMESTAMPED_QUOTES_CTE},
lags AS (
    SELECT ingest_at, (epoch_us(ingest_at) - epoch_us(event_time)) / 1e6 AS lag,
           event_time < max(event_time) OVER (PARTITION BY symbol ORDER BY epoch_us(ingest_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_out_of_order
    FROM timed)
SELECT {sql.utc_date("ingest_at")} AS load_date, count(*) AS row_count,
       count(*) FILTER (is_out_of_order) AS out_of_order_rows, quantile_cont(lag, 0.5) AS lag_p50,
       quantile_cont(lag, 0.95) AS lag_p95, quantile_cont(lag, 0.99) AS lag_p99, max(lag) AS lag_max
FROM lags GROUP BY ALL"""


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag in seconds and the number of out-of-order quotes per ingestion date."""
    return quality.ingest_lag_report(load(spark, data_dir, "raw_stock_data"))


STALE_QUOTE_RUNS_SQL = f"""
WITH {sql.TIMESTAMPED_QUOTES_CTE},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol ORDER BY event_time, ingest_at, close_price NULLS FIRST) AS position
    FROM timed),
islands AS (
    SELECT *, position - row_number() OVER (PARTITION BY symbol, close_price ORDER BY position) AS island
    FROM numbered WHERE isfinite(close_price))
SELECT symbol, min(position) AS start_row, close_price, count(*) AS row_count,
       count(DISTINCT event_time) AS bar_count, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM islands GROUP BY symbol, close_price, island HAVING count(*) >= 5"""


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more identical closes, which flatten the moving averages and drive volatility to 0."""
    return quality.stale_quote_runs(load(spark, data_dir, "raw_stock_data"))


SESSION_GAPS_SQL = f"""
WITH {sql.TIMESTAMPED_QUOTES_CTE},
minutes AS (
    SELECT DISTINCT symbol, {sql.local_date("event_time")} AS session_date,
           hour({sql.local_time("event_time")}) * 60 + minute({sql.local_time("event_time")}) - 570 AS minute_no
    FROM timed),
holes AS (
    SELECT *, minute_no - lag(minute_no, 1, -1) OVER session - 1 AS hole,
           CASE WHEN lead(minute_no) OVER session IS NULL THEN 389 - minute_no ELSE 0 END AS last_hole
    FROM minutes WHERE minute_no BETWEEN 0 AND 389
    WINDOW session AS (PARTITION BY symbol, session_date ORDER BY minute_no))
SELECT symbol, session_date, count(*) AS recorded_minutes,
       count(*) FILTER (hole > 0) + count(*) FILTER (last_hole > 0) AS gap_count,
       max(greatest(hole, last_hole)) AS longest_gap
FROM holes GROUP BY ALL"""


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recorded minutes, gap count and longest gap per symbol and trading session."""
    return quality.session_gaps(load(spark, data_dir, "raw_stock_data"))


PRICE_SPIKES_SQL = f"""
WITH {sql.CLOSES_CTE},
framed AS (
    SELECT *, median(close_price) OVER (
        PARTITION BY symbol ORDER BY event_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS local_median
    FROM closes)
SELECT *, CASE WHEN close_price > local_median THEN 'high' ELSE 'low' END AS direction
FROM framed WHERE close_price > 2 * local_median OR close_price < local_median / 2"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes above twice or below half the centered rolling median, such as misplaced decimal points."""
    return quality.price_spikes(load(spark, data_dir, "raw_stock_data"))


RECONCILE_RAW_WITH_PROVIDER_SQL = f"""
WITH {sql.CLOSES_CTE}, {sql.PRICED_BARS_CTE},
polled AS (
    SELECT symbol, {sql.period("event_time", 60)} AS minute_start, arg_max(close_price, event_time) AS ours
    FROM closes GROUP BY ALL),
finished AS (
    SELECT symbol, {sql.period("bar_time", 60)} AS minute_start, arg_max(close_price, bar_time) AS theirs
    FROM priced GROUP BY ALL)
SELECT symbol, {sql.local_date("minute_start")} AS session_date,
       count(*) FILTER (ours = theirs) AS equal_minutes, count(*) FILTER (ours <> theirs) AS differing_minutes,
       count(*) - count(theirs) AS raw_only, count(*) - count(ours) AS provider_only,
       max(abs(ours - theirs)) AS max_difference
FROM polled FULL JOIN finished USING (symbol, minute_start) GROUP BY ALL"""


def reconcile_raw_with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile polled closes with the provider's final bars to detect missing or incomplete bars."""
    return quality.reconcile_raw_with_provider(
        load(spark, data_dir, "raw_stock_data"), load(spark, data_dir, "provider_bars")
    )


STREAM_FEED_SESSIONS_SQL = """
WITH flushes AS (
    SELECT symbol, ingest_at, count(*) AS landed,
           coalesce(epoch_us(ingest_at) - epoch_us(lag(ingest_at) OVER (
               PARTITION BY symbol ORDER BY ingest_at)) > 1800000000, true) AS opens
    FROM raw_stock_data WHERE symbol IS NOT NULL GROUP BY symbol, ingest_at),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY ingest_at) AS session_no FROM flushes)
SELECT symbol, min(ingest_at) AS session_start, max(ingest_at) AS session_end,
       CAST(sum(landed) AS BIGINT) AS row_count
FROM numbered GROUP BY symbol, session_no"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's quotes by ingestion time, exposing the inactivity gaps between sessions."""
    path = create_scratch_folder(spark, "sessions")
    monitoring.stream_feed_sessions(
        load_stream(spark, data_dir, "raw_stock_data"), path
    ).awaitTermination()
    return monitoring.open_feed_sessions_table(spark, path).read()


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct bars ingested, using stored daily sketches."""
    sketches_df = store_bar_sketches(
        load(spark, data_dir, "raw_stock_data"),
        create_scratch_folder(spark, "sketches"),
    )
    return sketches.estimate_distinct_bars_by_day(sketches_df)


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters: every symbol with at least 2% of the day's rows, and none below 1%."""
    return sketches.approx_heavy_symbols(load(spark, data_dir, "raw_stock_data"))


FEED_OUTAGES_SQL = f"""
WITH {sql.QUOTES_CTE}, {sql.BARS_CTE},
regular AS (
    SELECT symbol, {sql.period("bar_time", 60)} AS minute FROM bars
    WHERE strftime({sql.local_time("bar_time")}, '%H:%M') BETWEEN '09:30' AND '15:59'),
quoted AS (SELECT DISTINCT symbol, {sql.period("event_time", 60)} AS minute, true AS is_quoted FROM quotes),
minutes AS (
    SELECT minute, count(*) AS bars, count(*) - count(is_quoted) AS missing,
           minute IN (SELECT {sql.period("ingest_at", 60)} FROM quotes) AS is_heard
    FROM regular LEFT JOIN quoted USING (symbol, minute) GROUP BY minute),
runs AS (SELECT *, count(*) FILTER (is_heard) OVER (ORDER BY minute) AS run FROM minutes),
outages AS (
    SELECT min(minute) AS first_minute, max(minute) AS last_minute, count(*) AS silent_minutes,
           CAST(sum(bars) AS BIGINT) AS bar_count, CAST(sum(missing) AS BIGINT) AS missing_bars
    FROM runs WHERE NOT is_heard GROUP BY run HAVING count(*) >= 5)
SELECT first_minute, last_minute, silent_minutes,
       (SELECT min(ingest_at) FROM quotes WHERE ingest_at > last_minute) AS resumed_at, bar_count, missing_bars
FROM outages"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the market traded but nothing was ingested, and count the bars still missing from each."""
    return outages.feed_outages(
        load(spark, data_dir, "raw_stock_data"), load(spark, data_dir, "provider_bars")
    )
