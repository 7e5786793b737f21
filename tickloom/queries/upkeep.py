"""Queries that clean, deduplicate, repair and compact the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.quotes import validate_quotes, with_event_time
from tickloom.plans import archiving, incremental, upkeep
from tickloom.queries import SECOND_LOAD_START
from tickloom.queries import sql_parts as sql
from tickloom.schemas import BAR_VALUE_COLUMNS
from tickloom.sources.datasets import load, load_stream
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import AppendTable, open_raw_table
from tickloom.sources.versioned import read_table
from tickloom.streaming import quotes

CLEAN_QUOTES_SQL = f"""
WITH {sql.QUOTES_CTE},
named AS (SELECT * REPLACE (replace({sql.strip_whitespace("symbol")}, '.', '-') AS symbol) FROM quotes)
SELECT symbol, event_time, {sql.OHLCV_COLUMNS},
       CASE WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN ({sql.price("open_price")} AND {sql.price("high_price")}
                  AND {sql.price("low_price")} AND {sql.price("close_price")}) IS NOT TRUE THEN 'bad_price'
            WHEN least(open_price, close_price) < low_price
                 OR greatest(open_price, close_price) > high_price THEN 'bad_range'
            WHEN coalesce(volume, -1) < 0 THEN 'bad_volume' END AS reason
FROM named"""


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw table into valid and quarantined rows, and return both. Valid rows have a null ``reason``."""
    path = create_scratch_folder(spark, "validated")
    upkeep.clean_quotes(
        load(spark, data_dir, "raw_stock_data"), f"{path}/clean", f"{path}/quarantine"
    )
    invalid_df = validate_quotes(read_table(spark, f"{path}/quarantine")).withColumn(
        "symbol", F.col("clean_symbol")
    )
    union_df = read_table(spark, f"{path}/clean").unionByName(
        invalid_df, allowMissingColumns=True
    )
    return union_df.select("symbol", "event_time", *BAR_VALUE_COLUMNS, "reason")


_LATEST_VERSIONS_CTE = f"""{sql.TIMESTAMPED_QUOTES_CTE},
winners AS (
    SELECT *, count(*) OVER bar AS versions, min(ingest_at) OVER bar AS first_ingest_at FROM timed
    WINDOW bar AS (PARTITION BY symbol, event_time)
    QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY ingest_at DESC,
        close_price DESC, volume DESC, open_price DESC, high_price DESC, low_price DESC) = 1)"""

LATEST_BAR_VERSIONS_SQL = f"""
WITH {_LATEST_VERSIONS_CTE} SELECT symbol, event_time, {sql.OHLCV_COLUMNS}, ingest_at, versions FROM winners"""


def latest_bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar, dropping duplicates and superseded partial bars."""
    output_path = create_scratch_folder(spark, "bars")
    upkeep.write_latest_versions(load(spark, data_dir, "raw_stock_data"), output_path)
    return read_table(spark, output_path)


UPSERT_BARS_SQL = f"""
WITH {_LATEST_VERSIONS_CTE}
SELECT symbol, event_time, {sql.OHLCV_COLUMNS}, ingest_at,
       CASE WHEN first_ingest_at >= {sql.SECOND_LOAD_TIME} THEN 'inserted'
            WHEN ingest_at >= {sql.SECOND_LOAD_TIME} THEN 'updated' ELSE 'kept' END AS merge_action
FROM winners"""


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an initial load of bars, upsert the remaining rows, and return each bar with its merge action."""
    raw_df = load(spark, data_dir, "raw_stock_data")
    path = create_scratch_folder(spark, "bars")
    is_first_load = F.col("ingest_at") < SECOND_LOAD_START
    incremental.upsert_bars(raw_df.where(is_first_load), path)
    incremental.upsert_bars(raw_df.where(~is_first_load), path)
    return incremental.with_merge_action(read_table(spark, path), SECOND_LOAD_START)


STREAM_DEDUP_QUOTES_SQL = (
    f"SELECT DISTINCT symbol, record_time, {sql.OHLCV_COLUMNS} FROM raw_stock_data"
)


def stream_dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a quote stream, regardless of how late a duplicate arrives."""
    path = create_scratch_folder(spark, "distinct")
    quotes.stream_dedup_quotes(
        load_stream(spark, data_dir, "raw_stock_data"), path
    ).awaitTermination()
    return quotes.open_distinct_quotes_table(spark, path).read()


def _copy_raw_table(spark: SparkSession, data_dir: str) -> AppendTable:
    """Create a writable copy of the raw table, so that ``data_dir`` is never modified."""
    table = open_raw_table(spark, create_scratch_folder(spark, "raw"))
    table.append_once(load(spark, data_dir, "raw_stock_data"), "copy")
    return table


def recover_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic to append quotes missing from the raw table, and return the recovered quotes."""
    return upkeep.recover_lost_messages(
        load(spark, data_dir, "quote_messages"), _copy_raw_table(spark, data_dir)
    )


BACKFILL_MISSING_BARS_SQL = f"""
WITH {sql.QUOTES_CTE}, {sql.BARS_CTE}
SELECT symbol, bar_time, {sql.format_timestamp("bar_time")} AS record_time, {sql.OHLCV_COLUMNS} FROM bars
WHERE volume IS NOT NULL AND symbol IN (SELECT symbol FROM quotes) AND NOT EXISTS (
    SELECT 1 FROM quotes WHERE quotes.symbol = bars.symbol
    AND {sql.period("event_time", 60)} = {sql.period("bar_time", 60)})"""


def backfill_missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the minutes that polling missed from the provider's bars, and return the appended rows."""
    return upkeep.backfill_missing_bars(
        load(spark, data_dir, "provider_bars"), _copy_raw_table(spark, data_dir)
    )


COMPACT_RAW_TABLE_SQL = f"""
WITH {sql.QUOTES_CTE}
SELECT {sql.local_date("event_time")} AS session_date, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       max(ingest_at) AS last_ingest_at, CAST(sum(volume) AS BIGINT) AS total_volume
FROM quotes GROUP BY ALL"""


def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table into large files partitioned by trading date, and return the new table's manifest."""
    compacted_df = upkeep.compact_raw_table(
        load(spark, data_dir, "raw_stock_data"),
        create_scratch_folder(spark, "compacted"),
    )
    return upkeep.build_daily_manifest(compacted_df)


ARCHIVE_RAW_HISTORY_SQL = f"""
WITH {sql.QUOTES_CTE},
aged AS (SELECT *, coalesce(event_time < {sql.SECOND_LOAD_TIME}, true) AS is_old FROM quotes)
SELECT symbol, event_time, close_price, volume, ingest_at,
       CASE WHEN is_old AND count(*) OVER (PARTITION BY symbol, is_old) - row_number() OVER (
                PARTITION BY symbol, is_old ORDER BY {sql.QUOTE_ORDER}) >= 19
            THEN 'archive' ELSE 'live' END AS stored_in
FROM aged"""


def archive_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old rows from a copy of the raw table, and return live and archived rows tagged by ``stored_in``."""
    live = _copy_raw_table(spark, data_dir)
    archive = open_raw_table(spark, create_scratch_folder(spark, "archive"))
    archiving.archive_raw_history(live, archive, SECOND_LOAD_START)
    union_df = (
        live.read()
        .withColumn("stored_in", F.lit("live"))
        .union(archive.read().select("*", F.lit("archive")))
    )
    return with_event_time(union_df).select(
        "symbol", "event_time", "close_price", "volume", "ingest_at", "stored_in"
    )
