"""Queries that publish and ingest quote messages and monitor the topic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, time
from threading import Event
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import EXCHANGE_TIMEZONE, period_start
from tickloom.operators import messages
from tickloom.operators.bars import get_trading_dates
from tickloom.operators.evaluation import spread
from tickloom.operators.universe import parse_listed_symbols
from tickloom.plans import chain, pacing, polling
from tickloom.queries import sql_parts as sql
from tickloom.sources.appends import ParquetTable
from tickloom.sources.clocks import ReplayClock
from tickloom.sources.datasets import load, load_stream
from tickloom.sources.replay import store_bars
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.tables import (
    AppendTable,
    open_processed_table,
    open_raw_table,
    read_latest_run,
)
from tickloom.sources.topic import MessageFolder
from tickloom.streaming import ingest, monitoring, quotes, repairs

PUBLISH_BAR_HISTORY_SQL = f"""
WITH {sql.BARS_CTE}
SELECT symbol, {sql.format_timestamp("bar_time")} AS record_time, {sql.OHLCV_COLUMNS} FROM bars WHERE volume IS NOT NULL"""


def publish_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all provider bars as quote messages and return the decoded messages."""
    topic = MessageFolder(spark, create_scratch_folder(spark, "messages"))
    polling.publish_bar_history(load(spark, data_dir, "provider_bars"), topic)
    return topic.read_quotes()


LOAD_BAR_HISTORY_SQL = (
    f"{PUBLISH_BAR_HISTORY_SQL} AND length(symbol) <= {schemas.MAX_SYMBOL_LENGTH}"
)


def load_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish provider bars to a folder while its loader runs, then stop the loader and return the ingested rows."""
    folder = create_scratch_folder(spark, "history")
    stop_event = Event()
    topic = MessageFolder(spark, f"{folder}/messages")
    raw = open_raw_table(spark, f"{folder}/raw")
    rejects = ParquetTable(spark, f"{folder}/rejects", schemas.REJECTS)
    with ThreadPoolExecutor(1) as executor:
        bars = load(spark, data_dir, "provider_bars")
        publish_future = executor.submit(polling.publish_bar_history, bars, topic)
        publish_future.add_done_callback(lambda _: stop_event.set())
        ingest.run_loader(topic, raw, rejects, f"{folder}/progress", stop_event)
        publish_future.result()
    return raw.read().drop("ingest_at")


STREAM_LATEST_QUOTES_SQL = f"""
WITH newest AS (
    SELECT * FROM provider_bars QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC) = 1)
SELECT symbol, {sql.format_timestamp("bar_time")} AS record_time, {sql.OHLCV_COLUMNS} FROM newest WHERE volume IS NOT NULL"""


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatedly publish each symbol's latest bar from a stream and return the last cycle's quotes."""
    folder = create_scratch_folder(spark, "cycles")
    topic = MessageFolder(spark, f"{folder}/messages")
    bars = load_stream(spark, data_dir, "provider_bars")
    quotes.stream_latest_quotes(
        bars, topic, f"{folder}/progress", every_seconds=None
    ).awaitTermination()
    return topic.read_quotes(topic.labels()[-1])


def _run_ingest(spark: SparkSession, data_dir: str) -> tuple[AppendTable, ParquetTable]:
    folder = create_scratch_folder(spark, "ingest")
    raw = open_raw_table(spark, f"{folder}/raw")
    rejects = ParquetTable(spark, f"{folder}/rejects", schemas.REJECTS)
    records = load_stream(spark, data_dir, "quote_messages")
    ingest.ingest_quotes(records, raw, rejects, f"{folder}/progress").awaitTermination()
    return raw, rejects


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the quote topic into a raw table and return its rows."""
    raw, _ = _run_ingest(spark, data_dir)
    return raw.read()


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the quote topic and return the quarantined messages with their rejection reasons."""
    _, rejects = _run_ingest(spark, data_dir)
    return rejects.read().select("message_id", "reason")


def repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic, repair and re-ingest recoverable rejects, and return the outcome for each reject."""
    raw, rejects = _run_ingest(spark, data_dir)
    path = create_scratch_folder(spark, "repairs")
    repairs.repair_rejected_messages(rejects, raw, path).awaitTermination()
    outcomes = ParquetTable(spark, f"{path}/outcomes", repairs.REPAIRS_SCHEMA).read()
    return outcomes.select("message_id", "outcome", *schemas.QUOTE_COLUMNS)


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars from the quote topic into a table, keeping the most recently sent version of each."""
    path = create_scratch_folder(spark, "bars")
    ingest.stream_upsert_bars(
        load_stream(spark, data_dir, "quote_messages"), path
    ).awaitTermination()
    return ingest.open_message_bars_table(spark, path).read().drop("sent_at")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, invalid messages, bytes and symbols in one-hour windows that slide every 15 minutes."""
    path = create_scratch_folder(spark, "health")
    monitoring.stream_feed_health(
        load_stream(spark, data_dir, "quote_messages"), path
    ).awaitTermination()
    return monitoring.open_health_windows_table(spark, path).read()


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's payload keys and value types by day to detect schema drift from producers."""
    return messages.message_schema_drift(
        spread(load(spark, data_dir, "quote_messages"))
    )


POLL_TO_INDICATORS_SQL = f"""
WITH {sql.SYMBOL_LINES_CTE}, {sql.BARS_CTE},
polls AS (
    SELECT DISTINCT timezone('America/New_York', {sql.local_date("bar_time")} + INTERVAL 16 HOUR) AS poll_time
    FROM bars),
requests AS (SELECT line_id, symbol, poll_time FROM lines, polls),
landed AS (
    SELECT requests.symbol, date_trunc('second', bar_time) AS event_time, close_price, volume
    FROM requests ASOF JOIN bars ON requests.symbol = bars.symbol AND poll_time > bar_time
    WHERE volume IS NOT NULL AND length(requests.symbol) <= 20)
SELECT *, {sql.indicators("event_time")} FROM landed"""


def poll_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll at each market close, then publish, ingest and process the quotes. Return the processed table."""
    folder = create_scratch_folder(spark, "chain")
    symbols = parse_listed_symbols(load(spark, data_dir, "symbol_lines"))
    chain.run_quote_pipeline(symbols, load(spark, data_dir, "provider_bars"), folder)
    return read_latest_run(open_processed_table(spark, f"{folder}/processed")).drop(
        "processed_at"
    )


PACED_POLLING_SQL = f"""
WITH {sql.SYMBOL_LINES_CTE}, {sql.BARS_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY line_id) - 1 AS place,
           greatest(count(*) OVER (PARTITION BY list_name), 60) AS seconds
    FROM lines),
requests AS (
    SELECT line_id, session_date, CAST(cycle + 1 AS INTEGER) AS cycle_no, symbol,
           timezone('America/New_York', session_date + TIME '15:55') + to_seconds(cycle * seconds + place) AS asked_at
    FROM placed, (SELECT DISTINCT {sql.local_date("bar_time")} AS session_date FROM bars), range(6) cycles(cycle)
    WHERE cycle * seconds <= 300)
SELECT requests.*,
       CASE WHEN bar_time IS NULL THEN 'no_data' WHEN volume IS NULL THEN 'failed' ELSE 'sent' END AS status,
       CASE WHEN volume IS NOT NULL THEN date_trunc('second', bar_time) END AS bar_time,
       CASE WHEN volume IS NOT NULL THEN close_price END AS close_price, volume
FROM requests ASOF LEFT JOIN bars ON requests.symbol = bars.symbol AND asked_at - INTERVAL 1 MINUTE >= bar_time"""


def paced_polling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each list's poller from five minutes before each market close and return all requests and responses."""
    bars = load(spark, data_dir, "provider_bars")
    symbols = parse_listed_symbols(load(spark, data_dir, "symbol_lines"))
    start_times = [
        datetime.combine(day, time(15, 55), ZoneInfo(EXCHANGE_TIMEZONE))
        for day in get_trading_dates(bars)
    ]
    topic = MessageFolder(spark, create_scratch_folder(spark, "messages"))
    clock = ReplayClock(start_times)
    requests = pacing.paced_polling(
        symbols, store_bars(bars, clock).newest, topic, clock
    )
    is_sent = F.col("status") == "sent"
    return requests.select(
        "line_id",
        "session_date",
        "cycle_no",
        "symbol",
        "asked_at",
        "status",
        F.when(is_sent, period_start("bar_time", 1)).alias("bar_time"),
        F.when(is_sent, F.col("close_price")).alias("close_price"),
        "volume",
    )
