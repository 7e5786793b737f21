"""Check that streaming results match batch results despite out-of-order data and restarts."""

import random
import signal
import time
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path
from threading import Event, Thread

import numpy as np
import pytest
from pyspark.sql.streaming import StreamingQuery

from tests import brute_force, invented
from tests.comparing import assert_matches_sql, assert_same_rows, at, collect_rows
from tickloom import schemas
from tickloom.cli import main
from tickloom.plans.incremental import IndicatorStore
from tickloom.queries import indicators, messages, quality, upkeep
from tickloom.queries import trades as trade_queries
from tickloom.sources.appends import ParquetTable
from tickloom.sources.datasets import load_stream
from tickloom.sources.tables import open_raw_table
from tickloom.sources.topic import Flush, MessageFolder, publish_quotes
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming import ingest, monitoring, quotes, strength, trades

MARKET = invented.market(days=4)


class MarketFeed:
    """Deliver synthetic market data in random order and simulate a job crash after each write."""

    def __init__(self, spark, folder: Path, run_with_crashes: Callable):
        self.spark = spark
        self.data = str(folder / "data")
        self.path = str(folder / "job")
        self._run_with_stops = run_with_crashes

    def stream(self, name: str):
        return load_stream(self.spark, self.data, name)

    def deliver(self, tables: invented.Tables, batch_name: str) -> None:
        invented.write(tables, Path(self.data), batch_name)

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        rng = random.Random(11)
        shuffled = {name: rng.sample(rows, len(rows)) for name, rows in MARKET.items()}
        # Keep the last batch small so that the job has to preserve most of the stored data.
        for batch_index, (lower, upper) in enumerate(
            [(0.0, 0.6), (0.6, 0.98), (0.98, 1.0)]
        ):
            self.deliver(
                {
                    name: rows[int(lower * len(rows)) : int(upper * len(rows))]
                    for name, rows in shuffled.items()
                },
                str(batch_index),
            )
            if batch_index == 1:
                self._run_with_stops(lambda: start_query().awaitTermination())
            else:
                start_query().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path, stop_at_each_rename) -> MarketFeed:
    return MarketFeed(spark, tmp_path, stop_at_each_rename)


def test_each_message_is_ingested_or_rejected_exactly_once(spark, feed):
    raw = open_raw_table(spark, f"{feed.path}/raw")
    rejects = ParquetTable(spark, f"{feed.path}/rejects", schemas.REJECTS)
    feed.run(
        lambda: ingest.ingest_quotes(
            feed.stream("quote_messages"), raw, rejects, f"{feed.path}/progress"
        )
    )

    sent_messages = MARKET["quote_messages"]
    assert_same_rows(
        raw.read().drop("ingest_at"),
        [row[2:] for row in brute_force.valid_messages(sent_messages)],
    )
    assert raw.read().select("ingest_at").distinct().count() == 3
    decoded_rows = [(*row, brute_force.decode(row[2])) for row in sent_messages]
    assert_same_rows(
        rejects.read(), [row for row in decoded_rows if isinstance(row[3], str)]
    )


def test_loader_flushes_pending_messages_on_sigint(spark, tmp_path, own_signals):
    valid_payload = next(
        row[2]
        for row in MARKET["quote_messages"]
        if isinstance(brute_force.decode(row[2]), tuple)
    )
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic/first.json").write_bytes(valid_payload)

    def send_more_and_interrupt() -> None:
        while not (tmp_path / "progress/commits/0").exists():
            time.sleep(0.1)
        (tmp_path / "topic/second.json").write_bytes(
            valid_payload + b"\n\xff" + valid_payload + b"\n"
        )
        signal.raise_signal(signal.SIGINT)

    path_args = (
        f"--{name}={tmp_path / name}"
        for name in ("topic", "raw", "rejects", "progress")
    )
    Thread(target=send_more_and_interrupt, daemon=True).start()
    main(["ingest-quotes", "--flush-seconds=3600", *path_args])

    assert spark.read.parquet(str(tmp_path / "raw")).count() == 2
    rejected_df = spark.read.parquet(str(tmp_path / "rejects")).select(
        "payload", "reason"
    )
    assert collect_rows(rejected_df) == [(b"\xff" + valid_payload, "malformed")]


def test_loader_flushes_when_100_messages_are_pending(spark, tmp_path):
    topic = MessageFolder(spark, str(tmp_path / "topic"))
    raw = open_raw_table(spark, str(tmp_path / "raw"))
    rejects = ParquetTable(spark, str(tmp_path / "rejects"), schemas.REJECTS)
    stop_event = Event()

    def publish(count: int, label: str) -> None:
        bars = [
            ("A", at("2024-03-11 14:00"), 1.0, 1.0, 1.0, 1.0, volume, 0.0, 0.0)
            for volume in range(count)
        ]
        publish_quotes(
            invented.make_df(spark, bars, schemas.PROVIDER_BARS), topic, label
        )

    def wait_for_flush(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (tmp_path / f"progress/commits/{batch_id}").exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    publish(1, "first")
    loader_args = (
        topic,
        raw,
        rejects,
        str(tmp_path / "progress"),
        stop_event,
        Flush(seconds=3600),
    )
    (loader := Thread(target=ingest.run_loader, args=loader_args, daemon=True)).start()
    try:
        wait_for_flush(0)
        publish(99, "nearly")
        time.sleep(6 * ingest.POLL_SECONDS)
        assert raw.read().count() == 1
        publish(1, "enough")
        wait_for_flush(1)
        publish(250, "backlog")
        wait_for_flush(2)
    finally:
        stop_event.set()
        loader.join()
    assert sorted(
        count for _, count in raw.read().groupBy("ingest_at").count().collect()
    ) == [1, 100, 250]


def test_stream_upsert_bars_keeps_latest_message_per_key(spark, feed):
    feed.run(
        lambda: ingest.stream_upsert_bars(feed.stream("quote_messages"), feed.path)
    )
    valid_rows = sorted(
        brute_force.valid_messages(MARKET["quote_messages"]),
        key=lambda row: (row[1], row[0]),
    )
    keyed_rows = [
        (row[2], brute_force.event_time(row[3]), row[0], *row[4:]) for row in valid_rows
    ]
    keyed_rows = [row for row in keyed_rows if None not in row[:2]]
    assert_same_rows(
        ingest.open_message_bars_table(spark, feed.path).read().drop("sent_at"),
        {row[:2]: row for row in keyed_rows}.values(),
    )
    rejected_df = ParquetTable(spark, f"{feed.path}/rejects", schemas.REJECTS).read()
    assert rejected_df.count() == len(MARKET["quote_messages"]) - len(keyed_rows)


def test_stream_feed_health_matches_reference(spark, feed):
    feed.run(
        lambda: monitoring.stream_feed_health(feed.stream("quote_messages"), feed.path)
    )
    windowed_rows = [
        (
            sent_at - timedelta(minutes=sent_at.minute % 15 + offset),
            brute_force.decode(payload),
            len(payload or b""),
        )
        for _, sent_at, payload in MARKET["quote_messages"]
        for offset in (0, 15, 30, 45)
    ]
    expected = []
    for window_start, rows in brute_force.group_rows(windowed_rows).items():
        valid_quotes = [decoded for _, decoded, _ in rows if isinstance(decoded, tuple)]
        symbols = {quote[0] for quote in valid_quotes} - {None}
        expected.append(
            (
                window_start,
                len(rows),
                len(rows) - len(valid_quotes),
                sum(row[2] for row in rows),
                len(symbols),
            )
        )
    assert_same_rows(
        monitoring.open_health_windows_table(spark, feed.path).read(), expected
    )


def test_latest_quotes_are_republished_in_cycle_without_new_bars(spark, feed):
    topic = MessageFolder(spark, f"{feed.path}/topic")

    def start_query():
        return quotes.stream_latest_quotes(
            feed.stream("provider_bars"), topic, f"{feed.path}/progress", None
        )

    feed.run(start_query)
    cycle_count = len(topic.labels())
    start_query().awaitTermination()
    assert len(topic.labels()) == cycle_count + 1
    for label in topic.labels()[-2:]:
        assert_matches_sql(
            topic.read_quotes(label), messages.STREAM_LATEST_QUOTES_SQL, feed.data
        )


def test_stream_dedup_quotes_matches_sql(spark, feed):
    feed.run(
        lambda: quotes.stream_dedup_quotes(feed.stream("raw_stock_data"), feed.path)
    )
    assert_matches_sql(
        quotes.open_distinct_quotes_table(spark, feed.path).read(),
        upkeep.STREAM_DEDUP_QUOTES_SQL,
        feed.data,
    )


def test_stream_indicators_matches_sql(spark, feed):
    feed.run(lambda: quotes.stream_indicators(feed.stream("raw_stock_data"), feed.path))
    assert_matches_sql(
        IndicatorStore(spark, feed.path).read(),
        indicators.STREAM_INDICATORS_SQL,
        feed.data,
    )


def test_stream_rsi_matches_reference(spark, feed):
    feed.run(lambda: strength.stream_rsi(feed.stream("provider_bars"), feed.path))
    expected = []
    for symbol, bars in brute_force.deduplicate_bars(MARKET["provider_bars"]).items():
        if finite_bars := [bar for bar in bars if brute_force.is_finite(bar[5])]:
            rsi = brute_force.rsi([bar[5] for bar in finite_bars])[-1]
            expected.append(
                (symbol, len(finite_bars), finite_bars[-1][1], finite_bars[-1][5], rsi)
            )
    assert_same_rows(strength.read_current_rsi(spark, feed.path), expected)

    updates_df = (
        spark.read.parquet(f"{feed.path}/updates").orderBy("batch").drop("batch")
    )
    assert_same_rows(
        {row[0]: row for row in collect_rows(updates_df)}.values(), expected
    )


def test_late_bar_rewrites_only_its_bucket_and_on_time_bar_reads_no_history(
    spark, feed, monkeypatch
):
    bars = invented.bars_from_closes(
        {f"S{i}": np.arange(1.0, 31).reshape(6, 5) % 7 + 1 for i in range(12)}
    )
    late_bar, on_time_bar = bars.pop(12), bars.pop()

    def process_batch(rows: list[tuple], batch_name: str) -> dict[str, list[str]]:
        feed.deliver({"provider_bars": rows}, batch_name)
        strength.stream_rsi(feed.stream("provider_bars"), feed.path).awaitTermination()
        table = VersionedTable(spark, f"{feed.path}/day_ends")
        return {name: table.folders([name]) for name in table.partitions}

    before = process_batch(bars, "first")
    after = process_batch([late_bar], "late")
    rewritten_partitions = [
        name.split("_") for name in before if before[name] != after[name]
    ]
    assert [day for day, _ in rewritten_partitions] == [
        f"2024-01-0{day}" for day in range(4, 8)
    ]
    assert (
        len({bucket for _, bucket in rewritten_partitions})
        == 1
        < len({name.split("_")[1] for name in before})
    )

    scanned_folders = []
    original_read = VersionedTable._read_folders
    monkeypatch.setattr(
        VersionedTable,
        "_read_folders",
        lambda table, paths: scanned_folders.extend(paths)
        or original_read(table, paths),
    )
    process_batch([on_time_bar], "punctual")
    assert sorted(Path(folder).parents[1].name for folder in scanned_folders) == [
        "day_ends",
        "latest",
        "latest",
    ]
    assert (
        len(
            {
                (row.bar_count, round(row.rsi, 9))
                for row in strength.read_current_rsi(spark, feed.path).collect()
            }
        )
        == 1
    )


def test_stream_feed_sessions_matches_sql(spark, feed):
    feed.run(
        lambda: monitoring.stream_feed_sessions(
            feed.stream("raw_stock_data"), feed.path
        )
    )
    assert_matches_sql(
        monitoring.open_feed_sessions_table(spark, feed.path).read(),
        quality.STREAM_FEED_SESSIONS_SQL,
        feed.data,
    )


def test_late_row_merges_two_sessions_across_midnight(spark, feed):
    def process_batch(batch_name: str, *ingest_times: str) -> list[tuple]:
        feed.deliver(
            {
                "raw_stock_data": [
                    (*invented.make_raw_row("A", 0, 1.0)[:7], at(ts))
                    for ts in ingest_times
                ]
            },
            batch_name,
        )
        monitoring.stream_feed_sessions(
            feed.stream("raw_stock_data"), feed.path
        ).awaitTermination()
        return collect_rows(
            monitoring.open_feed_sessions_table(spark, feed.path).read()
        )

    assert len(process_batch("early", "2024-03-11 23:40", "2024-03-12 00:40")) == 2
    assert process_batch("late", "2024-03-12 00:10") == [
        ("A", at("2024-03-11 23:40"), at("2024-03-12 00:40"), 3)
    ]


def test_stream_ohlcv_bars_matches_sql(spark, feed):
    feed.run(lambda: trades.stream_ohlcv_bars(feed.stream("trade_ticks"), feed.path))
    assert_matches_sql(
        trades.open_live_bars_table(spark, feed.path).read(),
        trade_queries.STREAM_OHLCV_BARS_SQL,
        feed.data,
    )


def test_stream_price_alerts_matches_sql(spark, feed):
    feed.run(lambda: trades.stream_price_alerts(feed.stream("trade_ticks"), feed.path))
    assert_matches_sql(
        trades.open_price_alerts_table(spark, feed.path).read(),
        trade_queries.STREAM_PRICE_ALERTS_SQL,
        feed.data,
    )


def test_late_opening_trade_retracts_only_alert_of_the_day(spark, feed):
    def process_batch(batch_name: str, *ticks: tuple[int, float]) -> int:
        feed.deliver(
            {
                "trade_ticks": [
                    (n, "A", at(f"2024-03-11 14:0{n}"), price, 1) for n, price in ticks
                ]
            },
            batch_name,
        )
        trades.stream_price_alerts(
            feed.stream("trade_ticks"), feed.path
        ).awaitTermination()
        return trades.open_price_alerts_table(spark, feed.path).read().count()

    assert process_batch("early", (1, 100.0), (2, 102.0)) == 1
    assert process_batch("late", (0, 101.0)) == 0


def test_stream_trades_with_bars_matches_sql(spark, feed):
    feed.run(
        lambda: trades.stream_trades_with_bars(
            feed.stream("trade_ticks"), feed.stream("provider_bars"), feed.path
        )
    )
    matches_df = (
        trades.open_trade_matches_table(spark, feed.path).read().drop("trade_time")
    )
    assert_matches_sql(matches_df, trade_queries.STREAM_TRADES_WITH_BARS_SQL, feed.data)
