"""Tests for exactly-once bar collection, using fake providers, synthetic bars and simulated failures."""

import math
import time
from datetime import timedelta
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, at
from tests.invented import make_df
from tickloom import schemas
from tickloom.cli import main
from tickloom.plans.collecting import collect_new_bars, collection_problems_table
from tickloom.sources import replay
from tickloom.sources.clocks import ReplayClock, micros_to_datetime, as_moment
from tickloom.sources.files import ArrowLocation
from tickloom.sources.topic import MessageFolder

MARKET_OPEN = at("2024-03-11 13:30")


def make_symbols_df(spark, *symbols: str):
    return make_df(spark, [(symbol,) for symbol in symbols], "symbol string")


@pytest.fixture
def topic(spark, tmp_path) -> MessageFolder:
    return MessageFolder(spark, str(tmp_path / "topic"))


@pytest.fixture
def first_bars():
    """Return a factory for a session's first bars, newest first and duplicated.

    Each bar's volume is its minute offset from the market open.
    """

    def make_bars(count: int) -> list[dict]:
        prices = {"Open": 1, "High": math.nan, "Low": None, "Close": 2.5}
        minutes = reversed(range(count))
        return [
            {
                "bar_time": MARKET_OPEN + timedelta(minutes=minute),
                **prices,
                "Volume": minute,
            }
            for minute in minutes
        ] * 2

    return make_bars


def test_backfills_failed_requests_and_skips_duplicate_bars(
    spark, topic, first_bars, tmp_path
):
    clock = ReplayClock(
        [MARKET_OPEN + timedelta(minutes=minutes) for minutes in (2, 4, 5)]
    )

    def provider(symbol, _):
        elapsed_minutes = (micros_to_datetime(clock.now()) - MARKET_OPEN).seconds // 60
        if (symbol, elapsed_minutes) == ("FLAKY", 4):
            raise TimeoutError("no answer")
        incomplete_bars = [bar | {"Volume": math.nan} for bar in first_bars(1)]
        return {"NONE": None, "UNFINISHED": incomplete_bars}.get(
            symbol, first_bars(elapsed_minutes)
        )

    symbols_df = make_symbols_df(spark, "A", "A", "FLAKY", "NONE", "UNFINISHED")
    checkpoint_dir = str(tmp_path / "progress")
    collect_new_bars(symbols_df, provider, topic, checkpoint_dir, clock, workers=7)

    rows_by_cycle = [
        sorted(
            map(tuple, topic.read_quotes(label).select("symbol", "volume").collect())
        )
        for label in topic.labels()
    ]
    assert rows_by_cycle == [
        [("A", 0), ("A", 1), ("FLAKY", 0), ("FLAKY", 1)],
        [("A", 2), ("A", 3)],
        [("A", 4), ("FLAKY", 2), ("FLAKY", 3), ("FLAKY", 4)],
    ]
    assert_same_rows(
        topic.read_quotes().select(*schemas.PRICE_COLUMNS).distinct(),
        [(1.0, math.nan, None, 2.5)],
    )
    expected = [
        (1, "UNFINISHED", MARKET_OPEN, "no_volume"),
        (2, "FLAKY", None, "TimeoutError: no answer"),
    ]
    assert_same_rows(
        collection_problems_table(spark, checkpoint_dir).read().drop("asked_at"),
        expected,
    )
    assert (
        len(
            [
                *tmp_path.glob("progress/requests-*"),
                *tmp_path.glob("progress/answers-*"),
            ]
        )
        == 1
    )


def test_crash_recovery_is_exactly_once_when_responses_change(
    spark, topic, first_bars, tmp_path, stop_at_each_rename
):
    def provider(symbol, _):
        with open(tmp_path / symbol, "ab") as request_log:
            return first_bars(request_log.write(b".") and request_log.tell())

    args = (
        make_symbols_df(spark, "A"),
        provider,
        topic,
        str(tmp_path / "progress"),
        ReplayClock([MARKET_OPEN] * 3),
    )
    stop_at_each_rename(lambda: collect_new_bars(*args))
    assert len(topic.labels()) == 3
    assert_same_rows(
        topic.read_quotes().select("volume"),
        zip(range((tmp_path / "A").stat().st_size)),
    )


def test_real_time_collection_respects_poll_interval_and_retains_watermarks_of_removed_symbols(
    spark, topic, first_bars, tmp_path
):
    def provider(symbol, last_bar_time):
        if symbol == "DOWN":
            raise TimeoutError
        return first_bars(
            1
            if last_bar_time is None
            else (last_bar_time - MARKET_OPEN).seconds // 60 + 2
        )

    checkpoint_dir = str(tmp_path / "progress")
    for symbols, cycles in (("A", 1), ("B", 1), ("AB", 2)):
        collect_new_bars(
            make_symbols_df(spark, *symbols, "DOWN"),
            provider,
            topic,
            checkpoint_dir,
            cycle_seconds=6,
            cycles=cycles,
        )
    assert_same_rows(
        topic.read_quotes().select("symbol", "volume"),
        [(symbol, minute) for symbol in "AB" for minute in range(3)],
    )
    request_times = sorted(
        row.asked_at
        for row in collection_problems_table(spark, checkpoint_dir).read().collect()
    )
    assert len(request_times) == 4 and all(
        (later - earlier).total_seconds() > 4
        for earlier, later in pairwise(request_times)
    )


def test_cli_collects_stored_bars(spark, topic, tmp_path, own_signals):
    bars = [
        (symbol, MARKET_OPEN + timedelta(days=day), 1.0, 1.0, 1.0, 1.0, 2**62 + day)
        for symbol in "AB"
        for day in range(3)
    ]
    make_df(spark, bars * 2, schemas.BARS).write.parquet(str(tmp_path / "bars"))
    (tmp_path / "tickers").write_text("A\n\nUNKNOWN\n")
    path_options = (
        f"--{name}={tmp_path / name}"
        for name in ("tickers", "bars", "topic", "progress")
    )
    main(
        [
            "collect-new-bars",
            *path_options,
            "--replay",
            "2024-03-12T13:30",
            "2024-03-13",
        ]
    )
    assert [
        [row.volume for row in topic.read_quotes(label).collect()]
        for label in topic.labels()
    ] == [[2**62], [2**62 + 1]]


def test_concurrent_requests_per_task_match_thread_count(
    spark, topic, first_bars, tmp_path
):
    def provider(symbol, _):
        with open(tmp_path / "under_way", "ab", buffering=0) as concurrency_log:
            concurrency_log.write(b"1 ")
            time.sleep(0.3)
            concurrency_log.write(b"-1 ")
        return first_bars(len(symbol))

    symbols = ["A" * length for length in range(1, 10)]
    checkpoint_dir = str(tmp_path / "progress")
    symbols_df = make_symbols_df(spark, *symbols)
    collect_new_bars(
        symbols_df,
        provider,
        topic,
        checkpoint_dir,
        cycle_seconds=0,
        cycles=2,
        workers=1,
        threads=3,
    )
    assert max(accumulate(map(int, (tmp_path / "under_way").read_text().split()))) == 3
    expected = [(symbol, minute) for symbol in symbols for minute in range(len(symbol))]
    assert_same_rows(topic.read_quotes().select("symbol", "volume"), expected)


def test_stored_bars_are_read_once_per_row_group(spark, monkeypatch):
    row_id = F.col("id")
    symbols = sorted(
        [*(f"S{i}" for i in range(300)), "", "é", "\uff21", "\U0001d400", "Z" * 5000]
    )
    symbol_col = F.when(
        row_id < 30 * len(symbols),
        F.get(F.lit(symbols), (row_id % len(symbols)).cast("int")),
    ).otherwise("S150")
    price_cols = (F.lit(1.0).alias(name) for name in schemas.PRICE_COLUMNS)
    columns = (
        symbol_col.alias("symbol"),
        F.timestamp_seconds(row_id).alias("bar_time"),
        *price_cols,
        row_id.alias("volume"),
    )
    bars_df = spark.range(20_000).select(*columns)
    clock = ReplayClock([MARKET_OPEN])
    clock.wait_until(as_moment(MARKET_OPEN))
    monkeypatch.setattr(replay, "_ROW_GROUP_BYTES", 2**14)
    stored_bars = replay.store_bars(bars_df.union(bars_df), clock)
    opened_paths = []
    original_open = ArrowLocation.open
    monkeypatch.setattr(
        ArrowLocation,
        "open",
        lambda file: opened_paths.append(file.path) or original_open(file),
    )

    expected = {
        symbol: list(range(index, 30 * len(symbols), len(symbols)))
        for index, symbol in enumerate(symbols)
    }
    expected["S150"] += range(30 * len(symbols), 20_000)
    assert {
        symbol: stored_bars.after(symbol, None)["volume"].to_pylist()
        for symbol in symbols
    } == expected
    num_row_groups = sum(
        pq.read_metadata(path.removeprefix("file:")).num_row_groups
        for path in set(opened_paths)
    )
    assert (
        len(set(opened_paths)) < num_row_groups
        and len(opened_paths) <= len(set(opened_paths)) + num_row_groups
    )
    assert {
        symbol: stored_bars.after(symbol, None)["volume"].to_pylist()
        for symbol in reversed(symbols)
    } == expected
    assert [
        len(stored_bars.after(symbol, None)) for symbol in ("A", "S1000", "\U0010ffff")
    ] == [0, 0, 0]


def test_symbols_are_range_partitioned_across_workers(spark, topic, tmp_path):
    symbols = [f"S{i:02d}" for i in range(60)]
    collect_new_bars(
        make_symbols_df(spark, *symbols),
        lambda *_: None,
        topic,
        str(tmp_path / "progress"),
        cycles=1,
        workers=3,
    )
    partitions = [
        pq.read_table(file)["symbol"].to_pylist()
        for file in tmp_path.glob("progress/requests-*/*.parquet")
    ]
    assert (
        len(partitions) == 3
        and [symbol for partition in sorted(partitions) for symbol in partition]
        == symbols
    )
