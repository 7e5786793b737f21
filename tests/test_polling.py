"""Test fetching and publishing, using a fake provider, simulated failures and placeholder Kafka addresses."""

import gzip
import json
import math
import time
from itertools import pairwise
from unittest.mock import patch

import pandas as pd
import pytest

from tests.comparing import assert_same_rows, at
from tests.invented import make_df
from tickloom import schemas
from tickloom.cli import main
from tickloom.plans import pacing, polling
from tickloom.sources.provider import fetch_symbol, fetch_bars, with_timeout
from tickloom.sources.topic import (
    Flush,
    KafkaTopic,
    MessageFolder,
    kafka_to_topic_records,
    open_topic,
)
from tickloom.sources.versioned import read_table


@pytest.fixture
def provider(tmp_path):
    """Return a fake provider that serves a pandas DataFrame indexed by local time and logs each request to a file."""
    request_log = tmp_path / "requests"

    def fetch_history(symbol: str) -> pd.DataFrame | None:
        with open(request_log, "a") as log_file:
            log_file.write(f"{symbol}\n")
        if symbol == "DOWN":
            raise TimeoutError("no answer")
        volumes = [5.9, math.nan if symbol == "UNFINISHED" else 7.9]
        times = pd.date_range(
            "2024-03-11 09:30", periods=2, freq="min", tz="America/New_York"
        )
        bars = pd.DataFrame(
            {
                "Open": 1,
                "High": 3.0,
                "Low": math.nan,
                "Close": [2.0, 2.5],
                "Volume": volumes,
            },
            times,
        )
        return {
            "NONE": None,
            "EMPTY": bars[:0],
            "GARBLED": bars.assign(Close="n/a"),
        }.get(symbol, bars)

    return fetch_history


def test_fetch_reports_failures_and_requests_each_symbol_once(
    spark, provider, tmp_path
):
    symbols = ["AAA", "AAA", "DOWN", "NONE", "EMPTY", "GARBLED"]
    symbols_df = make_df(spark, [(symbol,) for symbol in symbols], "symbol string")
    for max_requests in (2, 4):
        assert (
            fetch_bars(symbols_df, provider, max_requests).rdd.getNumPartitions()
            == max_requests
        )

    responses_df = polling.fetch_and_store_responses(
        symbols_df, provider, str(tmp_path / "out")
    )
    assert_same_rows(
        responses_df.where("status = 'ok'").drop("status", "error"),
        [
            ("AAA", at("2024-03-11 13:30"), 1.0, 3.0, math.nan, 2.0, 5),
            ("AAA", at("2024-03-11 13:31"), 1.0, 3.0, math.nan, 2.5, 7),
        ],
    )
    failures = {
        row.symbol: row[1:]
        for row in read_table(spark, str(tmp_path / "out/failures")).collect()
    }
    assert failures.pop("GARBLED")[0] == "error"
    assert failures == {
        "DOWN": ("error", "TimeoutError: no answer"),
        "NONE": ("empty", None),
        "EMPTY": ("empty", None),
    }
    assert sorted((tmp_path / "requests").read_text().split()) == sorted(set(symbols))


def test_snapshot_publishes_latest_bar_per_line_as_gzip_json(spark, provider, tmp_path):
    (tmp_path / "list.txt").write_text("AAA\nDOWN\n\nEMPTY\nUNFINISHED\n AAA\n")
    topic = MessageFolder(spark, str(tmp_path / "topic"))
    skipped_path = str(tmp_path / "skipped")
    report = polling.snapshot_quotes(
        [str(tmp_path / "list.txt")], provider, topic, skipped_path
    )

    assert report == polling.SnapshotReport(
        symbols_loaded=5, messages_sent=2, without_data=1, failed=2
    )
    lines = [
        line
        for file in (tmp_path / "topic").glob("*/part-*.gz")
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    message = {
        "symbol": "AAA",
        "timestamp": "2024-03-11 09:31:00-04:00",
        "open": 1,
        "high": 3,
        "low": "NaN",
        "close": 2.5,
    }
    assert list(map(json.loads, lines)) == [message | {"volume": 7}] * 2
    outcomes_df = read_table(spark, skipped_path).select("symbol", "outcome")
    assert_same_rows(
        outcomes_df,
        [("DOWN", "failed"), ("EMPTY", "no_data"), ("UNFINISHED", "failed")],
    )


def test_publish_history_is_idempotent_and_counts_bars_without_volume(spark, tmp_path):
    bars = [
        (symbol, at("2024-03-08 14:30"), 1.0, 1.0, 1.0, None, volume)
        for symbol, volume in (("A", 1), ("B", None))
    ]
    topic = MessageFolder(spark, str(tmp_path))
    for _ in range(2):
        assert (
            polling.publish_bar_history(make_df(spark, bars * 3, schemas.BARS), topic)
            == 1
        )
    assert_same_rows(
        topic.read_quotes(),
        [("A", "2024-03-08 09:30:00-05:00", 1.0, 1.0, 1.0, None, 1)],
    )


def test_kafka_url_and_flush_policy_map_to_connector_options(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/quotes")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "quotes")
    assert {
        "topic": "quotes",
        "kafka.compression.type": "gzip",
    }.items() <= topic.writer_options().items()
    streaming_options = {
        "startingOffsets": "earliest",
        "minOffsetsPerTrigger": "100",
        "maxTriggerDelay": "10s",
    }
    assert streaming_options.items() <= topic.reader_options(Flush()).items()
    assert "minOffsetsPerTrigger" not in topic.reader_options(None)
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")


def test_kafka_record_ids_are_unique_across_partitions(spark):
    rows = [(partition, 5, at("2024-03-11"), b"{}") for partition in (0, 1)]
    records_df = kafka_to_topic_records(
        make_df(
            spark,
            rows,
            "partition int, offset bigint, timestamp timestamp, value binary",
        )
    )
    assert_same_rows(
        records_df, [(5, at("2024-03-11"), b"{}"), (2**48 + 5, at("2024-03-11"), b"{}")]
    )


def test_client_config_is_loaded_from_file_and_environment(
    spark, tmp_path, monkeypatch
):
    (config_path := tmp_path / "clients.ini").write_text(
        "[common]\nbootstrap_servers=one:9092 ; made up\napi_version=1.0\nsecurity.protocol=SSL\n"
        "[producer]\nacks=all\n[consumer]\ngroup_id=loaders\nauto_offset_reset=latest\nenable_auto_commit=true\n"
    )
    monkeypatch.setenv("TICKLOOM_KAFKA_SECURITY_PROTOCOL", "SASL_SSL")
    topic = open_topic(spark, "kafka:///quotes", str(config_path))
    common_options = {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.security.protocol": "SASL_SSL",
    }
    assert topic.clients.consumer == common_options | {
        "kafka.group.id": "loaders",
        "startingOffsets": "latest",
    }
    assert topic.clients.consumer.items() <= topic.reader_options(None).items()
    assert (
        common_options | {"kafka.acks": "all", "kafka.retries": "3"}
    ).items() <= topic.writer_options().items()
    assert "SASL" not in repr(topic)


def test_poller_follows_schedule_and_reports_failures(
    spark, provider, tmp_path, own_signals
):
    (tmp_path / "tickers.txt").write_text("A\n\nDOWN\nNONE\n UNFINISHED\n")
    options = (
        f"--tickers={tmp_path}/tickers.txt",
        f"--topic={tmp_path}/topic",
        f"--skipped={tmp_path}/skipped",
    )
    with patch("pkgutil.resolve_name", return_value=provider):
        main(
            [
                "paced-polling",
                *options,
                "--provider=any:one",
                "--replay=2024-03-11T14:00",
                "--run-seconds=120",
            ]
        )
    expected = [
        (line_id, cycle + 1, at(f"2024-03-11 14:0{cycle}:0{second}"), status)
        for cycle in range(3)
        for line_id, second, status in [
            (3, 1, "failed"),
            (4, 2, "no_data"),
            (5, 3, "failed"),
        ]
    ]
    skipped_df = read_table(spark, f"{tmp_path}/skipped")
    assert_same_rows(
        skipped_df.select("line_id", "cycle_no", "asked_at", "status"), expected
    )
    published_df = (
        MessageFolder(spark, f"{tmp_path}/topic")
        .read_quotes()
        .select("symbol", "record_time", "volume")
    )
    assert_same_rows(published_df, [("A", "2024-03-11 09:31:00-04:00", 7)] * 3)


def test_overdue_requests_are_still_rate_limited_in_real_time(spark, tmp_path):
    lines_df = spark.range(4).selectExpr(
        "id AS line_id", "'list' AS list_name", "'A' AS symbol"
    )
    topic = MessageFolder(spark, str(tmp_path))
    config = pacing.Pace(interval=0.05, run_limit=0)
    requests_df = pacing.paced_polling(
        lines_df.repartition(4), lambda symbol: None, topic, pace=config
    )
    times = sorted(row.asked_at.timestamp() for row in requests_df.collect())
    assert len(times) == 4 and all(
        later - earlier > 0.0499 for earlier, later in pairwise(times)
    )


@pytest.mark.parametrize("workers", [None, 12])
def test_each_cycle_polls_all_lists_and_publishes_before_the_next_with_more_lists_than_cores(
    spark, tmp_path, workers
):
    def count_published(symbol: str) -> list[dict]:
        published = sum(
            gzip.decompress(path.read_bytes()).count(b"\n")
            for path in tmp_path.glob("batch=*/part-*.gz")
        )
        return [
            {
                "bar_time": "2024-03-11",
                **dict.fromkeys(("open", "high", "low", "close")),
                "volume": published,
            }
        ]

    lines_df = spark.range(48).selectExpr(
        "id AS line_id", "string(id % 24) AS list_name", "'A' AS symbol"
    )
    topic = MessageFolder(spark, str(tmp_path))
    config = pacing.Pace(interval=0.05, cycle=0.2, run_limit=0.6)
    requests_df = pacing.paced_polling(
        lines_df, count_published, topic, pace=config, workers=workers
    )
    expected = [
        (line_id, cycle + 1, 48 * cycle) for line_id in range(48) for cycle in range(4)
    ]
    assert_same_rows(requests_df.select("line_id", "cycle_no", "volume"), expected)
    assert topic.count() == len(expected)


def test_long_list_is_published_in_batches_without_blocking_short_list(
    spark, provider, tmp_path
):
    lines_df = spark.range(6).selectExpr(
        "id AS line_id", "if(id < 5, 'long', 'short') AS list_name", "'A' AS symbol"
    )
    topic = MessageFolder(spark, str(tmp_path))
    config = pacing.Pace(interval=0.1, cycle=0.2, run_limit=0.5)
    requests_df = pacing.paced_polling(lines_df, provider, topic, pace=config)
    assert [topic.read_lines(label).count() for label in topic.labels()] == [
        2 + 1,
        2 + 1,
        1 + 1,
        3,
        2,
    ]
    requests = (
        requests_df.where("list_name = 'long'").orderBy("cycle_no", "line_id").collect()
    )
    assert all(
        (later.asked_at - earlier.asked_at).total_seconds() >= 0.1
        for earlier, later in pairwise(requests)
    )


def test_poller_makes_no_requests_without_symbols(spark, provider, tmp_path):
    lines_df = make_df(spark, [], "line_id bigint, list_name string, symbol string")
    assert pacing.paced_polling(
        lines_df, provider, MessageFolder(spark, str(tmp_path))
    ).isEmpty()


def test_requests_in_one_task_are_concurrent_across_lists_and_sequential_within_a_list(
    spark, tmp_path
):
    (barrier_dir := tmp_path / "arrivals").mkdir()

    def fetch_after_barrier(symbol: str) -> list[dict]:
        (barrier_dir / symbol).touch()
        while len(list(barrier_dir.glob(f"{symbol[0]}-*"))) < 6:
            time.sleep(0.01)
        time.sleep(0.2)
        return [
            {
                "bar_time": "2024-03-11",
                **dict.fromkeys(("open", "high", "low", "close")),
                "volume": symbol[2:],
            }
        ]

    columns = (
        "id AS line_id",
        "string(id % 6) AS list_name",
        "concat(id DIV 6, '-', id) AS symbol",
    )
    lines_df = spark.range(18).selectExpr(*columns)
    provider = with_timeout(fetch_after_barrier, 3)
    topic = MessageFolder(spark, str(tmp_path / "topic"))
    config = pacing.Pace(interval=0.05, run_limit=0)
    requests = (
        pacing.paced_polling(lines_df, provider, topic, pace=config, workers=1)
        .orderBy("line_id")
        .collect()
    )
    assert [(row.status, row.volume) for row in requests] == [
        ("sent", line_id) for line_id in range(18)
    ]
    assert all(
        (requests[i + 6].asked_at - requests[i].asked_at).total_seconds() >= 0.2
        for i in range(12)
    )


def test_timeout_propagates_results_and_errors_and_applies_to_generators(provider):
    def lazy_provider(symbol: str):
        yield time.sleep(60)

    for symbol in ("AAA", "DOWN", "NONE", "GARBLED"):
        assert str(fetch_symbol(with_timeout(provider), symbol).to_pylist()) == str(
            fetch_symbol(provider, symbol).to_pylist()
        )
    assert fetch_symbol(with_timeout(lazy_provider, 0.1), "A")["error"].to_pylist() == [
        "TimeoutError: no answer within 0.1 seconds"
    ]


def test_timed_out_request_is_reported_and_polling_continues(
    spark, provider, tmp_path, own_signals
):
    (tmp_path / "tickers.txt").write_text("HANGS\nA\n")
    options = (
        f"--tickers={tmp_path}/tickers.txt",
        f"--topic={tmp_path}/topic",
        f"--skipped={tmp_path}/skipped",
    )
    with patch(
        "pkgutil.resolve_name",
        return_value=lambda symbol: (
            time.sleep(600) if symbol == "HANGS" else provider(symbol)
        ),
    ):
        main(
            [
                "paced-polling",
                *options,
                "--provider=any:one",
                "--run-seconds=0",
                "--timeout-seconds=2",
            ]
        )
    skipped_df = read_table(spark, f"{tmp_path}/skipped").select(
        "symbol", "status", "error"
    )
    assert_same_rows(
        skipped_df, [("HANGS", "failed", "TimeoutError: no answer within 2 seconds")]
    )
    assert_same_rows(
        MessageFolder(spark, f"{tmp_path}/topic").read_quotes().select("symbol"),
        [("A",)],
    )
