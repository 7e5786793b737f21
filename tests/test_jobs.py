"""Tests for the output, return values and idempotency of the batch jobs."""

import math
import time
from contextlib import nullcontext
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force, invented
from tests.comparing import assert_matches_sql, assert_same_rows, at, collect_rows
from tests.invented import make_df, make_raw_row
from tickloom import schemas
from tickloom.cli import main
from tickloom.operators.indicators import quote_indicators
from tickloom.operators.sketches import estimate_distinct_bars_between
from tickloom.operators.trades import build_ohlcv_bars
from tickloom.operators.universe import parse_listed_symbols
from tickloom.plans import archiving, chain, incremental, upkeep
from tickloom.queries.messages import POLL_TO_INDICATORS_SQL
from tickloom.sources import versioned
from tickloom.sources.datasets import load
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import (
    open_processed_table,
    open_raw_table,
    read_latest_run,
    list_run_times,
)
from tickloom.sources.versioned import VersionedTable, read_table

MARKET = invented.market(days=4)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return invented.write(MARKET, tmp_path_factory.mktemp("market"))


@pytest.fixture
def raw(spark, data_dir):
    return load(spark, data_dir, "raw_stock_data")


@pytest.fixture
def raw_copy(spark, raw, tmp_path):
    table = open_raw_table(spark, str(tmp_path / "raw"))
    table.append_once(raw, "copy")
    return table


def test_refresh_rewrites_only_days_and_bucket_affected_by_late_row(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    time_slots = [(day, minute) for day in range(1, 10) for minute in range(10)]
    initial_rows = [
        make_raw_row(symbol, minute, day + minute / 7, day=day)
        for symbol in "ABCDEFGH"
        for day, minute in time_slots
    ]
    late_row = make_raw_row("A", 9, 99.0, landed=1, day=4)
    assert (
        incremental.refresh_indicators(make_df(spark, initial_rows, schemas.RAW), path)
        == 720
    )
    table_before = incremental.IndicatorStore(spark, path).table

    full_df = make_df(spark, [*initial_rows, late_row], schemas.RAW)
    materialized_dfs = []
    monkeypatch.setattr(
        incremental,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    monkeypatch.setattr(incremental, "scratch_scope", nullcontext)
    assert incremental.refresh_indicators(full_df, path) == 1
    assert {row.symbol for df in materialized_dfs for row in df.collect()} == {"A"}
    store = incremental.IndicatorStore(spark, path)
    rewritten = [
        name
        for name in table_before.partitions
        if table_before.folders([name]) != store.table.folders([name])
    ]
    assert [name[:10] for name in rewritten] == [
        "2024-03-04",
        "2024-03-05",
        "2024-03-06",
    ]
    assert len(table_before.partitions) == 2 * 9
    assert_same_rows(store.read(), collect_rows(quote_indicators(full_df)), tolerance=0)

    assert incremental.refresh_indicators(full_df, path) == 0
    assert incremental.IndicatorStore(spark, path).table.version == store.table.version


def test_appending_on_time_rows_reads_only_state_partitions(
    spark, tmp_path, monkeypatch, tight_limits
):
    store = incremental.IndicatorStore(spark, str(tmp_path))
    ingested_rows = []

    def add_and_verify(rows: list[tuple]) -> set[str]:
        """Add rows, check the store against a full recompute, and return the partitions read."""
        folders_read = []
        read_folders = VersionedTable._read_folders
        with monkeypatch.context() as patch:
            patch.setattr(
                VersionedTable,
                "_read_folders",
                lambda table, folders: folders_read.extend(folders)
                or read_folders(table, folders),
            )
            store.add(make_df(spark, rows, schemas.RAW), {})
        ingested_rows.extend(rows)
        assert_same_rows(
            store.read(),
            collect_rows(quote_indicators(make_df(spark, ingested_rows, schemas.RAW))),
            tolerance=0,
        )
        return {folder.rpartition("=")[2] for folder in folders_read}

    def make_quotes(symbols, minutes) -> list[tuple]:
        return [
            make_raw_row(symbol, minute, 1 + minute % 11 / 7, landed=minute)
            for symbol in symbols
            for minute in minutes
        ]

    add_and_verify(
        make_quotes(["A", "B", None], range(25))
        + make_quotes(["THIN"], range(3))
        + make_quotes(["BUSY"], range(300))
    )
    files = set(store.read().inputFiles())
    on_time_rows = make_quotes(["A", None, "THIN", "NEW"], range(24, 28)) + make_quotes(
        ["BUSY"], range(300, 600)
    )
    assert add_and_verify(on_time_rows) <= {"state_0", "state_1"} and files < set(
        store.read().inputFiles()
    )

    add_and_verify(
        make_quotes("B", range(25, 30))
        + make_quotes(["A", None], [20, 40])
        + [make_raw_row("THIN", None, math.nan)]
    )
    files = set(store.read().inputFiles())
    assert add_and_verify(make_quotes(["A", "B", None, "THIN"], [41])) <= {
        "state_0",
        "state_1",
    }
    assert files < set(store.read().inputFiles())

    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    add_and_verify(make_quotes("A", [39]) + make_quotes(["B", None], [42]))
    assert max(len(store.table.folders([name])) for name in store.table.partitions) <= 2


def test_each_batch_is_counted_once_in_a_single_pass(spark, tmp_path, monkeypatch):
    first_batch = [
        make_raw_row(symbol, minute, minute / 7, day=day)
        for symbol in "AB"
        for day in (4, 5)
        for minute in range(30)
    ]
    second_batch = [
        make_raw_row(symbol, minute, 2.0, landed=1, day=5)
        for symbol, minute in [("A", 3), ("A", 40), ("B", 40)]
    ]
    store = incremental.IndicatorStore(spark, str(tmp_path))
    grouped_dfs = []
    group_by = type(spark.range(0)).groupBy
    with monkeypatch.context() as patch:
        patch.setattr(
            type(spark.range(0)),
            "groupBy",
            lambda df, *cols: grouped_dfs.append(df) or group_by(df, *cols),
        )
        for batch in (first_batch, second_batch):
            store.add(make_df(spark, batch, schemas.RAW), {})
    assert sum("close_price" in df.columns for df in grouped_dfs) == 2
    assert_same_rows(
        store.read(),
        collect_rows(
            quote_indicators(make_df(spark, first_batch + second_batch, schemas.RAW))
        ),
        tolerance=0,
    )


@pytest.mark.parametrize("is_stopped", [False, True])
def test_late_edge_case_rows_are_recomputed_with_or_without_initial_counts(
    spark, tmp_path, monkeypatch, is_stopped
):
    keys = [
        (symbol, day, minute)
        for symbol in ("A", None)
        for day in (4, 5, 6)
        for minute in (None, *range(12))
    ]
    first_batch = [
        make_raw_row(symbol, minute, day + (minute or 0) / 7, day=day)
        for symbol, day, minute in keys
    ] * 2
    second_batch = [
        make_raw_row("A", None, None, landed=1),
        *[make_raw_row(None, 3, math.nan, landed=1, day=5)] * 2,
    ]
    second_batch.append(make_raw_row("NEW", None, 1.0, landed=1))
    path = str(tmp_path)
    full_df = make_df(spark, first_batch + second_batch, schemas.RAW)
    with monkeypatch.context() as patch, (
        pytest.raises(RuntimeError) if is_stopped else nullcontext()
    ):
        if is_stopped:
            patch.setattr(
                VersionedTable,
                "overwrite",
                Mock(side_effect=RuntimeError("stopped by the test")),
            )
        incremental.refresh_indicators(make_df(spark, first_batch, schemas.RAW), path)

    assert incremental.refresh_indicators(full_df, path) == len(second_batch)
    store = incremental.IndicatorStore(spark, path)
    store.add(make_df(spark, [], schemas.RAW), {})
    assert_same_rows(store.read(), collect_rows(quote_indicators(full_df)), tolerance=0)


def test_refresh_picks_up_flushes_committed_out_of_order(spark, tmp_path):
    raw_table = open_raw_table(spark, str(tmp_path / "raw"))
    path = str(tmp_path / "indicators")
    first_batch = [
        make_raw_row("A", 0, 1.0, landed=50),
        make_raw_row("A", 5, math.nan, landed=100),
    ]
    delayed_batch = [
        make_raw_row("A", 3, 3.0, landed=100),
        make_raw_row("A", 1, 4.0, landed=-90_000),
        first_batch[1],
    ]
    mixed_batch = [
        make_raw_row(None, 2, 5.0, landed=7),
        make_raw_row("A", 9, 6.0, landed=200),
    ]
    for batch_id, rows in enumerate([first_batch, delayed_batch, mixed_batch]):
        raw_table.append_once(make_df(spark, rows, schemas.RAW), str(batch_id))
        assert incremental.refresh_indicators(raw_table.read(), path) == len(rows)
        assert_same_rows(
            incremental.IndicatorStore(spark, path).read(),
            collect_rows(quote_indicators(raw_table.read())),
        )
    assert incremental.refresh_indicators(raw_table.read(), path) == 0


def test_archiving_recovers_from_crashes_and_preserves_indicators_after_cutoff(
    spark, raw, raw_copy, tmp_path, stop_at_each_rename
):
    archive = open_raw_table(spark, str(tmp_path / "archive"))
    cutoff = at("2024-03-12")
    stop_at_each_rename(
        lambda: archiving.archive_raw_history(raw_copy, archive, cutoff)
    )
    assert (
        not archive.read().isEmpty()
        and archiving.archive_raw_history(raw_copy, archive, cutoff) == 0
    )
    assert_same_rows(raw_copy.read().union(archive.read()), MARKET["raw_stock_data"])
    data_files = set(tmp_path.glob("raw/**/part-*")) - set(
        tmp_path.glob("raw/_labels/*/part-*")
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in data_files)
        == raw_copy.read().count()
    )
    actual_df, expected_df = (
        quote_indicators(df).where(F.col("event_time") >= cutoff)
        for df in (raw_copy.read(), raw)
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_upsert_bars_is_idempotent(spark, raw, tmp_path):
    incremental.upsert_bars(raw, str(tmp_path))
    expected = collect_rows(read_table(spark, str(tmp_path)))
    incremental.upsert_bars(raw.where(F.col("symbol") == "BUSY"), str(tmp_path))
    assert_same_rows(read_table(spark, str(tmp_path)), expected)


def test_lost_messages_are_recovered_exactly_once(spark, data_dir, raw_copy):
    ingested_keys = {repr(row[:7]) for row in MARKET["raw_stock_data"]}
    valid_rows = brute_force.valid_messages(MARKET["quote_messages"])
    lost_messages = {
        repr(row[2:]): (row[0], *row[2:])
        for row in reversed(valid_rows)
        if repr(row[2:]) not in ingested_keys
    }
    records_df = load(spark, data_dir, "quote_messages")
    assert lost_messages
    assert_same_rows(
        upkeep.recover_lost_messages(records_df, raw_copy), lost_messages.values()
    )
    assert upkeep.recover_lost_messages(records_df, raw_copy).isEmpty()
    assert raw_copy.read().count() == len(MARKET["raw_stock_data"]) + len(lost_messages)


def test_backfill_preserves_existing_rows_and_is_idempotent(
    spark, data_dir, raw, raw_copy
):
    bars_df = load(spark, data_dir, "provider_bars")
    added_df = upkeep.backfill_missing_bars(bars_df, raw_copy)
    assert (
        not added_df.isEmpty()
        and upkeep.backfill_missing_bars(bars_df, raw_copy).isEmpty()
    )
    assert_same_rows(
        raw_copy.read().exceptAll(raw).drop("ingest_at"),
        collect_rows(added_df.drop("bar_time")),
    )
    assert raw.exceptAll(raw_copy.read()).isEmpty()


def test_compaction_writes_one_file_per_day_and_replaces_previous_output(
    spark, raw, tmp_path, capsys
):
    for _ in range(2):
        compacted_df = upkeep.compact_raw_table(raw, str(tmp_path))
    assert_same_rows(compacted_df, MARKET["raw_stock_data"])
    partitions = [folder.name for folder in (tmp_path / "current").glob("date=*")]
    assert {"date=2024-03-12", "date=none"} <= set(partitions) and len(
        compacted_df.inputFiles()
    ) == len(partitions)
    assert pq.read_table(tmp_path).num_rows == len(MARKET["raw_stock_data"])
    main(["unused-folders", f"--table={tmp_path}"])
    assert (
        capsys.readouterr().out.split()
        == [str(folder) for folder in tmp_path.glob("_replaced/*")]
        != []
    )


def test_stored_sketches_estimate_distinct_bars_for_date_range(spark, raw, tmp_path):
    is_early = F.col("ingest_at") < at("2024-03-11")
    for batch_df in (raw.where(is_early), raw.where(~is_early), raw.where(is_early)):
        sketches_df = upkeep.store_bar_sketches(batch_df, str(tmp_path))
    start_date = date(2024, 3, 10)
    end_date = date(2024, 3, 13)
    bar_keys = {
        row[:2]
        for row in MARKET["raw_stock_data"]
        if None not in row[:2] and start_date <= row[7].date() <= end_date
    }
    assert estimate_distinct_bars_between(sketches_df, start_date, end_date) == len(
        bar_keys
    )
    assert sketches_df.agg(F.sum("row_count")).first()[0] == len(
        MARKET["raw_stock_data"]
    )


def test_bar_interval_is_configurable(spark):
    trades = [(n, "A", at(f"2024-03-11 14:0{n}"), 10.0 + n, 1) for n in range(7)]
    assert_same_rows(
        build_ohlcv_bars(make_df(spark, trades, schemas.TRADES), bar_seconds=300),
        [
            ("A", at("2024-03-11 14:00"), 10.0, 14.0, 10.0, 14.0, 5, 5),
            ("A", at("2024-03-11 14:05"), 15.0, 16.0, 15.0, 16.0, 2, 2),
        ],
    )


def test_pipeline_resumes_after_failure_and_processes_new_days(
    spark, data_dir, tmp_path, monkeypatch
):
    symbols_df = parse_listed_symbols(load(spark, data_dir, "symbol_lines"))
    bars_df = load(spark, data_dir, "provider_bars")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(chain, "compute_indicators", lambda *_: 1 / 0)
        chain.run_quote_pipeline(
            symbols_df,
            bars_df.where(F.col("bar_time") < at("2024-03-11 05:00")),
            str(tmp_path),
        )

    reports = {
        chain.run_quote_pipeline(symbols_df, bars_df, str(tmp_path)) for _ in range(2)
    }
    processed_table = open_processed_table(spark, str(tmp_path / "processed"))
    assert len(reports) == len(list_run_times(processed_table)) == 1
    assert reports.pop().rejected == 4
    assert_matches_sql(
        read_latest_run(processed_table).drop("processed_at"),
        POLL_TO_INDICATORS_SQL,
        data_dir,
    )


def test_cli_runs_end_to_end_from_listing_pages_to_indicators(
    spark, sample_dir, tmp_path, own_signals
):
    def run_job(job: str, *flags: str, **paths: object) -> None:
        main(
            [
                job,
                *flags,
                *(f"--{name}={tmp_path / str(path)}" for name, path in paths.items()),
            ]
        )

    run_job(
        "build-universe", pages=Path(sample_dir, "listing_pages.parquet"), lists="lists"
    )
    run_job(
        "snapshot-quotes",
        lists="lists",
        bars=Path(sample_dir, "provider_bars.parquet"),
        topic="topic",
    )
    run_job(
        "ingest-quotes",
        "--once",
        topic="topic",
        raw="raw",
        rejects="rejects",
        progress="progress",
    )
    run_job("recover-lost-messages", topic="topic", raw="raw")
    run_job("compute-indicators", raw="raw", processed="processed")
    run_job("refresh-indicators", raw="raw", output="refreshed")
    run_job("stream-indicators", raw="raw", output="streamed")
    run_job("query", "latest_bar", data=sample_dir, output="latest")

    latest_df = spark.read.parquet(str(tmp_path / "latest")).select(
        "symbol", "bar_time", "volume"
    )
    processed_df = spark.read.parquet(str(tmp_path / "processed")).select(
        "symbol", "event_time", "volume"
    )
    assert processed_df.count() == spark.read.text(str(tmp_path / "topic")).count() > 0
    assert processed_df.subtract(latest_df).isEmpty()
    for output in ("refreshed", "streamed"):
        stored_df = incremental.IndicatorStore(spark, str(tmp_path / output)).read()
        assert_same_rows(
            stored_df.select(*processed_df.columns), collect_rows(processed_df)
        )
