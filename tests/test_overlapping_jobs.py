"""Test jobs whose raw table is compacted or archived while they run. All rows and messages are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import invented
from tests.comparing import assert_same_rows, at, collect_rows
from tests.invented import make_df
from tests.test_live_table import ingest_days
from tickloom import schemas
from tickloom.cli import main
from tickloom.operators.indicators import quote_indicators
from tickloom.plans import archiving, upkeep
from tickloom.plans.incremental import IndicatorStore, refresh_indicators
from tickloom.sources.appends import ParquetTable
from tickloom.sources.datasets import load
from tickloom.sources.following import Flush
from tickloom.sources.tables import (
    retry_on_rewrite,
    open_processed_table,
    open_raw_table,
)
from tickloom.sources.topic import MessageFolder
from tickloom.streaming import ingest

MESSAGE_TEMPLATE = '{"symbol": "A", "timestamp": "2024-03-04", "open": 1, "high": 1, "low": 1, "close": 1, "volume": %d}'


@pytest.fixture
def live(spark, tmp_path):
    return open_raw_table(spark, str(tmp_path / "live"))


@pytest.fixture
def archive(spark, tmp_path):
    return open_raw_table(spark, str(tmp_path / "archive"))


@pytest.fixture
def around_next_listing(monkeypatch):
    """Return a function that installs one-shot hooks to run just before or after the next reader lists its files."""

    def install_hooks(before=lambda: None, after=lambda: None):
        original_read_paths = ParquetTable.read_paths

        def read_paths_with_hooks(table, paths):
            monkeypatch.setattr(ParquetTable, "read_paths", original_read_paths)
            before()
            df = original_read_paths(table, paths)
            after()
            return df

        monkeypatch.setattr(ParquetTable, "read_paths", read_paths_with_hooks)

    return install_hooks


@pytest.fixture
def lenient_session(spark):
    spark.conf.set("spark.sql.files.ignoreMissingFiles", "true")
    yield
    spark.conf.unset("spark.sql.files.ignoreMissingFiles")


def collect_indicators(spark, rows: list[tuple]) -> list[tuple]:
    return collect_rows(quote_indicators(make_df(spark, rows, schemas.RAW)))


def test_compute_indicators_appends_one_complete_run_during_concurrent_compaction(
    spark, live, tmp_path, around_next_listing, lenient_session
):
    rows = ingest_days(live, 4, 5, 6)
    processed = open_processed_table(spark, str(tmp_path / "processed"))
    around_next_listing(after=lambda: archiving.fold_flushes(live))
    main(["compute-indicators", f"--raw={live.path}", f"--processed={processed.path}"])
    assert len(live.labels()) == len(processed.labels()) == 1
    assert_same_rows(
        processed.read().drop("processed_at"), collect_indicators(spark, rows)
    )


def test_refresh_includes_concurrently_archived_rows(
    spark, live, archive, tmp_path, around_next_listing
):
    initial_rows = ingest_days(live, 4)
    store_path = str(tmp_path / "store")
    refresh_indicators(live, store_path)
    new_rows = ingest_days(live, 5, 6, 7)
    around_next_listing(
        after=lambda: archiving.archive_raw_history(live, archive, at("2024-03-07"))
    )
    assert refresh_indicators(live, store_path) == len(new_rows) > live.read().count()
    assert_same_rows(
        IndicatorStore(spark, store_path).read(),
        collect_indicators(spark, initial_rows + new_rows),
    )


def test_initial_refresh_restarts_from_live_table_after_archiving(
    live, archive, tmp_path, around_next_listing
):
    ingest_days(live, 4, 5, 6)
    around_next_listing(
        after=lambda: archiving.archive_raw_history(live, archive, at("2024-03-06"))
    )
    assert (
        refresh_indicators(live, str(tmp_path / "store"))
        == live.read().count()
        == 2 * (25 + 19)
    )


def test_history_includes_archive_created_during_file_listing(
    live, archive, around_next_listing
):
    rows = ingest_days(live, 4, 5, 6)
    around_next_listing(
        before=lambda: archiving.archive_raw_history(live, archive, at("2024-03-06"))
    )
    assert_same_rows(live.history(*schemas.RAW_COLUMNS), rows)


def test_backfill_is_idempotent_during_concurrent_archiving(
    spark, live, archive, tmp_path, around_next_listing
):
    data_dir = invented.write(invented.market(days=4), tmp_path / "data")
    live.append_once(load(spark, data_dir, "raw_stock_data"), "copy")
    bars_df = load(spark, data_dir, "provider_bars")
    assert not upkeep.backfill_missing_bars(bars_df, live).isEmpty()
    around_next_listing(
        after=lambda: archiving.archive_raw_history(live, archive, at("2024-04-01"))
    )
    assert (
        upkeep.backfill_missing_bars(bars_df, live).isEmpty()
        and not archive.read().isEmpty()
    )


def test_archiving_discards_staged_output_and_retries_after_concurrent_compaction(
    live, archive, monkeypatch
):
    rows = ingest_days(live, 4, 5, 6)
    original_require_equal = archiving.require_equal

    def validate_then_compact(*args):
        original_require_equal(*args)
        monkeypatch.setattr(archiving, "require_equal", original_require_equal)
        assert archiving.fold_flushes(live) == 3

    monkeypatch.setattr(archiving, "require_equal", validate_then_compact)
    assert archiving.archive_raw_history(live, archive, at("2024-03-06")) == 2 * (
        50 - 19
    )
    assert_same_rows(live.read().union(archive.read()), rows)
    assert not archive.pieces.home.names("_draft")


@pytest.mark.parametrize(("is_rewritten", "calls"), [(False, 1), (True, 2)])
def test_retry_raises_without_rewrite_or_when_retries_are_exhausted(
    live, is_rewritten, calls
):
    attempt_days = []

    def failing_job():
        attempt_days.append(5 + len(attempt_days))
        if is_rewritten:
            ingest_days(live, attempt_days[-1], attempt_days[-1] + 10)
            archiving.fold_flushes(live)
        live.read().selectExpr("raise_error('broken job')").collect()

    ingest_days(live, 3, 4)
    archiving.fold_flushes(live)
    with pytest.raises((PySparkException, Py4JJavaError), match="broken job"):
        retry_on_rewrite(live, failing_job, restarts=1)
    assert len(attempt_days) == calls


def test_flush_count_for_compaction_persists_across_restarts(live):
    ingest_days(live, 4, 5)
    archiving.make_compaction_callback(live, 3)()
    assert len(live.labels()) == 2
    ingest_days(live, 6)
    archiving.make_compaction_callback(live, 3)()
    assert len(live.labels()) == 1
    with pytest.raises(ValueError, match="at least two"):
        archiving.make_compaction_callback(live, 1)


def test_running_loader_compacts_both_tables_and_ingests_exactly_once(
    spark, live, tmp_path
):
    (topic_dir := tmp_path / "topic").mkdir()
    topic = MessageFolder(spark, str(topic_dir))
    stop = Event()
    rejects = ParquetTable(spark, str(tmp_path / "rejects"), schemas.REJECTS)
    num_sent, deadline = 0, time.monotonic() + 180
    with ThreadPoolExecutor(1) as pool:
        loader = pool.submit(
            ingest.run_loader,
            topic,
            live,
            rejects,
            str(tmp_path / "progress"),
            stop,
            Flush(1, 1),
            3,
        )
        try:
            while not (
                live.pieces.last_rewrite()
                and rejects.pieces.last_rewrite()
                or loader.done()
            ):
                assert time.monotonic() < deadline
                (topic_dir / "_next").write_text(
                    f"{MESSAGE_TEMPLATE % num_sent}\nbroken\n"
                )
                (topic_dir / "_next").rename(topic_dir / f"{num_sent}.json")
                num_sent += 1
                time.sleep(0.5)
        finally:
            stop.set()
        loader.result()
    assert_same_rows(live.select("volume"), [(i,) for i in range(num_sent)])
    assert rejects.read().count() == num_sent
