"""Tests for compacting and archiving the raw table while it is written, read and streamed. All data is synthetic."""

import gzip
import time
from threading import Event, Thread

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import invented
from tests.comparing import assert_same_rows, at, collect_rows
from tests.invented import to_arrow_table, make_df, make_raw_row
from tickloom import schemas
from tickloom.cli import main
from tickloom.operators.indicators import quote_indicators
from tickloom.plans import archiving, upkeep
from tickloom.plans.incremental import IndicatorStore, refresh_indicators
from tickloom.sources import following
from tickloom.sources.appends import ParquetTable
from tickloom.sources.datasets import load
from tickloom.sources.files import ArrowLocation, Location
from tickloom.sources.following import Flush, AppendStreamReader
from tickloom.sources.tables import open_raw_table
from tickloom.sources.topic import MessageFolder, publish_quotes
from tickloom.streaming import ingest
from tickloom.streaming.quotes import stream_indicators


def make_daily_quotes(day: int) -> list[tuple]:
    return [
        make_raw_row(symbol, minute, day + minute / 7, landed=day, day=day)
        for symbol in "AB"
        for minute in range(25)
    ]


@pytest.fixture
def live(spark, tmp_path):
    return open_raw_table(spark, str(tmp_path / "live table"))


@pytest.fixture
def archive(spark, tmp_path):
    return open_raw_table(spark, str(tmp_path / "archive"))


def ingest_days(table, *days: int) -> list[tuple]:
    for day in days:
        table.append_once(
            make_df(table.spark, make_daily_quotes(day), schemas.RAW), f"day {day}"
        )
    return [row for day in days for row in make_daily_quotes(day)]


def make_reader(
    folder, schema: str, read_fn, flush_policy: Flush | None = None
) -> AppendStreamReader:
    return AppendStreamReader(
        ArrowLocation(f"file:{folder}"),
        to_arrow_schema(StructType.fromDDL(schema)),
        read_fn,
        flush_policy,
        4,
    )


def read_all(
    reader: AppendStreamReader, start_offset: dict | None = None
) -> tuple[int, list[tuple]]:
    partitions = reader.partitions(
        start_offset or reader.initialOffset(), reader.latestOffset()
    )
    return len(partitions), [
        row
        for partition in partitions
        for batch in reader.read(partition)
        for row in collect_rows(pa.table(batch))
    ]


def test_append_stays_idempotent_after_compaction_and_archiving(
    spark, live, archive, tmp_path
):
    rows = ingest_days(live, 4, 5)
    main(["fold-flushes", f"--raw={live.path}"])
    assert (
        len(live.labels()) == len(live.read().inputFiles()) == 1
        and archiving.fold_flushes(live) == 0
    )
    rows += ingest_days(live, 6, 7)
    assert archiving.archive_raw_history(live, archive, at("2024-03-07")) == 2 * (
        75 - 19
    )
    assert "day 7" in live.labels() and archiving.fold_flushes(live) == 2

    ingest_days(open_raw_table(spark, live.path), 4, 5, 6, 7)
    assert_same_rows(live.read().union(archive.read()), rows)
    assert_same_rows(
        spark.read.parquet(live.path).drop("batch"), collect_rows(live.read())
    )


def test_archiving_is_atomic_for_readers(spark, live, archive, monkeypatch):
    original_rows = sorted(ingest_days(live, 4, 5, 6, 7))
    snapshots = []
    move_to = Location.move_to

    def move_and_read(source, target):
        move_to(source, target)
        snapshots.append(sorted(collect_rows(open_raw_table(spark, live.path).read())))

    monkeypatch.setattr(Location, "move_to", move_and_read)
    archiving.archive_raw_history(live, archive, at("2024-03-07"))
    commit_index = snapshots.index(snapshots[-1])
    assert len(snapshots[-1]) == 2 * (25 + 19) and 0 < commit_index < len(snapshots) - 1
    assert snapshots == [original_rows] * commit_index + snapshots[-1:] * (
        len(snapshots) - commit_index
    )


def test_ingestion_continues_between_interrupted_archive_runs(
    live, archive, stop_at_each_rename
):
    rows = ingest_days(live, 4, 5, 6) + make_daily_quotes(8)
    stop_at_each_rename(
        lambda: (
            archiving.archive_raw_history(live, archive, at("2024-03-06")),
            ingest_days(live, 4, 8),
        )
    )
    assert_same_rows(live.history(*schemas.RAW_COLUMNS), rows)
    assert archive.read().count() == 2 * (50 - 19)


def test_rewrite_preserves_concurrent_flush_and_rejects_conflicting_rewrite(
    live, monkeypatch
):
    rows = ingest_days(live, 4, 5)
    require_equal = archiving.require_equal
    stale_snapshot = live.pieces.snapshot()
    monkeypatch.setattr(
        archiving,
        "require_equal",
        lambda *args: (require_equal(*args), rows.extend(ingest_days(live, 6))),
    )
    assert archiving.fold_flushes(live) == 2
    with pytest.raises(FileExistsError, match="rewritten by someone else"):
        live.pieces.rewrite(
            stale_snapshot, stale_snapshot.names, "rival", live.pieces.home / "_nothing"
        )
    assert_same_rows(live.read(), rows)
    assert_same_rows(
        read_all(make_reader(live.path, schemas.RAW, following.parquet_rows))[1], rows
    )


def test_recovery_and_backfill_do_not_reingest_archived_rows(
    spark, live, archive, tmp_path
):
    data_dir = invented.write(invented.market(days=4), tmp_path / "data")
    live.append_once(load(spark, data_dir, "raw_stock_data"), "copy")
    repair_jobs = [
        (upkeep.recover_lost_messages, "quote_messages"),
        (upkeep.backfill_missing_bars, "provider_bars"),
    ]
    assert not any(
        repair(load(spark, data_dir, dataset), live).isEmpty()
        for repair, dataset in repair_jobs
    )
    assert archiving.archive_raw_history(live, archive, at("2024-04-01")) > 0
    assert all(
        repair(load(spark, data_dir, dataset), live).isEmpty()
        for repair, dataset in repair_jobs
    )


def test_indicator_stream_resumes_after_maintenance_even_if_unread_rows_were_archived(
    spark, live, archive, tmp_path
):
    def run_stream(output_name: str):
        stream_indicators(live.stream(), str(tmp_path / output_name)).awaitTermination()
        return IndicatorStore(spark, str(tmp_path / output_name)).read()

    rows = ingest_days(live, 4, 5)
    run_stream("early")
    rows += ingest_days(live, 6, 7)
    archiving.archive_raw_history(live, archive, at("2024-03-08"))
    rows += ingest_days(live, 8)
    archiving.fold_flushes(live)
    rows += ingest_days(live, 11)
    assert_same_rows(
        run_stream("early"),
        collect_rows(quote_indicators(make_df(spark, rows, schemas.RAW))),
    )
    assert_same_rows(run_stream("new"), collect_rows(quote_indicators(live.read())))


def test_refresh_reads_only_new_batches_even_if_archived(
    spark, live, archive, tmp_path, monkeypatch
):
    rows = ingest_days(live, 4, 5)
    path = str(tmp_path / "indicators")
    assert refresh_indicators(live, path) == 100
    rows += ingest_days(live, 6)
    archiving.archive_raw_history(live, archive, at("2024-03-08"))
    scanned_paths, read_paths = [], live.read_paths
    monkeypatch.setattr(
        live,
        "read_paths",
        lambda paths: scanned_paths.extend(paths) or read_paths(paths),
    )
    assert [refresh_indicators(live, path) for _ in range(2)] == [50, 0]
    assert [scanned_path.rpartition("/")[2] for scanned_path in scanned_paths] == [
        "batch=day 6"
    ]
    assert_same_rows(
        IndicatorStore(spark, path).read(),
        collect_rows(quote_indicators(make_df(spark, rows, schemas.RAW))),
    )
    with pytest.raises(ValueError, match="needs that table"):
        refresh_indicators(live.read(), path)


def test_stream_does_not_reread_external_files_after_compaction(spark, live):
    rows, streamed_rows = make_daily_quotes(4), []
    make_df(spark, rows, schemas.RAW).repartition(2).write.parquet(live.path)
    query = (
        live.stream()
        .writeStream.foreachBatch(
            lambda batch_df, _: streamed_rows.extend(collect_rows(batch_df))
        )
        .start()
    )
    try:
        query.processAllAvailable()
        assert archiving.fold_flushes(live) == 2
        rows += ingest_days(live, 5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(streamed_rows, rows)


def test_stream_fails_when_unread_files_have_expired(live, tmp_path):
    ingest_days(live, 4)
    offset = make_reader(live.path, schemas.RAW, following.parquet_rows).latestOffset()
    ingest_days(live, 5)
    archiving.fold_flushes(live)
    (tmp_path / "live table/_replaced").rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError, match="expired"):
        read_all(make_reader(live.path, schemas.RAW, following.parquet_rows), offset)


def test_external_files_are_read_once_and_large_files_are_split_across_tasks(
    spark, live, tmp_path, monkeypatch
):
    monkeypatch.setattr(following, "MOST_TASK_BYTES", 1000)
    rows = ingest_days(live, 4) + [
        (*row[:2], None, *row[3:]) for row in make_daily_quotes(5)
    ]
    external_table = to_arrow_table(make_daily_quotes(5), schemas.RAW).drop_columns(
        "open_price"
    )
    pq.write_table(
        external_table,
        f"{live.path}/foreign.parquet",
        row_group_size=7,
        use_deprecated_int96_timestamps=True,
    )
    lines = [b"x" * (i % 40) for i in range(500)]
    (topic := MessageFolder(spark, str(tmp_path / "topic"))).pieces.home.make_folder()
    (tmp_path / "topic/plain.json").write_bytes(b"\xef\xbb\xbf" + b"\r\n".join(lines))
    (tmp_path / "topic/packed.gz").write_bytes(gzip.compress(b"\n".join(lines) + b"\n"))
    for append_log in (live.pieces, topic.pieces) * 2:
        append_log.take_in()

    assert_same_rows(
        read_all(make_reader(live.path, schemas.RAW, following.parquet_rows))[1], rows
    )
    num_tasks, records = read_all(
        make_reader(topic.path, schemas.TOPIC_RECORDS, following.line_records)
    )
    assert num_tasks > 10 and sorted(record[2] for record in records) == sorted(
        lines * 2
    )


@pytest.mark.parametrize("pieces", [10, 10_000])
def test_poll_cost_is_independent_of_journal_size(spark, tmp_path, monkeypatch, pieces):
    def write_journal_entry(entry_id: int) -> None:
        (folder := tmp_path / f"_journal/{entry_id // 1000}/{entry_id}").mkdir(
            parents=True
        )
        (folder / "note.json").write_text(
            f'{{"number": {entry_id}, "state": {{"count": {60 * entry_id}}}}}'
        )

    for entry_id in range(1, pieces + 1):
        write_journal_entry(entry_id)
    reader = make_reader(
        tmp_path, schemas.TOPIC_RECORDS, following.line_records, Flush(seconds=3600)
    )
    assert reader.latestOffset() == {"note": pieces, "count": 60 * pieces}
    calls, split = [], ArrowLocation._split
    monkeypatch.setattr(
        ArrowLocation,
        "_split",
        lambda location: calls.append(location) or split(location),
    )
    offsets = []
    for entry_id in (pieces + 1, pieces + 2):
        write_journal_entry(entry_id)
        offsets.append(reader.latestOffset()["note"])
    assert offsets == [pieces, pieces + 2] and len(calls) == 8


def test_single_query_flushes_small_batches_and_external_files_on_timer(
    spark, live, tmp_path
):
    topic = MessageFolder(spark, str(tmp_path / "topic"))
    stop_event = Event()
    rejects_table = ParquetTable(spark, str(tmp_path / "rejects"), schemas.REJECTS)
    loader_args = (
        topic,
        live,
        rejects_table,
        str(tmp_path / "progress"),
        stop_event,
        Flush(seconds=1),
    )
    bar_df = make_df(
        spark, [("A", at("2024-03-11 14:00"), 1.0, 1.0, 1.0, 1.0, 1)], schemas.BARS
    )

    def get_run_id_after_commit(batch_id: int) -> str:
        deadline = time.monotonic() + 120
        while not (tmp_path / f"progress/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and loader.is_alive()
            time.sleep(0.1)
        (query,) = spark.streams.active
        return query.runId

    (loader := Thread(target=ingest.run_loader, args=loader_args, daemon=True)).start()
    try:
        run_ids = {get_run_id_after_commit(0)}
        publish_quotes(bar_df, MessageFolder(spark, topic.path), "one")
        run_ids.add(get_run_id_after_commit(1))
        (tmp_path / "foreign.json").write_text("not a quote")
        (tmp_path / "foreign.json").rename(tmp_path / "topic/foreign.json")
        run_ids.add(get_run_id_after_commit(2))
    finally:
        stop_event.set()
        loader.join()
    assert len(run_ids) == live.read().count() == rejects_table.read().count() == 1


def test_archiving_joins_one_row_per_symbol_and_retains_19_tied_rows(
    spark, live, archive, monkeypatch
):
    duplicate_rows = [
        make_raw_row("TIED", 0, 1.0, landed=4, day=4),
        (None, "no time", *make_daily_quotes(4)[0][2:]),
    ] * 15
    short_history_rows = [
        make_raw_row("FEW", minute, 1.0, landed=4, day=4) for minute in range(18)
    ]
    for label, rows in (
        ("one", duplicate_rows),
        ("other", duplicate_rows + short_history_rows),
    ):
        live.append_once(make_df(spark, rows, schemas.RAW), label)
    ingest_days(live, 4, 8)
    lookup_counts, attach = [], archiving.attach

    def attach_spy(df, lookup_df, *args, **kwargs):
        lookup_counts.append(lookup_df.count())
        return attach(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(archiving, "attach", attach_spy)
    assert archiving.archive_raw_history(live, archive, at("2024-03-07")) == 2 * (
        30 - 19
    ) + 2 * (25 - 19)
    expected_counts = [
        ("A", 19 + 25),
        ("B", 19 + 25),
        ("FEW", 18),
        ("TIED", 19),
        (None, 19),
    ]
    assert_same_rows(live.read().groupBy("symbol").count(), expected_counts)
    assert set(lookup_counts) == {4}


def test_batches_are_scanned_once_and_late_data_matches_full_recompute(
    spark, tmp_path, tight_limits
):
    skewed_rows = [
        make_raw_row("BUSY", minute, minute / 7, landed=day, day=day)
        for day in (4, 5, 6)
        for minute in range(25)
    ] * 4
    batches = [
        skewed_rows + make_daily_quotes(5),
        [make_raw_row("BUSY", 3, 9.0, landed=7, day=5), *make_daily_quotes(7)],
    ]
    batches.append(
        [
            make_raw_row("BUSY", 0, 2.0, landed=8, day=8),
            make_raw_row("A", 1, 3.0, landed=8, day=4),
        ]
    )
    store = IndicatorStore(spark, str(tmp_path / "indicators"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(len(record_batch))
            yield record_batch

    for batch_id, rows in enumerate(batches):
        store.add(
            make_df(spark, rows, schemas.RAW).mapInArrow(count_rows, schemas.RAW),
            {"batch": batch_id},
        )
    assert rows_read.value == sum(map(len, batches))
    expected_df = quote_indicators(
        make_df(spark, [row for rows in batches for row in rows], schemas.RAW)
    )
    assert_same_rows(store.read(), collect_rows(expected_df))
