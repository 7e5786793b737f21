"""The command line: ``python -m tickloom <job> --help`` describes each job and its locations."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import queries, schemas
from tickloom.operators.quotes import INDICATOR_INPUT_COLUMNS
from tickloom.plans import (
    archiving,
    chain,
    collecting,
    exporting,
    incremental,
    indicators,
    pacing,
    polling,
    universe,
    upkeep,
)
from tickloom.sources.appends import ParquetTable
from tickloom.sources.clocks import Clock, ReplayClock, WallClock
from tickloom.sources.database import DEFAULT_SECTION, Database
from tickloom.sources.provider import TIMEOUT_SECONDS, Provider, with_timeout
from tickloom.sources.published import list_superseded_folders
from tickloom.sources.tables import (
    retry_on_rewrite,
    open_processed_table,
    open_raw_table,
)
from tickloom.sources.tickers import TickerLists, read_symbols, read_ticker_lines
from tickloom.sources.topic import Flush, Topic, open_topic
from tickloom.sources.versioned import VersionedTable, replace_table
from tickloom.streaming import ingest, monitoring, quotes, repairs, strength, trades
from tickloom.streaming.batches import run_until

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_HELP = "a folder of messages, or kafka://<servers>/<topic>"
_RAW_HELP = "the raw table: a Parquet folder, or sql:<table>"
_BARS_HELP = "a Parquet folder of the provider's bars"
_CHECKPOINT_HELP = "where the position is saved"
_OUTPUT_HELP = "where the job keeps its tables"

# Jobs that read the raw table and keep one table of their own at a location.
_RAW_TABLE_JOBS = {
    "clean-indicators": indicators.write_clean_indicators,
    "latest-indicator-board": indicators.publish_board,
    "latest-bar-versions": upkeep.write_latest_versions,
    "upsert-bars": incremental.upsert_bars,
    "bar-sketches": upkeep.store_bar_sketches,
    "compact-raw-table": upkeep.compact_raw_table,
}
# Streams that keep their tables and progress at one location, and the inputs that each one takes.
_STREAM_JOBS = {
    "stream-indicators": (quotes.stream_indicators, ["raw"]),
    "stream-dedup-quotes": (quotes.stream_dedup_quotes, ["raw"]),
    "stream-feed-sessions": (monitoring.stream_feed_sessions, ["raw"]),
    "stream-feed-health": (monitoring.stream_feed_health, ["topic"]),
    "stream-upsert-bars": (ingest.stream_upsert_bars, ["topic"]),
    "stream-rsi": (strength.stream_rsi, ["bars"]),
    "stream-ohlcv-bars": (trades.stream_ohlcv_bars, ["trades"]),
    "stream-price-alerts": (trades.stream_price_alerts, ["trades"]),
    "stream-trades-with-bars": (trades.stream_trades_with_bars, ["trades", "bars"]),
}
_STREAM_SCHEMAS = {
    "raw": schemas.RAW,
    "bars": schemas.PROVIDER_BARS,
    "trades": schemas.TRADES,
}


def find_queries() -> dict[str, Query]:
    """The public functions of the modules in ``tickloom.queries`` that take a data folder, by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{it.name}")
        for it in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _stop_on_signal() -> Event:
    """An event that Ctrl-C or a polite kill sets. PySpark's own handler would break a call in progress."""
    stop = Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    return stop


def _bars(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, schemas.PROVIDER_BARS)


def _open_topic(spark: SparkSession, options: argparse.Namespace) -> Topic:
    return open_topic(spark, options.topic, options.settings)


def _open_quote_source(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | Provider:
    if options.provider:
        return with_timeout(
            pkgutil.resolve_name(options.provider), options.timeout_seconds
        )
    return _bars(spark, options.bars).read()


def _instant(text: str) -> datetime:
    """An ISO date or time, in UTC unless it has an offset."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _clock(options: argparse.Namespace) -> Clock:
    return ReplayClock(options.replay) if options.replay else WallClock()


def _resolve_ticker_files(
    spark: SparkSession, options: argparse.Namespace
) -> list[str]:
    return options.tickers or [TickerLists(spark, options.lists).files]


def _build_universe(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn stored member pages into one ticker file per address."""
    universe.build_universe(
        ParquetTable(spark, options.pages, schemas.LISTING_PAGES).read(), options.lists
    )


def _page_table_grids(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write every table of the stored pages as a grid, with spanning cells repeated."""
    universe.write_table_grids(
        ParquetTable(spark, options.pages, schemas.LISTING_PAGES).read(), options.output
    )


def _snapshot_quotes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the newest bar of every listed symbol once."""
    source = _open_quote_source(spark, options)
    topic = _open_topic(spark, options)
    polling.snapshot_quotes(
        _resolve_ticker_files(spark, options),
        source,
        topic,
        options.skipped,
        options.max_requests,
    )


def _paced_polling(spark: SparkSession, options: argparse.Namespace) -> None:
    """Poll each ticker file cycle after cycle at a limited pace, and publish the answers."""
    lines = read_ticker_lines(spark, _resolve_ticker_files(spark, options))
    pace = pacing.Pace(
        options.interval_seconds,
        options.cycle_seconds,
        options.run_seconds,
        options.hold_seconds,
    )
    source = _open_quote_source(spark, options)
    topic = _open_topic(spark, options)
    stop = _stop_on_signal()
    requests = pacing.paced_polling(
        lines,
        source,
        topic,
        _clock(options),
        pace,
        options.workers,
        stop,
        options.threads,
    )
    if options.skipped:
        replace_table(requests.where("status != 'sent'"), options.skipped)


def _collect_new_bars(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep asking for each listed symbol's new bars, and publish every one of them once."""
    collecting.collect_new_bars(
        read_symbols(spark, _resolve_ticker_files(spark, options)),
        _open_quote_source(spark, options),
        _open_topic(spark, options),
        options.progress,
        _clock(options),
        cycle_seconds=options.cycle_seconds,
        cycles=options.cycles,
        workers=options.workers,
        threads=options.threads,
        stop=_stop_on_signal(),
    )


def _stream_latest_quotes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep publishing every symbol's newest bar from a growing folder of bars."""
    bars = _bars(spark, options.bars).file_stream()
    topic = _open_topic(spark, options)
    cycle = None if options.once else options.cycle_seconds
    run_until(
        quotes.stream_latest_quotes(bars, topic, options.progress, cycle),
        _stop_on_signal(),
    )


def _publish_bar_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish all stored bars as quote messages."""
    polling.publish_bar_history(
        _bars(spark, options.bars).read(), _open_topic(spark, options), options.label
    )


def _ingest_quotes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the topic's messages in the raw table until interrupted."""
    topic = _open_topic(spark, options)
    raw = open_raw_table(spark, options.raw)
    rejects = ParquetTable(spark, options.rejects, schemas.REJECTS)
    if options.once:
        ingest.ingest_available_messages(topic, raw, rejects, options.progress)
    else:
        flush = Flush(options.flush_messages, options.flush_seconds)
        ingest.run_loader(
            topic,
            raw,
            rejects,
            options.progress,
            _stop_on_signal(),
            flush,
            options.fold_after,
        )


def _compute_indicators(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the moving averages and volatility of all raw quotes to the processed table."""
    raw = open_raw_table(spark, options.raw)
    processed = open_processed_table(spark, options.processed)
    retry_on_rewrite(
        raw,
        lambda: indicators.compute_indicators(
            raw.select(*INDICATOR_INPUT_COLUMNS), processed
        ),
    )


def _refresh_indicators(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring stored indicators up to date from the raw rows that are new since the last refresh."""
    incremental.refresh_indicators(
        open_raw_table(spark, options.raw), options.output, options.recheck_days
    )


def _export_raw_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the new rows of a SQL raw table to a copy in Parquet."""
    source = open_raw_table(
        spark,
        f"sql:{options.table}",
        Database.from_file(options.settings, options.section),
    )
    exporting.export_raw_database(source, options.output, options.recheck_days)


def _clean_quotes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split the raw table into a clean table and a quarantine with reasons."""
    raw = open_raw_table(spark, options.raw)
    retry_on_rewrite(
        raw, lambda: upkeep.clean_quotes(raw.read(), options.clean, options.quarantine)
    )


def _recover_lost_messages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay the topic against the raw table and land the quotes that it lacks."""
    upkeep.recover_lost_messages(
        _open_topic(spark, options).read(), open_raw_table(spark, options.raw)
    )


def _backfill_missing_bars(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the provider's bars for the minutes that polling missed."""
    upkeep.backfill_missing_bars(
        _bars(spark, options.bars).read(), open_raw_table(spark, options.raw)
    )


def _repair_rejected_messages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the quarantined messages that can be mended without guessing."""
    quarantine = ParquetTable(spark, options.rejects, schemas.REJECTS)
    raw = open_raw_table(spark, options.raw)
    repairs.repair_rejected_messages(quarantine, raw, options.output).awaitTermination()


def _archive_raw_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move old raw rows to an archive, keeping those that later indicators need."""
    live, archive = (
        ParquetTable(spark, path, schemas.RAW)
        for path in (options.raw, options.archive)
    )
    archiving.archive_raw_history(live, archive, options.cutoff)


def _fold_flushes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the raw table's small flushes into large files, in place and while it is in use."""
    archiving.fold_flushes(ParquetTable(spark, options.raw, schemas.RAW))


def _daily_member_panel(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each index's members as known on each trading morning, with their closes and returns."""
    pages = ParquetTable(spark, options.pages, schemas.LISTING_PAGES).read()
    universe.write_member_panel(
        pages, _bars(spark, options.bars).read(), options.output
    )


def _unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that earlier runs left under a table and that nothing uses, for a storage policy to expire."""
    versioned = VersionedTable(
        spark, options.table, schema=StructType()
    ).unused_folders()
    for folder in [*versioned, *list_superseded_folders(spark, options.table)]:
        print(folder)


def _unlisted_parts(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the parts of a SQL processed table that no reader sees, with their rows; killed runs leave such parts."""
    for part in (
        open_processed_table(spark, f"sql:{options.table}")
        .unlisted_parts()
        .toLocalIterator()
    ):
        print(*part)


def _run_on_raw_table(
    job: Callable, spark: SparkSession, options: argparse.Namespace
) -> None:
    raw = open_raw_table(spark, options.raw)
    retry_on_rewrite(raw, lambda: job(raw.read(), options.output))


def _run_stream(
    job: Callable, inputs: list[str], spark: SparkSession, options: argparse.Namespace
) -> None:
    chores = []

    def stream(name: str) -> DataFrame:
        if name == "topic":
            return _open_topic(spark, options).stream()
        table = ParquetTable(spark, getattr(options, name), _STREAM_SCHEMAS[name])
        if name == "raw" and options.every_seconds and table.has_journal():
            chores.append(table.pieces.intake_timer(options.every_seconds))
        return table.stream() if name == "raw" else table.file_stream()

    run_until(
        job(*map(stream, inputs), options.output, options.every_seconds),
        _stop_on_signal(),
        chores,
    )


def _poll_to_indicators(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the whole chain from ticker files to indicators, going on from where it last stopped."""
    symbols = read_symbols(spark, _resolve_ticker_files(spark, options))
    chain.run_quote_pipeline(symbols, _bars(spark, options.bars).read(), options.folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a data folder, and show or store its result."""
    result = find_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Stock quote jobs on Apache Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def command_for(
        name: str, about: str, run: Callable, **locations: str
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            name, help=about.splitlines()[0], description=about.replace("``", "")
        )
        for location, meaning in locations.items():
            command.add_argument(f"--{location}", required=True, help=meaning)
        if "topic" in locations:
            command.add_argument(
                "--settings", help="an INI file of Kafka client settings"
            )
        command.set_defaults(run=run)
        return command

    def job(run: Callable, **locations: str) -> argparse.ArgumentParser:
        return command_for(
            run.__name__.strip("_").replace("_", "-"), run.__doc__, run, **locations
        )

    def takes_tickers(command: argparse.ArgumentParser) -> None:
        choice = command.add_mutually_exclusive_group(required=True)
        choice.add_argument(
            "--tickers", nargs="+", help="text files with one ticker per line"
        )
        choice.add_argument("--lists", help="the lists that build-universe keeps")

    job(
        _build_universe,
        pages="a Parquet folder of stored pages",
        lists="where the lists are kept",
    )
    job(
        _page_table_grids, pages="a Parquet folder of stored pages", output=_OUTPUT_HELP
    )

    snapshot = job(_snapshot_quotes, topic=_TOPIC_HELP)
    paced = job(_paced_polling, topic=_TOPIC_HELP)
    collector = job(_collect_new_bars, topic=_TOPIC_HELP, progress=_CHECKPOINT_HELP)
    for command in (snapshot, paced, collector):
        takes_tickers(command)
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--bars", help=_BARS_HELP)
        source.add_argument(
            "--provider", help="<module>:<function> that returns a symbol's bars"
        )
        command.add_argument(
            "--timeout-seconds",
            type=float,
            default=TIMEOUT_SECONDS,
            help="then a request has failed",
        )
    for command in (snapshot, paced):
        command.add_argument(
            "--skipped", help="a table for the lines that sent nothing"
        )
    snapshot.add_argument(
        "--max-requests", type=int, default=8, help="requests to the provider at once"
    )
    paced.add_argument(
        "--interval-seconds",
        type=float,
        default=pacing.Pace.interval,
        help="between two requests",
    )
    paced.add_argument(
        "--run-seconds",
        type=float,
        default=pacing.Pace.run_limit,
        help="no cycle starts later",
    )
    paced.add_argument(
        "--hold-seconds",
        type=float,
        default=pacing.Pace.hold,
        help="publish about this often",
    )
    collector.add_argument(
        "--cycles",
        type=int,
        help="stop after so many; by default, run until interrupted",
    )
    for command, threads in ((paced, pacing.NUM_THREADS), (collector, 1)):
        command.add_argument(
            "--cycle-seconds",
            type=float,
            default=pacing.Pace.cycle,
            help="the shortest cycle",
        )
        command.add_argument(
            "--replay",
            type=_instant,
            nargs="+",
            help="start at these times, on a stand-in clock",
        )
        command.add_argument(
            "--workers",
            type=int,
            help="tasks that ask the provider; by default, one a core",
        )
        command.add_argument(
            "--threads",
            type=int,
            default=threads,
            help="requests that a task has under way at once",
        )

    latest = job(
        _stream_latest_quotes,
        bars=_BARS_HELP,
        topic=_TOPIC_HELP,
        progress=_CHECKPOINT_HELP,
    )
    latest.add_argument("--cycle-seconds", type=int, default=quotes.CYCLE_SECONDS)
    loader = job(
        _ingest_quotes,
        topic=_TOPIC_HELP,
        raw=_RAW_HELP,
        rejects="a folder for bad messages",
        progress=_CHECKPOINT_HELP,
    )
    loader.add_argument("--flush-messages", type=int, default=Flush.messages)
    loader.add_argument("--flush-seconds", type=int, default=Flush.seconds)
    loader.add_argument(
        "--fold-after",
        type=int,
        help="while running, merge the small files after so many flushes",
    )
    for command in (latest, loader):
        command.add_argument(
            "--once", action="store_true", help="take what is waiting, then stop"
        )

    history = job(_publish_bar_history, bars=_BARS_HELP, topic=_TOPIC_HELP)
    history.add_argument(
        "--label", default="history", help="a folder takes each label only once"
    )
    job(
        _compute_indicators,
        raw=_RAW_HELP,
        processed="the processed table: a Parquet folder, or sql:<table>",
    )
    refresh = job(_refresh_indicators, raw=_RAW_HELP, output=_OUTPUT_HELP)
    export = job(
        _export_raw_database,
        settings="an INI file of databases",
        table="the SQL table",
        output="the copy",
    )
    export.add_argument(
        "--section", default=DEFAULT_SECTION, help="the database's section of the file"
    )
    for command in (refresh, export):
        command.add_argument(
            "--recheck-days",
            type=int,
            help="look for overtaken flushes only so far back",
        )
    job(
        _clean_quotes,
        raw=_RAW_HELP,
        clean="where the clean table is kept",
        quarantine="where the other rows are kept",
    )
    job(_recover_lost_messages, topic=_TOPIC_HELP, raw=_RAW_HELP)
    job(_backfill_missing_bars, bars=_BARS_HELP, raw=_RAW_HELP)
    job(
        _repair_rejected_messages,
        rejects="the loader's folder of bad messages",
        raw=_RAW_HELP,
        output=_OUTPUT_HELP,
    )
    archive = job(
        _archive_raw_history,
        raw="the raw table, a Parquet folder",
        archive="a Parquet folder for old rows",
    )
    archive.add_argument(
        "--cutoff",
        type=_instant,
        required=True,
        help="rows from before this time are old",
    )
    job(_fold_flushes, raw="the raw table, a Parquet folder")
    job(
        _daily_member_panel,
        pages="a Parquet folder of stored pages",
        bars=_BARS_HELP,
        output=_OUTPUT_HELP,
    )
    job(_unused_folders, table="where a job keeps one table")
    job(
        _unlisted_parts,
        table="the name of a SQL processed table that compute-indicators made",
    )
    takes_tickers(
        job(
            _poll_to_indicators,
            bars=_BARS_HELP,
            folder="where all stages keep their output",
        )
    )
    for name, function in _RAW_TABLE_JOBS.items():
        command_for(
            name,
            function.__doc__,
            partial(_run_on_raw_table, function),
            raw=_RAW_HELP,
            output=_OUTPUT_HELP,
        )
    for name, (function, inputs) in _STREAM_JOBS.items():
        sources = {
            it: (
                _TOPIC_HELP
                if it == "topic"
                else f"a growing Parquet folder of {it} rows"
            )
            for it in inputs
        }
        command = command_for(
            name,
            function.__doc__,
            partial(_run_stream, function, inputs),
            **sources,
            output=_OUTPUT_HELP,
        )
        command.add_argument(
            "--every-seconds",
            type=int,
            help="keep running; by default, take what waits and stop",
        )

    query = job(_query, data="a folder with the input tables")
    query.add_argument(
        "name",
        choices=sorted(find_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.add_argument("--output", help="a new Parquet folder for the result")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. Cluster settings come from ``spark-submit`` or Spark's own configuration."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    options.run(SparkSession.builder.appName("tickloom").getOrCreate(), options)
