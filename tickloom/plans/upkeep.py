"""Maintenance jobs that clean, repair, summarize and compact the raw table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import parse_event_time, session_date
from tickloom.operators.evaluation import spread
from tickloom.operators.messages import decode_message, filter_valid_messages
from tickloom.operators.quality import find_missing_quotes, missing_bars
from tickloom.operators.quotes import (
    latest_bar_versions,
    validate_quotes,
    with_event_time,
)
from tickloom.operators.sketches import build_daily_bar_sketches
from tickloom.plans.checks import counts_by, fingerprint, require_equal
from tickloom.schemas import BAR_VALUE_COLUMNS, QUOTE_COLUMNS, RAW_COLUMNS
from tickloom.sources.appends import ParquetTable, write_partitioned_by_date
from tickloom.sources.files import generate_unique_name
from tickloom.sources.published import PublishedFolder
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import AppendTable, retry_on_rewrite, append_raw
from tickloom.sources.versioned import VersionedTable, replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationReport:
    clean: int
    quarantined: dict[str, int]


@dataclass(frozen=True)
class VersionsReport:
    bars: int
    rows_left_out: int


def clean_quotes(
    raw: DataFrame, clean_table: str, quarantine_table: str
) -> ValidationReport:
    """Write valid rows to a typed clean table and quarantine invalid rows unchanged, with a rejection reason."""
    validated = validate_quotes(raw)
    is_valid = F.col("reason").isNull()
    valid_quotes = validated.where(is_valid).select(
        F.col("clean_symbol").alias("symbol"),
        "event_time",
        *BAR_VALUE_COLUMNS,
        "ingest_at",
    )
    clean_count = replace_table(valid_quotes, clean_table).count()
    quarantined = replace_table(
        validated.where(~is_valid).select(*RAW_COLUMNS, "reason"), quarantine_table
    )
    report = ValidationReport(clean_count, counts_by(quarantined, "reason"))
    require_equal(
        "clean plus quarantined rows",
        raw.count(),
        clean_count + sum(report.quarantined.values()),
    )
    log.info("%s", report)
    return report


def write_latest_versions(raw: DataFrame, output: str) -> VersionsReport:
    """Overwrite the table of latest bar versions and count rows dropped for a missing symbol or unparseable time."""
    bars = replace_table(latest_bar_versions(raw), output)
    bar_count, version_count = bars.agg(F.count("*"), F.sum("versions")).first()
    report = VersionsReport(bar_count, raw.count() - (version_count or 0))
    log.info("%s", report)
    return report


def recover_lost_messages(records: DataFrame, raw: AppendTable) -> DataFrame:
    """Append and return the topic's valid quotes that are missing from the raw table and its archives."""
    valid_messages = filter_valid_messages(decode_message(spread(records)))
    return _append_quotes_atomically(
        lambda: find_missing_quotes(valid_messages, raw.history(*QUOTE_COLUMNS)),
        raw,
        "recovery",
    )


def backfill_missing_bars(bars: DataFrame, raw: AppendTable) -> DataFrame:
    """Append and return the provider bars for minutes missing from the raw table and its archives."""
    return _append_quotes_atomically(
        lambda: missing_bars(raw.history("symbol", "record_time"), bars),
        raw,
        "backfill",
    )


def _append_quotes_atomically(
    find_quotes: Callable[[], DataFrame], raw: AppendTable, job_name: str
) -> DataFrame:
    """Append the quotes atomically, so a rerun sees either all of the rows or none."""
    new_quotes = retry_on_rewrite(raw, lambda: materialize(find_quotes()))
    if row_count := new_quotes.count():
        append_raw(raw, new_quotes, generate_unique_name(job_name))
    log.info("%s added %d rows", job_name, row_count)
    return new_quotes


def store_bar_sketches(raw: DataFrame, output: str) -> DataFrame:
    """Upsert sketches by load date and return the full table. ``raw`` must contain complete days."""
    new_sketches = materialize(build_daily_bar_sketches(raw))
    table = VersionedTable(raw.sparkSession, output, new_sketches.schema)
    table.overwrite(
        table.read()
        .join(new_sketches, "load_date", "left_anti")
        .unionByName(new_sketches)
    )
    return table.read()


def compact_raw_table(raw: DataFrame, output: str) -> DataFrame:
    """Compact raw rows into large files partitioned by trading date and return the new table.

    Each partition is a plain Parquet folder, ``<output>/current/date=<date>``. Rows with unparseable
    timestamps go to ``date=none``. The previous table is replaced only after validation against the source.
    """
    raw, folder = raw.select(*RAW_COLUMNS), PublishedFolder(raw.sparkSession, output)

    def read_compacted(path: str) -> DataFrame:
        return ParquetTable(raw.sparkSession, path, schemas.RAW).read()

    def write_and_validate(staging_path: str) -> None:
        write_partitioned_by_date(
            raw, staging_path, session_date(parse_event_time(F.col("record_time")))
        )
        require_equal(
            "compacted rows",
            fingerprint(raw),
            fingerprint(read_compacted(staging_path)),
        )

    folder.replace(write_and_validate)
    return read_compacted(folder.path)


def build_daily_manifest(raw: DataFrame) -> DataFrame:
    """Aggregate row count, symbol count, time range and total volume by trading date (null for unparseable times)."""
    return (
        with_event_time(raw)
        .groupBy(session_date("event_time").alias("session_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("symbol").alias("symbols"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.max("ingest_at").alias("last_ingest_at"),
            F.sum("volume").alias("total_volume"),
        )
    )
