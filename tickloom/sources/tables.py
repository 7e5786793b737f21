"""Access to the raw and processed tables. Each is a Parquet folder or a SQL table addressed as ``sql:<name>``."""

import logging
import re
from collections.abc import Callable
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.times import EXCHANGE_TIMEZONE, current_time, session_date
from tickloom.operators.messages import with_ingest_time
from tickloom.sources.appends import ParquetTable, create_empty_df
from tickloom.sources.clocks import as_moment
from tickloom.sources.database import Database, SqlRunTable, SqlTable
from tickloom.sources.files import Location

log = logging.getLogger(__name__)

AppendTable = ParquetTable | SqlTable

MAX_RESTARTS = 3

_SQL_PREFIX = "sql:"
_RUN_LABEL_FORMAT = "run-%Y%m%dT%H%M%S.%f"


def _resolve_sql_address(
    spark: SparkSession, address: str, database: Database | None
) -> tuple[Database, str]:
    if not (database := database or Database.from_settings(spark)):
        raise ValueError(
            f"{address} needs spark.tickloom.jdbc.url or TICKLOOM_JDBC_URL"
        )
    return database, address.removeprefix(_SQL_PREFIX)


def open_raw_table(
    spark: SparkSession, address: str, database: Database | None = None
) -> AppendTable:
    """Open the raw table, which stores every quote as received, with its ingestion time."""
    if address.startswith(_SQL_PREFIX):
        return SqlTable(
            spark,
            *_resolve_sql_address(spark, address, database),
            schemas.RAW,
            "ingest_at",
        )
    return ParquetTable(spark, address, schemas.RAW)


def open_processed_table(
    spark: SparkSession, address: str, database: Database | None = None
) -> AppendTable:
    """Open the processed table, which stores the indicators of all runs.

    ``processed_at`` identifies the run. In Parquet, each run is partitioned by trading day.
    """
    if address.startswith(_SQL_PREFIX):
        return SqlRunTable(
            spark,
            *_resolve_sql_address(spark, address, database),
            schemas.PROCESSED,
            "event_time",
        )
    return ParquetTable(
        spark, address, schemas.PROCESSED, date=session_date("event_time")
    )


def retry_on_rewrite[T](
    raw: AppendTable | DataFrame, job: Callable[[], T], restarts: int = MAX_RESTARTS
) -> T:
    """Run a job that reads the table, retrying if it fails after compaction or archiving has moved files.

    The job must re-read the table on each call and be safe to retry, as all jobs in this package are.
    The error is raised if no files were moved, or once ``restarts`` retries are exhausted.
    """
    for _ in range(restarts if isinstance(raw, ParquetTable) else 0):
        start_entry = raw.pieces.journal.last_settled()
        try:
            return job()
        except (PySparkException, Py4JJavaError, OSError) as error:
            if raw.pieces.last_rewrite() <= start_entry.number:
                raise
            log.warning(
                "starting again after %s, since %s was rewritten meanwhile",
                type(error).__name__,
                raw.path,
            )
    return job()


def append_raw(table: AppendTable, quotes: DataFrame, label: str) -> None:
    """Append quotes as one batch, with the current time as their ingestion time. Idempotent per ``label``."""
    table.append_once(with_ingest_time(quotes, current_time()), label)


def list_run_times(table: AppendTable) -> list[datetime]:
    """Return the ``processed_at`` of each completed run, oldest first."""
    labels = (label for label in table.labels() if label.startswith("run-"))
    return [
        datetime.strptime(label, _RUN_LABEL_FORMAT).replace(tzinfo=UTC)
        for label in labels
    ]


def get_next_run_time(table: AppendTable) -> datetime:
    """Return the current time, or one microsecond after the latest run if the local clock is behind it."""
    return max(
        [
            current_time(),
            *(
                last_run + timedelta(microseconds=1)
                for last_run in list_run_times(table)[-1:]
            ),
        ]
    )


def write_processed(
    table: AppendTable, processed: DataFrame, run_time: datetime
) -> None:
    """Append one run's rows atomically, so readers never see a partial run."""
    table.append_once(processed, run_time.strftime(_RUN_LABEL_FORMAT))


def list_latest_run_days(table: ParquetTable) -> list[date]:
    """Return the trading days of the latest completed run, in order, parsed from its partition folder names."""
    folders = (
        Location(
            table.spark, table.pieces.path_of(run_time.strftime(_RUN_LABEL_FORMAT))
        )
        for run_time in list_run_times(table)[-1:]
    )
    days = (
        name.removeprefix("date=")
        for folder in folders
        for name in folder.names("date=")
    )
    return [
        date.fromisoformat(day)
        for day in days
        if re.fullmatch(r"(?!0000)\d{4}-\d\d-\d\d", day)
    ]


def read_latest_run(table: AppendTable, day: date | None = None) -> DataFrame:
    """Read the latest completed run, optionally for a single trading day. No other rows are read or fetched."""
    if not (run_times := list_run_times(table)):
        return create_empty_df(table.spark, schemas.PROCESSED)
    if isinstance(table, ParquetTable):
        folder = table.pieces.path_of(run_times[-1].strftime(_RUN_LABEL_FORMAT)) + (
            f"/date={day}" if day else ""
        )
        return table.read_paths(
            [folder] if Location(table.spark, folder).exists() else []
        )
    condition = table.during([(as_moment(run_times[-1]),) * 2], "processed_at")
    if day:
        start, end = (
            datetime.combine(bound, time(), ZoneInfo(EXCHANGE_TIMEZONE))
            for bound in (day, day + timedelta(days=1))
        )
        condition += f" AND {table.during([(as_moment(start), as_moment(end) - 1)])}"
    return table.read(where=condition)
