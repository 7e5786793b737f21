"""Streaming jobs that monitor the feed's traffic and gaps in activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import add_seconds, utc_date
from tickloom.operators import feed
from tickloom.operators.evaluation import spread
from tickloom.operators.messages import decode_message
from tickloom.sources.scratch import materialize
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.batches import MicroBatch, start_foreach_batch

_COUNTS_SCHEMA = "message_count bigint, invalid_count bigint, payload_bytes bigint"


def open_health_windows_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by ``stream_feed_health``."""
    schema = f"window_start timestamp, {_COUNTS_SCHEMA}, symbols bigint"
    return VersionedTable(spark, f"{path}/windows", schema, utc_date("window_start"))


def stream_feed_health(
    records: DataFrame, path: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Track the quote topic's traffic, invalid messages and distinct symbols per one-hour sliding window."""
    spark = records.sparkSession
    schema = f"window_start timestamp, symbol string, {_COUNTS_SCHEMA}"
    traffic = VersionedTable(spark, f"{path}/traffic", schema, utc_date("window_start"))
    windows = open_health_windows_table(spark, path)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(traffic):
            traffic.merge(
                feed.count_traffic_by_window(decode_message(spread(batch.rows))),
                feed.merge_traffic,
                batch.marks,
            )
        windows.derive(traffic, feed.feed_health)

    return start_foreach_batch(
        records, process_batch, f"{path}/progress", every_seconds
    )


def open_feed_sessions_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by ``stream_feed_sessions``, partitioned by session end date."""
    schema = "symbol string, session_start timestamp, session_end timestamp, row_count bigint"
    return VersionedTable(spark, f"{path}/sessions", schema, utc_date("session_end"))


def stream_feed_sessions(
    raw: DataFrame, path: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Sessionize each symbol's quotes by ingestion time, with a maximum gap of 30 minutes within a session."""
    sessions = open_feed_sessions_table(raw.sparkSession, path)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(sessions):
            return
        partial_sessions = feed.build_partial_sessions(batch.rows)
        affected_days = []
        if sessions.partitions:
            partial_sessions = materialize(partial_sessions)
            # A session that ended more than the session gap before the earliest new row cannot change.
            cutoff_date = utc_date(
                add_seconds(F.min("session_start"), -feed.SESSION_GAP_SECONDS)
            )
            affected_days = sessions.partitions_from(
                partial_sessions.agg(cutoff_date.cast("string")).first()[0]
            )
        sessions.replace(
            feed.merge_sessions(
                partial_sessions.unionByName(sessions.read(affected_days))
            ),
            affected_days,
            batch.marks,
        )

    return start_foreach_batch(
        raw.select("symbol", "ingest_at"),
        process_batch,
        f"{path}/progress",
        every_seconds,
    )
