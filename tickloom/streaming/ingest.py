"""Loaders that consume the quote topic."""

import logging
from threading import Event

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.times import parse_event_time, session_date
from tickloom.operators.evaluation import spread
from tickloom.operators.messages import (
    decode_message,
    filter_rejected_messages,
    filter_valid_messages,
)
from tickloom.operators.quotes import BAR_KEY
from tickloom.plans.archiving import make_compaction_callback
from tickloom.schemas import BAR_VALUE_COLUMNS
from tickloom.sources.appends import ParquetTable
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import AppendTable, append_raw
from tickloom.sources.topic import Flush, MessageFolder, Topic
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.batches import MicroBatch, run_until, start_foreach_batch

log = logging.getLogger(__name__)

POLL_SECONDS = 0.5


def _materialize_batch(decoded: DataFrame) -> DataFrame:
    """Materialize a batch so it is parsed once for both sinks. Only rejected messages keep their payload."""
    return materialize(
        decoded.withColumn(
            "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
        )
    )


def ingest_quotes(
    records: DataFrame,
    raw: AppendTable,
    rejects: ParquetTable,
    checkpoint: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Append valid messages to the raw table and invalid ones to ``rejects``, exactly once.

    An invalid message does not affect the others. A failed write stops the query, and a restart replays that batch.
    """
    raw.create_if_absent()
    rejects.create_if_absent()

    def write_batch(batch: MicroBatch) -> None:
        observation = Observation()
        metrics = (F.count("*").alias("all"), F.count("reason").alias("rejected"))
        decoded = _materialize_batch(
            decode_message(spread(batch.rows)).observe(observation, *metrics)
        )
        rejected_count = observation.get["rejected"]
        valid_count = observation.get["all"] - observation.get["rejected"]
        if valid_count:
            append_raw(raw, filter_valid_messages(decoded), batch.label)
        if rejected_count:
            rejects.append_once(filter_rejected_messages(decoded), batch.label)
        log.info(
            "flush %d landed %d rows and rejected %d",
            batch.number,
            valid_count,
            rejected_count,
        )

    return start_foreach_batch(records, write_batch, checkpoint, every_seconds)


def ingest_available_messages(
    topic: Topic, raw: AppendTable, rejects: ParquetTable, checkpoint: str
) -> None:
    """Ingest the messages currently available on the topic, resuming from ``checkpoint`` if it exists."""
    ingest_quotes(topic.flushes(None), raw, rejects, checkpoint).awaitTermination()


def run_loader(
    topic: Topic,
    raw: AppendTable,
    rejects: ParquetTable,
    checkpoint: str,
    stop: Event,
    flush: Flush = Flush(),
    fold_after: int | None = None,
) -> None:
    """Ingest messages in one long-running query until ``stop`` is set, then drain the remaining messages.

    The source defers a micro-batch until the ``flush`` policy is met. A flush takes all pending messages, so
    a backlog is not split into small batches. Files that other programs add to a folder topic have no
    message count, so they wait for the flush timer.
    With ``fold_after``, each Parquet table is compacted after that many of its flushes, while ingestion continues.
    A failed compaction stops the loader, as a failed write does.
    """
    callbacks = (
        [topic.pieces.intake_timer(flush.seconds)]
        if isinstance(topic, MessageFolder)
        else []
    )
    if fold_after is not None:
        callbacks += [
            make_compaction_callback(table, fold_after)
            for table in (raw, rejects)
            if isinstance(table, ParquetTable)
        ]
    query = ingest_quotes(
        topic.flushes(flush), raw, rejects, checkpoint, every_seconds=POLL_SECONDS
    )
    run_until(query, stop, callbacks)
    ingest_available_messages(topic, raw, rejects, checkpoint)


def open_message_bars_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by ``stream_upsert_bars``: one row per bar, partitioned by trading day."""
    schema = f"symbol string, event_time timestamp, sent_at timestamp, message_id bigint, {schemas.OHLCV}"
    return VersionedTable(spark, f"{path}/bars", schema, session_date("event_time"))


def stream_upsert_bars(
    records: DataFrame, path: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Upsert each bar from its most recently sent message. Invalid messages are written to ``path/rejects``."""
    bars = open_message_bars_table(records.sparkSession, path)
    rejects = ParquetTable(records.sparkSession, f"{path}/rejects", schemas.REJECTS)

    def get_latest_bars(bar_versions: DataFrame) -> DataFrame:
        latest = F.max(F.struct("sent_at", "message_id", *BAR_VALUE_COLUMNS))
        return (
            bar_versions.groupBy("event_time", "symbol")
            .agg(latest.alias("newest"))
            .select(*BAR_KEY, "newest.*")
        )

    def upsert_batch(batch: MicroBatch) -> None:
        if batch.is_in(bars):
            return
        reject_reason = F.when(F.col("symbol").isNull(), "no_symbol").when(
            F.col("event_time").isNull(), "bad_time"
        )
        with_event_time = decode_message(spread(batch.rows)).withColumn(
            "event_time", parse_event_time(F.col("record_time"))
        )
        decoded = _materialize_batch(
            with_event_time.withColumn("reason", F.coalesce("reason", reject_reason))
        )
        rejects.append_once(filter_rejected_messages(decoded), batch.label)
        bars.merge(filter_valid_messages(decoded), get_latest_bars, batch.marks)

    return start_foreach_batch(records, upsert_batch, f"{path}/progress", every_seconds)
