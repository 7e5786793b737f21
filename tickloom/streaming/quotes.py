"""Streaming queries over raw quotes and completed bars: snapshots, deduplication and indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.times import parse_event_time, session_date
from tickloom.operators.bars import latest_bar
from tickloom.operators.quotes import INDICATOR_INPUT_COLUMNS
from tickloom.operators.skew import join_on
from tickloom.plans.incremental import IndicatorStore
from tickloom.schemas import QUOTE_COLUMNS
from tickloom.sources.scratch import materialize
from tickloom.sources.topic import Topic, publish_quotes
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.batches import MicroBatch, start_foreach_batch

CYCLE_SECONDS = 60


def stream_latest_quotes(
    bars: DataFrame,
    topic: Topic,
    checkpoint_path: str,
    every_seconds: int | None = CYCLE_SECONDS,
) -> StreamingQuery:
    """Publish the latest bar of every symbol seen so far on each trigger, even if it is unchanged."""
    # Spark skips triggers with no input. This heartbeat source advances on every trigger but adds no rows.
    heartbeat = bars.sparkSession.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    bars_with_heartbeat = bars.unionByName(
        heartbeat.load().where(F.col("value") < 0).select(), allowMissingColumns=True
    )

    def publish_batch(batch: MicroBatch) -> None:
        # Spark only commits state when the rows are computed, so materialize even an already published batch.
        publish_quotes(materialize(batch.rows), topic, batch.label)

    return start_foreach_batch(
        latest_bar(bars_with_heartbeat),
        publish_batch,
        checkpoint_path,
        every_seconds,
        output_mode="complete",
    )


def open_distinct_quotes_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the output table of ``stream_dedup_quotes``. Duplicates share a timestamp and therefore a partition."""
    partition_date = session_date(parse_event_time(F.col("record_time")))
    return VersionedTable(spark, f"{path}/quotes", schemas.QUOTES, partition_date)


def stream_dedup_quotes(
    raw: DataFrame, path: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Append each distinct quote when it first arrives, using the output table as the deduplication state."""
    quotes_table = open_distinct_quotes_table(raw.sparkSession, path)

    def append_new_quotes(batch: MicroBatch) -> None:
        if not batch.is_in(quotes_table):
            new_quotes = join_on(
                batch.rows.distinct(),
                quotes_table.read_around(batch.rows),
                QUOTE_COLUMNS,
                "left_anti",
            )
            quotes_table.append(new_quotes, batch.marks)

    return start_foreach_batch(
        raw.select(*QUOTE_COLUMNS), append_new_quotes, f"{path}/progress", every_seconds
    )


def stream_indicators(
    raw: DataFrame, path: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Incrementally update the ``IndicatorStore`` at ``path`` to match a full recompute over all rows so far."""
    store = IndicatorStore(raw.sparkSession, path)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(store.table):
            store.add(batch.rows, batch.marks)

    return start_foreach_batch(
        raw.select(*INDICATOR_INPUT_COLUMNS),
        process_batch,
        f"{path}/progress",
        every_seconds,
    )
