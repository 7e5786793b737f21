"""Helpers for running ``foreachBatch`` handlers and detecting replayed micro-batches.

These jobs accept arbitrarily late data, so a watermark cannot expire their state. They keep it in
tables partitioned by day instead, and a batch touches only the partitions it has rows for.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.files import Location
from tickloom.sources.scratch import scratch_scope
from tickloom.sources.versioned import ProgressMarkers, VersionedTable

WAIT_SECONDS = 0.2


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. ``number`` is Spark's batch ID, which is unique only within one checkpoint's stream."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def label(self) -> str:
        """The idempotency key under which the batch's rows are appended."""
        return f"{self.stream_id}-{self.number:010d}"

    @property
    def marks(self) -> ProgressMarkers:
        """The progress markers to commit with the batch's changes to a table."""
        return {self.stream_id: self.number}

    def is_in(self, table: VersionedTable) -> bool:
        """Return whether the table already has this batch, as when the query stopped before Spark checkpointed it."""
        return table.marks.get(self.stream_id, -1) >= self.number


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    every_seconds: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch, resuming from ``checkpoint`` if it exists.

    ``every_seconds`` is the trigger interval. Without it, the query processes the available data and stops.
    """
    metadata = Location(stream.sparkSession, checkpoint) / "metadata"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(MicroBatch(batch_df, metadata.read_json()["id"], batch_id))

    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def run_until(
    query: StreamingQuery, stop: Event, callbacks: Sequence[Callable[[], None]] = ()
) -> None:
    """Run a query until ``stop`` is set and the in-flight batch completes. Query failures are raised."""

    def get_last_batch_id() -> int | None:
        return query.lastProgress and query.lastProgress["batchId"]

    def is_busy() -> bool:
        return (status := query.status)["isTriggerActive"] or status[
            "message"
        ].startswith("Initializing")

    try:
        while not stop.is_set() and not query.awaitTermination(WAIT_SECONDS):
            for callback in callbacks:
                callback()
        batch_id_at_stop = get_last_batch_id()
        while (
            is_busy()
            and get_last_batch_id() == batch_id_at_stop
            and not query.awaitTermination(WAIT_SECONDS)
        ):
            pass
        if error := query.exception():
            raise error
    finally:
        query.stop()
