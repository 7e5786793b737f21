"""Production poller: poll each ticker file in repeated, rate-limited cycles."""

import logging
from dataclasses import dataclass
from threading import Event

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_SECOND, floor_div, session_date
from tickloom.operators.series import Series
from tickloom.sources.clocks import Clock, WallClock
from tickloom.sources.journal import State
from tickloom.sources.provider import Provider, to_bars_table
from tickloom.sources.replay import store_bars
from tickloom.sources.requests import PollTiming, build_response_schema
from tickloom.sources.scratch import create_scratch_folder
from tickloom.sources.topic import Topic, publish_quotes
from tickloom.streaming.batches import MicroBatch
from tickloom.streaming.turns import PollerCheckpoint

log = logging.getLogger(__name__)

NUM_THREADS = 32

_REQUEST_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "list_name": pa.string(),
        "symbol": pa.string(),
        "start": pa.int64(),
        "cycle_no": pa.int32(),
        "poller": pa.int64(),
        "due": pa.int64(),
    }
)
_SLOT_SCHEMA = pa.schema({"due": pa.int64(), "slot": pa.int64()})


@dataclass(frozen=True)
class Pace:
    """Per-poller rate limits in seconds: minimum request ``interval``, minimum ``cycle`` length and latest cycle start (``run_limit``).

    In real time, responses are published at the end of each cycle and about every ``hold`` seconds.
    """

    interval: float = 1.0
    cycle: float = 60.0
    run_limit: float = 300.0
    hold: float = 20.0


def paced_polling(
    lines: DataFrame,
    source: DataFrame | Provider,
    topic: Topic,
    clock: Clock = WallClock(),
    pace: Pace = Pace(),
    workers: int | None = None,
    stop: Event | None = None,
    threads: int = NUM_THREADS,
) -> DataFrame:
    """Run one poller per ``list_name`` and start time, publishing each cycle before the next; return the request log.

    ``lines`` is the output of ``parse_listed_symbols`` with a ``line_id`` for ordering. ``source`` is a provider
    or a DataFrame of bars, from which each request gets the latest bar that is at least a minute old. The
    ``status`` is ``no_data`` if there is no bar, ``failed`` on an error or a null volume, and ``sent`` otherwise.

    The pollers share ``workers`` tasks (one per core by default). Each task makes up to ``threads`` concurrent
    requests; pass 1 if the provider is not thread-safe. The run limit applies to the schedule, so
    waiting for a core, a response or the topic delays requests but never drops them. A batch
    blocks on its slowest response, so wrap a provider that may hang in ``with_timeout``.
    """
    spark = lines.sparkSession
    provider = (
        store_bars(source, clock).newest if isinstance(source, DataFrame) else source
    )
    checkpoint = PollerCheckpoint(spark, create_scratch_folder(spark, "polling"))
    response_paths = []
    requests = _dealt(
        _build_schedule(lines, clock, pace),
        clock,
        workers or spark.sparkContext.defaultParallelism,
    )
    schedule_path = checkpoint.store(requests, "requests", partitionBy="slot")
    # Collects only one row per batch.
    slots = sorted(
        checkpoint.load(_SLOT_SCHEMA, schedule_path)
        .groupBy("slot")
        .min("due")
        .collect()
    )

    def schedule_batch(batch_no: int, delay: int) -> None:
        slot, due = slots[batch_no - 1] if batch_no <= len(slots) else (None, None)
        checkpoint.record(
            turn=batch_no,
            requests=f"{schedule_path}/slot={slot}",
            answers=None,
            due=due,
            shift=delay,
        )

    def fetch_latest_bar(request: dict) -> pa.Table:
        bars = to_bars_table(provider(request["symbol"]))
        return bars.sort_by("bar_time")[-1:] if len(bars) > 1 else bars

    def commit_batch(batch: MicroBatch) -> None:
        publish_quotes(batch.rows, topic, batch.label)
        max_delay = F.max(F.unix_micros("asked_at") - F.col("due"))
        status_stats = (
            _with_status(batch.rows)
            .groupBy("status")
            .agg(F.count("*"), max_delay)
            .collect()
        )
        log.info(
            "turn %d: %s",
            checkpoint.state["turn"],
            {status: count for status, count, _ in status_stats},
        )
        response_paths.append(checkpoint.state["answers"])
        schedule_batch(
            checkpoint.state["turn"] + 1, delay=max(delay for *_, delay in status_stats)
        )

    schedule_batch(1, delay=0)
    # Stored bars use a single thread: they have no request latency and cache one symbol at a time.
    checkpoint.run(
        _REQUEST_SCHEMA,
        fetch_latest_bar,
        clock,
        _timing_from_state,
        commit_batch,
        stop,
        threads if provider is source else 1,
    )
    requests = _with_status(
        checkpoint.load(build_response_schema(_REQUEST_SCHEMA), *response_paths)
    )
    started_at = F.timestamp_micros("start")
    request_log = requests.withColumns(
        {"started_at": started_at, "session_date": session_date(started_at)}
    )
    return request_log.drop("start", "poller", "due", "is_last")


def _timing_from_state(state: State) -> PollTiming | None:
    return (
        None
        if state["due"] is None
        else PollTiming(state["due"] + state["shift"], state["shift"])
    )


def _with_status(responses: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("volume").isNotNull(), "sent")
        .when(F.col("bar_time").isNotNull() | F.col("error").isNotNull(), "failed")
        .otherwise("no_data")
    )
    return responses.withColumn("status", status)


def _build_schedule(lines: DataFrame, clock: Clock, pace: Pace) -> DataFrame:
    """Generate every request within the run limit, with its ``due`` time and batch ``slot``.

    In replay, a slot is one cycle. In real time it is a fixed time window, and each cycle starts in a new
    slot. A long list therefore spans several slots and delays neither other lists nor its own quotes.
    """
    indexed_lines = (
        Series.of(
            lines.select("line_id", "list_name", "symbol"), ["list_name"], ["line_id"]
        )
        .with_place()
        .rows()
    )
    interval = round(pace.interval * MICROS_PER_SECOND)
    min_cycle_length = max(round(pace.cycle * MICROS_PER_SECOND), interval, 1)
    cycle_length = F.greatest(
        (F.col("last_place") + 1) * interval, F.lit(min_cycle_length)
    )
    cycles = F.sequence(
        F.lit(1),
        (F.floor(round(pace.run_limit * MICROS_PER_SECOND) / cycle_length) + 1).cast(
            "int"
        ),
    )
    with_start = indexed_lines.withColumn(
        "start", F.explode(F.lit(clock.starts()).cast("array<bigint>"))
    )
    cycle_start = (F.col("cycle_no") - 1) * cycle_length
    due_offset = cycle_start + F.col("place") * interval
    slot_length = min(
        max(round(pace.hold * MICROS_PER_SECOND), interval, 1), min_cycle_length
    )
    realtime_slot = F.greatest(
        floor_div(due_offset, slot_length), -floor_div(-cycle_start, slot_length)
    )
    return with_start.withColumn("cycle_no", F.explode(cycles)).withColumns(
        {
            "poller": F.xxhash64("list_name", "start"),
            "due": F.col("start") + due_offset,
            "slot": realtime_slot if clock.is_real else F.col("cycle_no"),
        }
    )


def _dealt(requests: DataFrame, clock: Clock, workers: int) -> DataFrame:
    """Partition requests by poller in real time, since each poller is sequential; otherwise range-partition by symbol."""
    requests = requests.select("slot", *_REQUEST_SCHEMA.names)
    if clock.is_real:
        return requests.repartition(workers, "poller").sortWithinPartitions(
            "slot", "due", "line_id"
        )
    return requests.repartitionByRange(
        workers, "symbol", "line_id"
    ).sortWithinPartitions("slot", "symbol")
