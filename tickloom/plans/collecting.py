"""Incrementally collect every minute bar for each symbol, unlike the poller, which samples only the latest."""

import logging
from threading import Event

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.sources.appends import ParquetTable
from tickloom.sources.clocks import Clock, WallClock, micros_to_datetime
from tickloom.sources.journal import State
from tickloom.sources.provider import EMPTY_BARS, HistoryProvider, to_bars_table
from tickloom.sources.replay import store_bars
from tickloom.sources.requests import PollTiming
from tickloom.sources.scratch import materialize
from tickloom.sources.topic import Topic, publish_quotes
from tickloom.streaming.batches import MicroBatch
from tickloom.streaming.turns import PollerCheckpoint

log = logging.getLogger(__name__)

CYCLE_SECONDS = 60
PROBLEM_SCHEMA = "cycle_no int, symbol string, asked_at timestamp, bar_time timestamp, problem string"

# A cycle's requests also store the per-symbol offsets: ``after`` is the timestamp of the last bar received.
_REQUEST_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "after": pa.int64(),
        "is_listed": pa.bool_(),
        "poller": pa.int32(),
        "due": pa.int32(),
    }
)


def collection_problems_table(
    spark: SparkSession, checkpoint_path: str
) -> ParquetTable:
    """Return the table of failed requests, with their errors, and of bars skipped as ``no_volume``."""
    return ParquetTable(spark, f"{checkpoint_path}/problems", PROBLEM_SCHEMA)


def collect_new_bars(
    symbols: DataFrame,
    source: DataFrame | HistoryProvider,
    topic: Topic,
    checkpoint_path: str,
    clock: Clock = WallClock(),
    *,
    cycle_seconds: float = CYCLE_SECONDS,
    cycles: int | None = None,
    workers: int | None = None,
    threads: int = 1,
    stop: Event | None = None,
) -> None:
    """Fetch each symbol's bars after its last offset in cycles, publishing each cycle before starting the next.

    ``source`` is a provider or a DataFrame of bars. A failed request leaves its offset unchanged, so the
    next cycle catches up. Bars that the provider resends are deduplicated. The job ends after ``cycles``,
    when the clock runs out, or when ``stop`` is set. A rerun resumes from the offsets in ``checkpoint_path``,
    even for symbols that were temporarily off the ticker lists. Each of the ``workers`` tasks (one per
    core by default) makes up to ``threads`` concurrent provider requests.
    """
    spark = symbols.sparkSession
    provider = (
        store_bars(source, clock).after if isinstance(source, DataFrame) else source
    )
    checkpoint = PollerCheckpoint(spark, checkpoint_path)
    problems = collection_problems_table(spark, checkpoint_path)
    # Materialize the symbols because the ticker files may be replaced while the job runs.
    listed_symbols = materialize(symbols.select("symbol").distinct())
    last_cycle = None if cycles is None else checkpoint.state["turn"] + cycles - 1

    def store_requests(offsets: DataFrame) -> str:
        return checkpoint.store(
            _requests(
                listed_symbols,
                offsets,
                workers or spark.sparkContext.defaultParallelism,
            ),
            "requests",
        )

    def get_poll_timing(state: State) -> PollTiming | None:
        due = clock.cycle_start(
            state["turn"],
            state["last_start"] + round(cycle_seconds * MICROS_PER_SECOND),
        )
        return (
            None
            if due is None or (last_cycle is not None and state["turn"] > last_cycle)
            else PollTiming(due, due)
        )

    def fetch_new_bars(request: dict) -> pa.Table:
        if not request["is_listed"]:
            return EMPTY_BARS
        offset = request["after"]
        bars = to_bars_table(
            provider(
                request["symbol"],
                None if offset is None else micros_to_datetime(offset),
            )
        )
        bar_times, first_indices = np.unique(
            bars["bar_time"].cast(pa.int64()).to_numpy(), return_index=True
        )
        return bars.take(
            first_indices if offset is None else first_indices[bar_times > offset]
        )

    def commit_batch(batch: MicroBatch) -> None:
        responses = batch.rows
        cycle_no = checkpoint.state["turn"]
        publish_quotes(responses, topic, batch.label)
        metrics = (
            F.count("volume"),
            F.count("bar_time"),
            F.count("error"),
            F.min(F.unix_micros("asked_at")),
        )
        sent, received, failed, started_at = responses.agg(*metrics).first()
        if failed or received > sent:
            problems.append_once(_extract_problems(responses, cycle_no), batch.label)
        log.info(
            "cycle %d sent %d bars and skipped %d; %d requests failed",
            cycle_no,
            sent,
            received - sent,
            failed,
        )
        next_offset = F.coalesce(F.unix_micros("bar_time"), "after").alias("after")
        requests_path = store_requests(
            responses.where("is_last").select("symbol", next_offset)
        )
        checkpoint.record(
            turn=cycle_no + 1,
            requests=requests_path,
            answers=None,
            last_start=started_at or clock.now(),
        )
        checkpoint.discard_finished()

    problems.create_if_absent()
    if not checkpoint.state["answers"]:
        offsets = checkpoint.load(
            _REQUEST_SCHEMA, *filter(None, [checkpoint.state["requests"]])
        ).select("symbol", "after")
        checkpoint.record(
            requests=store_requests(offsets),
            last_start=checkpoint.state.get("last_start", 0),
        )
    checkpoint.run(
        _REQUEST_SCHEMA,
        fetch_new_bars,
        clock,
        get_poll_timing,
        commit_batch,
        stop,
        threads if provider is source else 1,
    )


def _requests(symbols: DataFrame, offsets: DataFrame, workers: int) -> DataFrame:
    """Build one request per symbol that is listed or has an offset, range-partitioned for locality in the stored bars."""
    listed_symbols = symbols.select(
        "symbol",
        F.lit(None).cast("bigint").alias("after"),
        F.lit(True).alias("is_listed"),
    )
    by_symbol = listed_symbols.union(
        offsets.withColumn("is_listed", F.lit(False))
    ).groupBy("symbol")
    requests = by_symbol.agg(
        F.max("after").alias("after"), F.max("is_listed").alias("is_listed")
    )
    partitioned = requests.repartitionByRange(workers, "symbol").sortWithinPartitions(
        "symbol"
    )
    return partitioned.withColumns({"poller": F.hash("symbol"), "due": F.lit(0)})


def _extract_problems(responses: DataFrame, cycle_no: int) -> DataFrame:
    problem = F.coalesce(
        "error",
        F.when(F.col("bar_time").isNotNull() & F.col("volume").isNull(), "no_volume"),
    )
    rows = responses.select(
        F.lit(cycle_no).alias("cycle_no"),
        "symbol",
        "asked_at",
        "bar_time",
        problem.alias("problem"),
    )
    return rows.dropna(subset="problem")
