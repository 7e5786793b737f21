"""A streaming source that polls a quote provider. Each micro-batch is one polling round (``turn``).

A job writes a round's requests to Parquet and records their location in the journal of its progress
folder. The source's offset is the round number. A round becomes available once it is due, and is
read with one task per file. The job plans the next round only after publishing the current one, so
rounds stay in order and no request depends on task parallelism. Requests are I/O-bound, so with a
real-time clock the pollers that share a task can run concurrently.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSourceStreamReader, InputPartition

from tickloom.sources.clocks import Clock
from tickloom.sources.files import ArrowLocation
from tickloom.sources.journal import Journal, State
from tickloom.sources.provider import BARS_SCHEMA, describe

MAX_REQUESTS_PER_READ = 4096
MAX_BUFFERED_BARS = 2**16

_RESULT_SCHEMA = pa.schema(
    [
        ("asked_at", BARS_SCHEMA.types[0]),
        *BARS_SCHEMA,
        ("error", pa.string()),
        ("is_last", pa.bool_()),
    ]
)
_NULL_BAR = pa.Table.from_pylist([{}], BARS_SCHEMA)


class PollTiming(NamedTuple):
    """The due time of a polling round, and the shift to add to each of its requests' ``due`` times."""

    due: int
    shift: int


class RequestResult(NamedTuple):
    """The result of one request. ``place`` is the request's index in its record batch."""

    place: int
    asked_at: int
    bars: pa.Table
    error: str | None


def build_response_schema(requests: pa.Schema) -> pa.Schema:
    """Return the output schema.

    Each request yields one row per bar, or a single row if it has no bars. ``is_last`` marks its last row.
    """
    return pa.schema([*requests, *_RESULT_SCHEMA])


class RequestReader(DataSourceStreamReader):
    """Stream reader that executes the scheduled requests of each polling round.

    ``fetch_bars`` returns a ``BARS_SCHEMA`` table for a request. ``get_timing`` derives the round's
    timing from the journal state, and returns None once polling is finished.

    Each request has a ``poller`` and a ``due`` time. A late request delays its poller's subsequent
    requests by the same amount, which preserves their spacing. With a real-time clock, a task
    distributes its pollers across ``threads`` threads; a poller never has two requests in flight.
    """

    def __init__(
        self,
        progress: ArrowLocation,
        requests: pa.Schema,
        fetch_bars: Callable[[dict], pa.Table],
        clock: Clock,
        get_timing: Callable[[State], PollTiming | None],
        threads: int = 1,
    ):
        if threads < 1:
            raise ValueError("requests need at least one thread")
        self._journal = Journal(progress)
        self._requests = requests
        self._ask = fetch_bars
        self._clock = clock
        self._timing_of = get_timing
        # A simulated clock can only track the time of one request at a time.
        self._threads = threads if clock.is_real else 1

    def initialOffset(self) -> dict:
        return {"turn": 0}

    def latestOffset(self) -> dict:
        state = self._journal.last().state
        timing = self._timing_of(state)
        is_first = state["turn"] == 1
        is_due = timing and (
            is_first or not self._clock.is_real or timing.due <= self._clock.now()
        )
        return {"turn": state["turn"] if is_due else state["turn"] - 1}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        state = self._journal.last().state
        if state["turn"] != end["turn"]:
            # Spark is replaying a batch that the job has already completed.
            return []
        file_names = (self._journal.home / state["requests"]).file_sizes()
        return [
            InputPartition((state["requests"] + name, self._timing_of(state).shift))
            for name in file_names
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file_name, shift = partition.value
        poller_shifts: dict[int, int] = {}
        with (self._journal.home / file_name).open() as file:
            for batch in pq.ParquetFile(file).iter_batches(
                MAX_REQUESTS_PER_READ, use_threads=False
            ):
                requests, results, buffered_bars = (
                    batch.select(self._requests.names).cast(self._requests),
                    [],
                    0,
                )
                workers = [
                    self._in_turn(assigned, shift, poller_shifts)
                    for assigned in _assign_to_workers(requests, self._threads)
                ]
                for count, result in enumerate(
                    workers[0] if len(workers) == 1 else _iter_concurrently(workers), 1
                ):
                    results.append(result)
                    if (
                        buffered_bars := buffered_bars + len(result.bars)
                    ) >= MAX_BUFFERED_BARS or count == len(requests):
                        yield from self._rows(requests, results)
                        results, buffered_bars = [], 0

    def _in_turn(
        self,
        requests_by_index: dict[int, dict],
        shift: int,
        poller_shifts: dict[int, int],
    ) -> Iterator[RequestResult]:
        """Execute requests sequentially, recording the delay of late pollers in ``poller_shifts``."""
        for index, request in requests_by_index.items():
            now = self._clock.wait_until(
                request["due"] + poller_shifts.get(request["poller"], shift)
            )
            if now > request["due"] + shift:
                poller_shifts[request["poller"]] = now - request["due"]
            yield RequestResult(index, now, *self._answer(request))

    def _answer(self, request: dict) -> tuple[pa.Table, str | None]:
        try:
            bars = self._ask(request)
        except Exception as error:
            return _NULL_BAR, describe(error)
        return bars if len(bars) else _NULL_BAR, None

    def _rows(
        self, requests: pa.RecordBatch, results: list[RequestResult]
    ) -> list[pa.RecordBatch]:
        request_indices, request_times, bar_tables, errors = zip(*results, strict=True)
        result_indices = np.repeat(np.arange(len(results)), list(map(len, bar_tables)))
        columns = [
            *requests.take(np.take(request_indices, result_indices)).columns,
            pa.array(np.take(request_times, result_indices)).cast(BARS_SCHEMA.types[0]),
            *pa.concat_tables(bar_tables).combine_chunks().columns,
            pa.array(errors, pa.string()).take(result_indices),
            np.diff(result_indices, append=-1) != 0,
        ]
        return pa.table(columns, build_response_schema(self._requests)).to_batches()


def _assign_to_workers(
    requests: pa.RecordBatch, num_workers: int
) -> list[dict[int, dict]]:
    """Assign pollers round-robin to at most ``num_workers`` workers and return each worker's requests by index."""
    poller_indices = {}
    assignments = defaultdict(dict)
    for index, request in enumerate(requests.to_pylist()):
        assignments[
            poller_indices.setdefault(request["poller"], len(poller_indices))
            % num_workers
        ][index] = request
    return list(assignments.values())


def _iter_concurrently(
    workers: list[Iterator[RequestResult]],
) -> Iterator[RequestResult]:
    """Yield results as they complete. Each worker prefetches at most one result, which bounds memory use."""
    with ThreadPoolExecutor(max(len(workers), 1)) as pool:
        in_flight = {pool.submit(next, worker, None): worker for worker in workers}
        while in_flight:
            for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                worker = in_flight.pop(future)
                if result := future.result():
                    in_flight[pool.submit(next, worker, None)] = worker
                    yield result
