"""Run a poller on the ``sources.requests`` source: fetch, persist and publish before scheduling the next poll."""

from collections.abc import Callable
from dataclasses import replace
from threading import Event
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.sources.clocks import Clock
from tickloom.sources.files import ArrowLocation, Location, OwnFolder, save
from tickloom.sources.following import create_python_stream
from tickloom.sources.journal import Journal, Note, State
from tickloom.sources.requests import RequestReader, PollTiming, build_response_schema
from tickloom.streaming.batches import MicroBatch, run_until, start_foreach_batch

POLL_SECONDS = 0.1


class PollerCheckpoint:
    """A poller's checkpoint directory.

    Its state tracks the next poll number (``turn``), that poll's ``requests`` and any persisted responses (``answers``).
    """

    def __init__(self, spark: SparkSession, progress: str):
        self._spark = spark
        self._home = Location(spark, progress)
        self._journal = Journal(self._home)
        self._last = self._journal.last()
        self._own: list[OwnFolder] = []

    @property
    def state(self) -> State:
        return {"turn": 1, "requests": None, "answers": None, **self._last.state}

    def record(self, **changes: Any) -> None:
        """Update the state atomically. A concurrent poller on the same directory is rejected."""
        self._last = self._journal.add(
            self._last, Note(state={**self.state, **changes})
        )

    def store(self, df: DataFrame, purpose: str, **options: Any) -> str:
        """Write ``df`` to a new subdirectory of the checkpoint and return the subdirectory's name."""
        self._own.append(directory := self._home.new_folder(purpose))
        save(df, directory.path, **options)
        return directory.name

    def load(self, schema: pa.Schema, *names: str) -> DataFrame:
        paths = [(self._home / name).path for name in names]
        return self._spark.read.schema(from_arrow_schema(schema)).parquet(*paths)

    def discard_finished(self) -> None:
        """Delete the directories this run wrote for completed polls."""
        for directory in [
            owned for owned in self._own if owned.name not in self.state.values()
        ]:
            directory.remove()
            self._own.remove(directory)

    def run(
        self,
        request_schema: pa.Schema,
        fetch: Callable[[dict], pa.Table],
        clock: Clock,
        get_timing: Callable[[State], PollTiming | None],
        complete_poll: Callable[[MicroBatch], None],
        stop_event: Event | None = None,
        threads: int = 1,
    ) -> None:
        """Run one micro-batch per poll until no polls remain or ``stop_event`` is set; see ``RequestReader``.

        ``complete_poll`` publishes a poll's responses and records the next poll. Responses are persisted before
        it is called, so after a restart it receives the same ones even if the provider's data has changed.
        """
        response_schema = build_response_schema(request_schema)
        done_event = Event()

        def process_batch(batch: MicroBatch) -> None:
            if batch.number + 1 > self.state["turn"]:
                raise RuntimeError(
                    f"the checkpoint in {self._home.path} is ahead of its journal"
                )
            if batch.number + 1 == self.state["turn"]:
                if not self.state["answers"]:
                    self.record(answers=self.store(batch.rows, "answers"))
                complete_poll(
                    replace(
                        batch, rows=self.load(response_schema, self.state["answers"])
                    )
                )

        def check_stop_condition() -> None:
            if not get_timing(self.state) or (stop_event and stop_event.is_set()):
                done_event.set()

        if get_timing(self.state):
            reader = RequestReader(
                ArrowLocation(self._home.qualified()),
                request_schema,
                fetch,
                clock,
                get_timing,
                threads,
            )
            responses = create_python_stream(
                self._spark, reader, from_arrow_schema(response_schema)
            )
            run_until(
                start_foreach_batch(
                    responses,
                    process_batch,
                    (self._home / "checkpoint").path,
                    POLL_SECONDS,
                ),
                done_event,
                [check_stop_condition],
            )
