"""Streaming sources that tail the journal of a directory of appended segments (``Pieces``).

Spark's file source lists the whole directory on every poll, cannot count messages, and treats a
rewritten file as new. Here an offset is a journal entry number plus the cumulative message count.
Polling cost is independent of the number of segments, and only segments that added rows are read.
"""

import codecs
import io
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.files import ArrowLocation, generate_unique_name
from tickloom.sources.journal import Journal
from tickloom.sources.pieces import Pieces, locate, names_since

# Minimum and maximum target bytes per task, and the estimated cost in bytes of opening a file.
LEAST_TASK_BYTES = 2**20
MOST_TASK_BYTES = 128 * 2**20
OPENING_BYTES = 2**16
LINE_BATCH_BYTES = 4 * 2**20

_COMPRESSED = (".gz", ".bz2", ".zst")


@dataclass(frozen=True)
class Flush:
    """A running loader flushes when ``messages`` are pending or ``seconds`` have elapsed, whichever comes first."""

    messages: int = 100
    seconds: int = 10


class FileSlice(NamedTuple):
    """A byte range of a file. ``name`` starts at the segment name instead of the root, since segments may move."""

    name: str
    start: int
    stop: int


SliceReader = Callable[[ArrowLocation, FileSlice, pa.Schema], Iterator[pa.RecordBatch]]


def create_python_stream(
    spark: SparkSession, reader: DataSourceStreamReader, schema: StructType
) -> DataFrame:
    """Create a streaming DataFrame from a reader, which is serialized to the workers instead of rebuilt from options."""
    source_name = generate_unique_name("tickloom").replace("-", "_")

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return reader

    # Without this, an availableNow query would stop after replaying an uncommitted batch.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    spark.dataSource.register(Source)
    return spark.readStream.format(source_name).schema(schema).load()


def stream_appended_rows(
    segments: Pieces,
    schema: str,
    read_slice: SliceReader,
    flush_policy: Flush | None = None,
) -> DataFrame:
    """Stream the directory's content as of the first start, followed by each appended row exactly once."""
    segments.take_in()
    spark_schema = StructType.fromDDL(schema)
    base_dir = ArrowLocation(segments.home.qualified())
    reader = AppendStreamReader(
        base_dir,
        to_arrow_schema(spark_schema),
        read_slice,
        flush_policy,
        segments.spark.sparkContext.defaultParallelism,
    )
    return create_python_stream(segments.spark, reader, spark_schema)


class AppendStreamReader(DataSourceStreamReader):
    """Reads appended files with PyArrow. With a ``flush_policy``, the offset advances only when a flush is due."""

    def __init__(
        self,
        base_dir: ArrowLocation,
        schema: pa.Schema,
        read_slice: SliceReader,
        flush_policy: Flush | None,
        parallelism: int,
    ):
        self._journal = Journal(base_dir)
        self._schema = schema
        self._read = read_slice
        self._cores = parallelism
        self._flush = flush_policy or Flush(messages=0)
        self._offered: dict | None = None
        self._offered_at = 0.0

    def initialOffset(self) -> dict:
        return {"note": None, "count": 0}

    def latestOffset(self) -> dict:
        last_entry = self._journal.last_settled()
        latest_offset = {
            "note": last_entry.number,
            "count": last_entry.state.get("count", 0),
        }
        if latest_offset != self._offered and self._is_due(latest_offset):
            self._offered, self._offered_at = latest_offset, time.monotonic()
        return self._offered

    def _is_due(self, latest_offset: dict) -> bool:
        if (
            self._offered is None
            or latest_offset["count"] - self._offered["count"] >= self._flush.messages
        ):
            return True
        return time.monotonic() - self._offered_at >= self._flush.seconds

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if "note" not in start or "note" not in end:
            raise ValueError(
                f"this progress was saved by a stream that listed the files of {self._journal.home.path}"
            )
        segment_names = names_since(self._journal, start["note"], end["note"])
        segment_locations = zip(
            segment_names, locate(self._journal, segment_names), strict=True
        )
        sizes = {
            f"{segment}{suffix}": size
            for segment, location in segment_locations
            for suffix, size in location.file_sizes().items()
        }
        bytes_per_core = (
            sum(sizes.values()) + OPENING_BYTES * len(sizes)
        ) // self._cores
        return list(
            map(
                InputPartition,
                _dealt(
                    sizes, min(max(bytes_per_core, LEAST_TASK_BYTES), MOST_TASK_BYTES)
                ),
            )
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files = locate(self._journal, (part.name for part in partition.value))
        for file, part in zip(files, partition.value, strict=True):
            yield from self._read(file, part, self._schema)


def _dealt(sizes: dict[str, int], task_bytes: int) -> Iterator[list[FileSlice]]:
    """Pack files into partitions of about ``task_bytes``, splitting large uncompressed files and combining small ones."""
    slices, partition_bytes = [], 0
    for name, size in sizes.items():
        split_bytes = size + 1 if name.endswith(_COMPRESSED) else task_bytes
        for start in range(0, size, split_bytes):
            slices.append(FileSlice(name, start, min(start + split_bytes, size)))
            if (
                partition_bytes := partition_bytes
                + slices[-1].stop
                - start
                + OPENING_BYTES
            ) >= task_bytes:
                yield slices
                slices, partition_bytes = [], 0
    if slices:
        yield slices


def parquet_rows(
    file: ArrowLocation, part: FileSlice, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the Parquet row groups assigned to the slice. Columns missing from the file are filled with nulls."""
    with file.open() as source:
        parquet_file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
        num_groups = parquet_file.num_row_groups
        file_columns = {name.lower(): name for name in parquet_file.schema_arrow.names}
        row_groups = [
            group
            for group in range(num_groups)
            if part.start <= group * source.size() // num_groups < part.stop
        ]
        selected_columns = [
            file_columns[name] for name in schema.names if name in file_columns
        ]
        for batch in (
            parquet_file.iter_batches(
                row_groups=row_groups, columns=selected_columns, use_threads=False
            )
            if row_groups
            else ()
        ):
            columns = (
                (
                    batch[file_columns[name]]
                    if name in file_columns
                    else pa.nulls(len(batch))
                )
                for name in schema.names
            )
            yield pa.record_batch(list(columns), schema.names).cast(schema)


def line_records(
    file: ArrowLocation, part: FileSlice, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the lines that start in the slice as topic records, with a null ID and the file's mtime as the send time."""
    is_compressed = part.name.endswith(_COMPRESSED)
    sent_at = pa.scalar(file.modified_at(), schema.types[1])
    with io.BufferedReader(
        file.open_decompressed() if is_compressed else file.open(), 2**18
    ) as source:
        position = (
            source.seek(part.start - 1) + len(source.readline()) if part.start else 0
        )
        while is_compressed or position < part.stop:
            bytes_to_read = (
                LINE_BATCH_BYTES
                if is_compressed
                else min(LINE_BATCH_BYTES, part.stop - position)
            )
            if not (block := source.read(bytes_to_read - 1) + source.readline()):
                return
            lines = (
                block if position else block.removeprefix(codecs.BOM_UTF8)
            ).splitlines()
            yield pa.record_batch(
                [
                    pa.nulls(len(lines), pa.int64()),
                    pa.repeat(sent_at, len(lines)),
                    lines,
                ],
                schema,
            )
            position += len(block)
