"""A quote provider backed by stored bars, for replaying pollers over historical data."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.prices import coerce_ohlcv
from tickloom.functions.times import MICROS_PER_SECOND, MINUTE
from tickloom.operators.bars import BAR_COLUMNS, distinct_bars
from tickloom.operators.skew import choose_partition_count
from tickloom.sources.clocks import Clock, as_moment
from tickloom.sources.files import ArrowLocation, Location, save
from tickloom.sources.provider import BARS_SCHEMA, EMPTY_BARS
from tickloom.sources.scratch import create_scratch_folder

# Keep row groups small, since a request reads only those that contain its symbol.
_ROW_GROUP_BYTES = 2**20


def store_bars(bars: DataFrame, clock: Clock) -> "StoredBars":
    """Deduplicate bars and write them, sorted by symbol and time, to the shared scratch directory for task lookups."""
    spark = bars.sparkSession
    sort_columns = ("symbol", "bar_time")
    folder = Location(spark, create_scratch_folder(spark, "provider")).qualified()
    valid_df = bars.select(*BAR_COLUMNS).dropna(subset="symbol")
    partitioned_df = valid_df.repartitionByRange(
        choose_partition_count(spark, bars.count())
        or settings.shuffle_partitions(spark),
        *sort_columns
    )
    sorted_df = (
        distinct_bars(partitioned_df)
        .withColumns(coerce_ohlcv())
        .sortWithinPartitions(*sort_columns)
    )
    save(sorted_df, folder, mode="append", **{"parquet.block.size": _ROW_GROUP_BYTES})
    file_symbols_df = (
        spark.read.schema("symbol string")
        .parquet(folder)
        .select("_metadata.file_name", "symbol")
        .distinct()
    )
    file_ranges = (
        file_symbols_df.groupBy("file_name")
        .agg(F.min("symbol"), F.max("symbol"))
        .collect()
    )
    return StoredBars(
        ArrowLocation(folder),
        sorted(
            (min_symbol, max_symbol, file_name)
            for file_name, min_symbol, max_symbol in file_ranges
        ),
        clock,
    )


def _get_symbol_range(file: pq.ParquetFile, group: int) -> tuple[str, str]:
    """Return a row group's min and max symbol, reading the column if Parquet omitted statistics for very long strings."""
    stats = (
        file.metadata.row_group(group)
        .column(file.schema.names.index("symbol"))
        .statistics
    )
    if stats and stats.has_min_max:
        return stats.min, stats.max
    symbols = file.read_row_group(group, ["symbol"], use_threads=False)["symbol"]
    return symbols[0].as_py(), symbols[-1].as_py()


class _BarFile:
    """A Parquet file of bars sorted by symbol. Caches the most recently read row group."""

    def __init__(self, location: ArrowLocation):
        self.location = location
        with location.open() as file:
            parquet_file = pq.ParquetFile(file)
            self._footer = parquet_file.metadata
            self._spans = [
                _get_symbol_range(parquet_file, group)
                for group in range(parquet_file.num_row_groups)
            ]
        self._group = None
        self._bars = EMPTY_BARS
        self._places = {}

    def bars_of(self, symbol: str) -> list[pa.Table]:
        row_groups = (
            group
            for group, (min_symbol, max_symbol) in enumerate(self._spans)
            if min_symbol <= symbol <= max_symbol
        )
        return [self._bars_in(group, symbol) for group in row_groups]

    def _bars_in(self, group: int, symbol: str) -> pa.Table:
        if group != self._group:
            with self.location.open() as file:
                table = pq.ParquetFile(file, metadata=self._footer).read_row_group(
                    group, use_threads=False
                )
            symbol_runs = pc.run_end_encode(table["symbol"].combine_chunks())
            run_ends = symbol_runs.run_ends.to_pylist()
            self._places = dict(
                zip(
                    symbol_runs.values.to_pylist(),
                    map(slice, [0, *run_ends], run_ends),
                    strict=True,
                )
            )
            self._group, self._bars = group, table.select(BARS_SCHEMA.names).cast(
                BARS_SCHEMA
            )
        return self._bars[self._places.get(symbol, slice(0))]


class StoredBars:
    """Serves the bars from before the clock's current time, caching one symbol and one row group at a time.

    ``file_ranges`` is a sorted list of ``(min_symbol, max_symbol, file_name)`` tuples. Requesting
    symbols in sorted order reads each row group only once.
    """

    def __init__(
        self,
        folder: ArrowLocation,
        file_ranges: list[tuple[str, str, str]],
        clock: Clock,
    ):
        self._folder = folder
        self._spans = file_ranges
        self._clock = clock
        self._file: _BarFile | None = None
        self._symbol = None
        self._bars = EMPTY_BARS
        self._times = np.empty(0, np.int64)

    def newest(self, symbol: str) -> pa.Table:
        """Return the symbol's latest completed bar, meaning one that started at least a minute ago."""
        stop = self._count_up_to(symbol, self._clock.now() - MINUTE * MICROS_PER_SECOND)
        return self._bars[max(stop - 1, 0) : stop]

    def after(self, symbol: str, last_bar_time: datetime | None) -> pa.Table:
        """Return the symbol's bars that started after ``last_bar_time`` (if given) and before the current time."""
        start = (
            0
            if last_bar_time is None
            else self._count_up_to(symbol, as_moment(last_bar_time))
        )
        stop = self._count_up_to(symbol, self._clock.now() - 1)
        return self._bars[start:stop]

    def _count_up_to(self, symbol: str, cutoff_micros: int) -> int:
        if symbol != self._symbol:
            self._symbol, self._bars = symbol, self._bars_of(symbol)
            self._times = self._bars["bar_time"].cast(pa.int64()).to_numpy()
        return int(self._times.searchsorted(cutoff_micros, side="right"))

    def _bars_of(self, symbol: str) -> pa.Table:
        start = bisect_left(self._spans, symbol, key=lambda file_range: file_range[1])
        stop = bisect_right(self._spans, symbol, key=lambda file_range: file_range[0])
        tables = []
        for *_, file_name in self._spans[start:stop]:
            location = self._folder / file_name
            if not self._file or self._file.location.path != location.path:
                self._file = _BarFile(location)
            tables += self._file.bars_of(symbol)
        return pa.concat_tables(tables or [EMPTY_BARS])
