"""Update tables incrementally from newly ingested rows, without reprocessing the full history."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.frames import LONG_WINDOW_ROWS, standard_indicators
from tickloom.functions.times import session_date
from tickloom.operators.indicators import INDICATOR_COLUMNS, with_indicators
from tickloom.operators.quotes import (
    INDICATOR_INPUT_COLUMNS,
    QUOTE_ORDER,
    ordered_quotes,
    filter_timestamped_quotes,
    select_latest_versions,
)
from tickloom.operators.series import Series
from tickloom.operators.skew import attach
from tickloom.sources.arrivals import arrivals
from tickloom.sources.buckets import SymbolBuckets, list_bucket_partitions
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.tables import AppendTable, retry_on_rewrite
from tickloom.sources.versioned import STATE, ProgressMarkers, VersionedTable

log = logging.getLogger(__name__)

_CELL = ["symbol", "day"]
_TAIL_ROWS = LONG_WINDOW_ROWS - 1


def _event_day() -> Column:
    return session_date("event_time")


def _count_by_symbol_and_day(quotes: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the row ``count`` and any additional aggregates per symbol and day."""
    return quotes.groupBy("symbol", _event_day().alias("day")).agg(
        F.count("*").alias("count"), *aggregates
    )


def _sum_counts_by_symbol(counts: DataFrame, *aggregates: Column) -> DataFrame:
    """Roll up counts by symbol, with any additional aggregates, for use as the ``sizes`` of a ``Series``."""
    return counts.groupBy("symbol").agg(F.sum("count").alias("count"), *aggregates)


class IndicatorStore:
    """Indicator table with one row per ingested raw row, partitioned by trading day and symbol bucket.

    Each symbol's last 19 rows, its *tail*, are kept as state. New rows that all sort after the tail are
    on time: they need no other history and are simply appended. Partitions are compacted every few dozen batches.

    A late-arriving row changes the next 19 rows, which in turn need the previous 19 as lookback. An auxiliary
    table of row counts per symbol and day identifies the days containing those rows, even for thinly
    traded symbols, so only those days of the symbol's bucket are read and rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._buckets = SymbolBuckets(spark, path)
        self._cell_partition = self._buckets.partition(F.col("day"))
        self._tail_partition = F.concat(F.lit(STATE), self._buckets.bucket)
        partition = F.when(F.col("is_tail"), self._tail_partition).otherwise(
            self._buckets.partition(_event_day())
        )
        rows_schema = f"{schemas.INDICATORS}, ingest_at timestamp, is_tail boolean"
        self.table = VersionedTable(spark, f"{path}/rows", rows_schema, partition)
        counts_schema = "symbol string, day date, count bigint"
        self._counts = VersionedTable(
            spark, f"{path}/counts", counts_schema, self._cell_partition
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*INDICATOR_COLUMNS)

    def add(self, raw: DataFrame, marks: ProgressMarkers) -> None:
        """Add new raw rows and recompute affected indicators. Rows, tails and progress markers are committed together."""
        if self.table.partitions:
            self.add_quotes(ordered_quotes(raw), marks)
        else:
            quotes = materialize(ordered_quotes(raw)).withColumn("is_new", F.lit(True))
            counts = materialize(_count_by_symbol_and_day(quotes))
            self.table.append(
                _compute_new_rows_and_tails(quotes, _sum_counts_by_symbol(counts)),
                marks,
            )
            # If the job stops between these two writes, the counts are rebuilt from the rows on demand.
            self._counts.seed(self.table, counts)

    def add_quotes(self, quotes: DataFrame, marks: ProgressMarkers) -> None:
        """Like ``add``, but for rows already transformed by ``ordered_quotes``."""
        new_quotes = materialize(quotes)
        sort_key = F.struct(*QUOTE_ORDER)
        # A single pass over the batch yields its buckets, late symbols, affected days and row counts.
        batch_counts = materialize(
            _count_by_symbol_and_day(new_quotes, F.min(sort_key).alias("first_new"))
        )
        replaced_partitions = [
            name
            for (name,) in batch_counts.select(self._tail_partition)
            .distinct()
            .collect()
        ]
        tails = self.table.read(replaced_partitions).select(
            *new_quotes.columns, F.lit(False).alias("is_new")
        )
        combined = tails.union(new_quotes.withColumn("is_new", F.lit(True)))
        tail_counts = tails.select(
            "symbol", F.lit(1).alias("count"), sort_key.alias("in_tail")
        )
        counts = batch_counts.unionByName(tail_counts, allowMissingColumns=True)
        is_late = (F.min("first_new") < F.max("in_tail")).alias("is_late")
        symbol_stats = _sum_counts_by_symbol(counts, is_late, F.min("day").alias("day"))
        late = materialize(symbol_stats.where("is_late").select("symbol", "day"))

        if late.isEmpty():
            rows = _compute_new_rows_and_tails(combined, _sum_counts_by_symbol(counts))
        else:
            join_types = ("left_anti", "left_semi")
            on_time_quotes, late_quotes = (
                attach(combined, late.select("symbol"), ["symbol"], how, stored=True)
                for how in join_types
            )
            symbol_days = materialize(self._cells_around(batch_counts, late))
            rewritten, partitions = self._restated(
                late_quotes.where("is_new").drop("is_new"), symbol_days
            )
            rows = _compute_new_rows_and_tails(
                on_time_quotes, symbol_stats.where("is_late IS NOT TRUE")
            )
            rows = rows.unionByName(rewritten, allowMissingColumns=True)
            rows = rows.unionByName(
                _select_tail_rows(late_quotes), allowMissingColumns=True
            )
            replaced_partitions = replaced_partitions + partitions
        self.table.append(rows, marks, replacing=replaced_partitions)

    def _restated(
        self, late: DataFrame, symbol_days: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Recompute the partitions affected by late symbols' new rows; return their full contents and their names."""
        new_quotes = late.withColumn("day", _event_day())
        changed_days = symbol_days.where("is_changed").select(*_CELL)
        input_partitions, changed_partitions = (
            self.table.partitions_named(df.select(self._cell_partition))
            for df in (symbol_days, changed_days)
        )

        def read_partitions(names: list[str]) -> DataFrame:
            return self.table.read(names).withColumn("day", _event_day())

        def join_symbol_days(df: DataFrame, condition: str, how: str) -> DataFrame:
            """Join only to symbol-days with stored rows. There are just a few per symbol, regardless of batch size."""
            return attach(
                df,
                symbol_days.where("stored > 0").where(condition).select(*_CELL),
                _CELL,
                how,
                stored=True,
            )

        history = materialize(
            join_symbol_days(
                read_partitions(input_partitions), "true", "left_semi"
            ).select(*new_quotes.columns)
        )
        series = Series.of(
            history.unionByName(new_quotes),
            ["symbol"],
            QUOTE_ORDER,
            sizes=_sum_counts_by_symbol(symbol_days),
        )
        recomputed = join_symbol_days(
            with_indicators(series).rows(), "is_changed IS NOT TRUE", "left_anti"
        )
        unchanged = join_symbol_days(
            read_partitions(changed_partitions), "is_changed", "left_anti"
        )
        return (
            unchanged.unionByName(recomputed.withColumn("is_tail", F.lit(False))),
            changed_partitions,
        )

    def _cells_around(self, batch_counts: DataFrame, late: DataFrame) -> DataFrame:
        """Find the days of ``late`` symbols whose rows may change (``is_changed``) or are needed as lookback."""
        self._counts.derive(self.table, _count_by_symbol_and_day)
        buckets = self._buckets.first_days(late, F.col("day"))
        stored_counts = self._counts.read(
            list_bucket_partitions(self._counts, buckets, whole_history=True)
        )
        stored_counts = stored_counts.withColumn("stored", F.col("count"))
        counts = stored_counts.unionByName(
            batch_counts.select(*_CELL, "count", F.lit(0).alias("stored"))
        )
        counts = attach(
            counts, late.select("symbol"), ["symbol"], "left_semi", stored=True
        )
        totals = (F.sum(name).alias(name) for name in ("count", "stored"))
        symbol_days = counts.groupBy(*_CELL).agg(*totals)

        # One row per symbol and day, so window partition size is bounded by the number of days.
        asc_window = Window.partitionBy("symbol").orderBy("day")
        desc_window = Window.partitionBy("symbol").orderBy(F.desc("day"))
        has_new = F.col("count") > F.col("stored")
        end_offset = F.sum("stored").over(asc_window)
        with_offsets = symbol_days.withColumns(
            {"start": end_offset - F.col("stored"), "end": end_offset}
        )
        rows_since_new = F.col("start") - F.max(F.when(has_new, F.col("end"))).over(
            asc_window
        )
        rows_until_new = F.min(F.when(has_new, F.col("start"))).over(
            desc_window
        ) - F.col("end")
        flagged = with_offsets.select(
            *_CELL,
            "count",
            "stored",
            (rows_since_new < LONG_WINDOW_ROWS - 1).alias("is_changed"),
            (rows_until_new < LONG_WINDOW_ROWS - 1).alias("is_needed"),
        )
        return flagged.where(F.col("is_changed") | F.col("is_needed"))


def _select_tail_rows(quotes: DataFrame) -> DataFrame:
    """Return each symbol's last rows, flagged ``is_tail``. Tasks emit only their local top N, which avoids skew."""
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(*map(F.desc, QUOTE_ORDER))
    )
    tail_rows = quotes.withColumn("from_end", recency_rank).where(
        F.col("from_end") <= _TAIL_ROWS
    )
    return tail_rows.select("symbol", *QUOTE_ORDER, F.lit(True).alias("is_tail"))


def _compute_new_rows_and_tails(quotes: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the ``is_new`` rows with indicators, plus ``is_tail`` copies of each symbol's last rows, in one window pass."""

    def flag_tail_rows(window: WindowSpec) -> dict[str, Column]:
        return {"is_near_end": F.lead("is_new", _TAIL_ROWS).over(window).isNull()}

    series = Series.of(quotes, ["symbol"], [*QUOTE_ORDER, "is_new"], sizes=sizes)
    rows = series.with_frames(
        standard_indicators, flag_tail_rows, before=_TAIL_ROWS, after=_TAIL_ROWS
    ).rows()
    stacked = rows.selectExpr(
        "*", "stack(2, false, is_new, true, is_near_end) AS (is_tail, is_kept)"
    )
    return stacked.where("is_kept").drop("is_new", "is_near_end", "is_kept")


def refresh_indicators(
    raw: DataFrame | AppendTable, path: str, recheck_days: int | None = None
) -> int:
    """Add the raw rows ingested since the last refresh to an ``IndicatorStore``; return the number added.

    Flushes may arrive out of order; see ``sources.arrivals``, which also explains ``recheck_days``. Database
    reads fetch only new rows and five columns. A Parquet table may be compacted or archived concurrently.
    """
    count = retry_on_rewrite(raw, lambda: _refresh(raw, path, recheck_days))
    log.info("refreshed %s with %d new rows", path, count)
    return count


def _refresh(raw: DataFrame | AppendTable, path: str, recheck_days: int | None) -> int:
    store = IndicatorStore(
        raw.sparkSession if isinstance(raw, DataFrame) else raw.spark, path
    )
    count = 0
    with scratch_scope():
        if increment := arrivals(
            raw, INDICATOR_INPUT_COLUMNS, store.table.marks, recheck_days
        ):
            quotes, count = increment.new_rows(store.table.read, ordered_quotes)
            if increment.in_doubt:
                store.add_quotes(quotes, increment.marks)
            else:
                store.add(increment.later, increment.marks)
    return count


def bar_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by ``upsert_bars``: one row per bar, partitioned by trading day."""
    schema = f"symbol string, event_time timestamp, {schemas.OHLCV}, ingest_at timestamp, first_ingest_at timestamp"
    return VersionedTable(spark, path, schema, _event_day())


def upsert_bars(raw: DataFrame, path: str) -> None:
    """Idempotently upsert raw rows into the bar table, rewriting only the affected day partitions."""
    updates = filter_timestamped_quotes(raw).withColumn(
        "first_ingest_at", F.col("ingest_at")
    )
    first_ingest_at = F.min("first_ingest_at").alias("first_ingest_at")
    with scratch_scope():
        bar_table(raw.sparkSession, path).merge(
            updates, lambda df: select_latest_versions(df, first_ingest_at)
        )


def with_merge_action(bars: DataFrame, since: datetime) -> DataFrame:
    """Add ``merge_action``: whether rows ingested at or after ``since`` inserted, updated or kept each bar."""
    action = (
        F.when(F.col("ingest_at") < since, "kept")
        .when(F.col("first_ingest_at") < since, "updated")
        .otherwise("inserted")
    )
    return bars.withColumn("merge_action", action).drop("first_ingest_at")
