"""Skew-resistant ordered calculations per key that split long series across tasks.

A window partitioned by symbol sends all rows of the hottest symbol to one task. ``Series``
counts the rows per key first. Small keys use that plain window, with a partition count based on
their total rows. Rows of hot keys are globally sorted, numbered, and split into equal-sized
segments. Results stay exact across segment boundaries: window frames use overlap rows copied from
neighbouring segments, and running aggregates carry in the totals of all preceding segments.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.functions.times import floor_div
from tickloom.operators import skew
from tickloom.operators.recurrence import LinearRecurrence, solve_recurrences
from tickloom.sources.scratch import materialize

ROW_NUMBER_COLUMN = "_row_no"
SEGMENT_COLUMN = "_segment"
# Segments are smaller than the per-task row limit because several may hash to the same partition.
SEGMENTS_PER_GROUP = 16

WindowColumnBuilder = Callable[[WindowSpec], Mapping[str, Column]]


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of ``value`` up to and including the current row, ignoring nulls.

    ``total`` aggregates one segment and ``combine`` merges two partial results.
    """

    value: Column
    over_frame: Callable[[Column], Column]
    total: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, F.sum, lambda acc, x: acc + x)


def running_product(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.product, F.product, lambda acc, x: acc * x)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.max, F.greatest)


def running_last(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda column: F.max_by(
            column, F.when(column.isNotNull(), F.col(ROW_NUMBER_COLUMN))
        ),
        lambda _, x: x,
    )


def running_count() -> RunningAggregate:
    """Return an aggregate that gives each row's 1-based position in its series."""
    return running_sum(F.lit(1).cast("bigint"))


def series_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a per-key window in ascending order, nulls first and NaN last. Null keys form one series."""
    return Window.partitionBy(*keys).orderBy(*order_by)


@dataclass(frozen=True)
class Series:
    """Ordered rows per key: ``wholes`` holds the short series, ``cut`` the numbered and segmented long ones."""

    keys: Sequence[str]
    order: Sequence[str]
    wholes: Sequence[DataFrame]
    cut: DataFrame | None
    segment_rows: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        sizes: DataFrame | None = None,
        dedupe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Series":
        """Count the rows per key in ``df`` and split hot keys into segments. This triggers Spark jobs.

        ``sizes`` may supply a cheaper upper bound on the rows per key, as a ``count`` column.
        ``dedupe`` is an aggregation within keys to apply first. For short series it shares the
        window's shuffle. For hot keys it runs before segmentation, so some may no longer need splitting.
        """
        max_group_rows = settings.max_group_rows(df.sparkSession)
        segment_rows = max(max_group_rows // SEGMENTS_PER_GROUP, 1)
        sizes = df.groupBy(*keys).count() if sizes is None else sizes
        hot_keys = skew.find_hot_keys(sizes, keys, size_stats := skew.Extent.of(sizes))
        unsegmented = hot_rows = df
        if hot_keys is not None:
            annotated = skew.with_salt_counts(df, keys, hot_keys)
            unsegmented, hot_rows = (
                annotated.where(condition).drop("_parts")
                for condition in ("_parts = 1", "_parts > 1")
            )
        if num_partitions := skew.choose_partition_count(
            df.sparkSession, size_stats.total
        ):
            unsegmented = unsegmented.repartition(num_partitions, *keys)
        if dedupe:
            unsegmented = dedupe(
                unsegmented if num_partitions else unsegmented.repartition(*keys)
            )
        if hot_keys is None:
            return cls(keys, order_by, [unsegmented], None, segment_rows)
        if dedupe:
            deduped = cls.of(materialize(dedupe(hot_rows)), keys, order_by)
            return replace(deduped, wholes=[unsegmented, *deduped.wholes])
        return cls(
            keys,
            order_by,
            [unsegmented],
            _with_row_numbers(hot_rows, [*keys, *order_by], segment_rows),
            segment_rows,
        )

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        segmented_dfs = (
            []
            if self.cut is None
            else [self.cut.drop(ROW_NUMBER_COLUMN, SEGMENT_COLUMN)]
        )
        return reduce(DataFrame.unionByName, [*self.wholes, *segmented_dfs])

    def with_columns(self, **columns: Column) -> "Series":
        """Add columns that depend only on the current row."""
        return self._map(
            lambda df: df.withColumns(columns), lambda df: df.withColumns(columns)
        )

    def keep(self, *names: str) -> "Series":
        """Select only the key, ordering and named columns."""
        columns = list(dict.fromkeys([*self.keys, *self.order, *names]))
        return self._map(
            lambda df: df.select(*columns),
            lambda df: df.select(*columns, ROW_NUMBER_COLUMN, SEGMENT_COLUMN),
        )

    def where(self, condition: Column) -> "Series":
        """Filter rows, preserving their order. Subsequent window frames see only the remaining rows."""

        def filter_and_renumber(df: DataFrame) -> DataFrame:
            filtered = (
                df.where(condition)
                .withColumnRenamed(ROW_NUMBER_COLUMN, "_former")
                .drop(SEGMENT_COLUMN)
            )
            return _with_row_numbers(filtered, ["_former"], self.segment_rows).drop(
                "_former"
            )

        return self._map(lambda df: df.where(condition), filter_and_renumber)

    def with_frames(
        self, *builders: WindowColumnBuilder, before: int, after: int = 0
    ) -> "Series":
        """Add window columns whose combined frames span at most ``before`` preceding and ``after`` following rows.

        ``row_number`` is exact up to ``before`` and exceeds ``before`` on all later rows.
        """

        def apply_builders(df: DataFrame, window: WindowSpec) -> DataFrame:
            for builder in builders:
                df = df.withColumns(dict(builder(window)))
            return df

        def apply_segmented(df: DataFrame) -> DataFrame:
            padded = self._dealt(self._padded(df, before, after))
            return apply_builders(padded, self._segment_order()).where(
                self._is_at_home()
            )

        return self._map(
            lambda df: apply_builders(df, series_window(self.keys, self.order)),
            apply_segmented,
        )

    def with_running(self, **aggregates: RunningAggregate) -> "Series":
        """Add cumulative aggregates from the start of each series through the current row."""

        def apply_aggregates(df: DataFrame, window: WindowSpec) -> DataFrame:
            frame = window.rowsBetween(Window.unboundedPreceding, 0)
            return df.withColumns(
                {
                    name: agg.over_frame(agg.value).over(frame)
                    for name, agg in aggregates.items()
                }
            )

        def apply_segmented(df: DataFrame) -> DataFrame:
            segment_totals = df.groupBy(*self.keys, SEGMENT_COLUMN).agg(
                *(agg.total(agg.value).alias(name) for name, agg in aggregates.items())
            )
            preceding_segments = series_window(self.keys, [SEGMENT_COLUMN]).rowsBetween(
                Window.unboundedPreceding, -1
            )
            carries = {
                name: agg.over_frame(F.col(name)).over(preceding_segments)
                for name, agg in aggregates.items()
            }

            def merge_carry(name: str, carry: Column) -> Column:
                local_value = F.col(name)
                combined = F.when(
                    carry.isNotNull() & local_value.isNotNull(),
                    aggregates[name].combine(carry, local_value),
                )
                return F.coalesce(combined, local_value, carry)

            return self._carry(
                apply_aggregates(self._dealt(df), self._segment_order()),
                segment_totals,
                carries,
                merge_carry,
            )

        return self._map(
            lambda df: apply_aggregates(df, series_window(self.keys, self.order)),
            apply_segmented,
        )

    def with_place(self) -> "Series":
        """Add ``place``, each row's 0-based index in its series, and ``last_place``, the series' last index."""

        def apply_unsegmented(df: DataFrame) -> DataFrame:
            window = series_window(self.keys, self.order)
            unbounded_frame = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            row_index = (F.row_number().over(window) - 1).cast("bigint")
            return df.withColumns(
                {
                    "place": row_index,
                    "last_place": F.count("*").over(unbounded_frame) - 1,
                }
            )

        def apply_segmented(df: DataFrame) -> DataFrame:
            first_row = F.min(ROW_NUMBER_COLUMN)
            bounds = df.groupBy(*self.keys).agg(
                first_row.alias("_first"),
                (F.max(ROW_NUMBER_COLUMN) - first_row).alias("last_place"),
            )
            joined = skew.attach(df, bounds, self.keys)
            return joined.withColumn(
                "place", F.col(ROW_NUMBER_COLUMN) - F.col("_first")
            ).drop("_first")

        return self._map(apply_unsegmented, apply_segmented)

    def with_recurrences(self, **recurrences: LinearRecurrence) -> "Series":
        """Add columns that depend on their own previous value, such as exponential moving averages."""

        def apply_segmented(df: DataFrame) -> DataFrame:
            # Within a segment, value = local value + weight * final value of the previous segment.
            is_segment_start = F.col(ROW_NUMBER_COLUMN) % self.segment_rows == 0
            weights = {
                f"_weight_{name}": LinearRecurrence(
                    decay, F.when(is_segment_start, decay).otherwise(0.0)
                )
                for name, (decay, _) in recurrences.items()
            }
            local_results = materialize(
                solve_recurrences(
                    self._dealt(df),
                    [*self.keys, SEGMENT_COLUMN],
                    [ROW_NUMBER_COLUMN],
                    recurrences | weights,
                )
            )
            segment_ends = local_results.groupBy(*self.keys, SEGMENT_COLUMN).agg(
                *(
                    F.max_by(name, ROW_NUMBER_COLUMN).alias(f"_end_{name}")
                    for name in (*recurrences, *weights)
                )
            )
            segment_recurrences = {
                name: LinearRecurrence(
                    F.col(f"_end__weight_{name}"), F.col(f"_end_{name}")
                )
                for name in recurrences
            }
            segment_totals = solve_recurrences(
                segment_ends, self.keys, [SEGMENT_COLUMN], segment_recurrences
            )
            carries = {
                name: F.lag(name, 1, 0.0).over(
                    series_window(self.keys, [SEGMENT_COLUMN])
                )
                for name in recurrences
            }

            def merge_carry(name: str, carry: Column) -> Column:
                return F.col(name) + F.col(f"_weight_{name}") * carry

            return self._carry(
                local_results, segment_totals, carries, merge_carry
            ).drop(*weights)

        return self._map(
            lambda df: solve_recurrences(df, self.keys, self.order, recurrences),
            apply_segmented,
        )

    def segments(self, before: int) -> DataFrame:
        """Return all rows with a ``segment`` column, so grouping by the keys and segment bounds group size.

        ``segment`` is null for an unsegmented series. Each segment includes up to ``before``
        preceding overlap rows, flagged with ``is_borrowed``.
        """
        labeled = self._map(
            lambda df: df.withColumns(
                {"segment": F.lit(None).cast("bigint"), "is_borrowed": F.lit(False)}
            ),
            lambda df: self._padded(df, before, 0).withColumns(
                {"segment": F.col(SEGMENT_COLUMN), "is_borrowed": ~self._is_at_home()}
            ),
        )
        return labeled.rows()

    def _map(
        self,
        unsegmented_fn: Callable[[DataFrame], DataFrame],
        segmented_fn: Callable[[DataFrame], DataFrame],
    ) -> "Series":
        segmented = None if self.cut is None else segmented_fn(self.cut)
        return replace(
            self, wholes=[unsegmented_fn(df) for df in self.wholes], cut=segmented
        )

    def _segment_order(self) -> WindowSpec:
        return series_window([*self.keys, SEGMENT_COLUMN], [ROW_NUMBER_COLUMN])

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition segments across all shuffle partitions; coalescing by size would leave a few slow tasks."""
        return df.repartition(
            settings.shuffle_partitions(df.sparkSession), *self.keys, SEGMENT_COLUMN
        )

    def _is_at_home(self) -> Column:
        return F.col(SEGMENT_COLUMN) == floor_div(
            F.col(ROW_NUMBER_COLUMN), self.segment_rows
        )

    def _padded(self, df: DataFrame, before: int, after: int) -> DataFrame:
        """Replicate each row to every segment whose window frames can include it."""
        first_segment = floor_div(F.col(ROW_NUMBER_COLUMN) - after, self.segment_rows)
        last_segment = floor_div(F.col(ROW_NUMBER_COLUMN) + before, self.segment_rows)
        return df.withColumn(
            SEGMENT_COLUMN, F.explode(F.sequence(first_segment, last_segment))
        )

    def _carry(
        self,
        df: DataFrame,
        segment_totals: DataFrame,
        carries: Mapping[str, Column],
        merge_carry: Callable[[str, Column], Column],
    ) -> DataFrame:
        """Merge per-segment results with the ``carries`` computed from preceding segments' totals."""
        aliases = {name: f"_carry_{name}" for name in carries}
        segment_carries = segment_totals.select(
            *self.keys,
            SEGMENT_COLUMN,
            *(carries[name].alias(aliases[name]) for name in aliases),
        )
        joined = skew.attach(df, segment_carries, [*self.keys, SEGMENT_COLUMN])
        return joined.withColumns(
            {name: merge_carry(name, F.col(aliases[name])) for name in aliases}
        ).drop(*aliases.values())


def _with_row_numbers(
    df: DataFrame, order_by: Sequence[str], segment_rows: int
) -> DataFrame:
    """Add consecutive global row numbers in the given order, and assign each row to a segment.

    The source partition ID breaks ties. This spreads even exact duplicates over many range
    partitions and, unlike a random number, is deterministic across task retries.
    """
    range_partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                ROW_NUMBER_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )
    # Collects one row per shuffle partition. IDs are consecutive within a partition; offsets remove the gaps.
    partition_stats = sorted(
        range_partitioned.groupBy("_range")
        .agg(F.min(ROW_NUMBER_COLUMN), F.count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start_row = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id], start_row = start_row - first_id, start_row + row_count
    row_number = F.col(ROW_NUMBER_COLUMN) + F.get(
        F.lit(offsets).cast("array<bigint>"), "_range"
    )
    return range_partitioned.withColumns(
        {
            ROW_NUMBER_COLUMN: row_number,
            SEGMENT_COLUMN: floor_div(row_number, segment_rows),
        }
    ).drop("_range")
